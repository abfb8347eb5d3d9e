"""Money expressions: exact decimal arithmetic that refuses overflow."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstar.sources.schemas import MONEY, MONEY_MAX


def line_total(quantity: Column, unit_price: Column) -> Column:
    """quantity x unit_price as decimal(10,2); a total that does not fit fails the job.

    Unit prices have two decimals, so the product is exact. The check is
    explicit, so overflow raises whatever the session's ANSI setting.
    """
    exact = quantity.cast("decimal(12,0)") * unit_price
    limit = F.lit(MONEY_MAX).cast(MONEY)
    return F.when(
        (exact > limit) | (exact < -limit),
        F.raise_error(
            F.concat(
                F.lit("line total overflows decimal(10,2): "),
                quantity.cast("string"),
                F.lit(" x "),
                unit_price.cast("string"),
            )
        ),
    ).otherwise(exact).cast(MONEY)


def money_sum(c: Column | str) -> Column:
    """Sum of a money column, as decimal(20,2)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col).cast("decimal(20,2)")
