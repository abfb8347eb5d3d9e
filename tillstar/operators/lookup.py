"""Natural id to surrogate key lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resolve_key(
    df: DataFrame,
    dim: DataFrame,
    id_col: str,
    key_col: str,
    required: bool,
    dim_id_col: str | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Add ``key_col`` from ``dim`` for the natural id in ``id_col``.

    A left join, so no row is lost: a required key that is missing fails the
    job with an error naming the id, an optional one stays NULL. ``where``
    restricts the dimension rows (for example to current versions), which
    must then hold each natural id once.
    """
    rows = dim if where is None else dim.filter(where)
    alias = f"_lookup_{id_col}"
    rows = rows.select(F.col(dim_id_col or id_col).alias(alias), F.col(key_col))
    out = df.join(rows, F.col(id_col) == F.col(alias), "left").drop(alias)
    return require_key(out, id_col, key_col) if required else out


def require_key(df: DataFrame, id_col: str, key_col: str) -> DataFrame:
    """Fail the job on a row whose ``key_col`` was not found, naming its natural id."""
    return df.withColumn(
        key_col,
        F.when(
            F.col(key_col).isNull(),
            F.raise_error(
                F.concat(
                    F.lit(f"no {key_col} for {id_col} "),
                    F.coalesce(F.col(id_col).cast("string"), F.lit("NULL")),
                )
            ),
        ).otherwise(F.col(key_col)),
    )
