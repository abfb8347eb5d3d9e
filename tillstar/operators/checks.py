"""Integrity checks: declared rules evaluated over whole tables.

Each check returns its violations as a DataFrame. Counting is one aggregation
per table (every rule is a conditional count in the same pass), key
uniqueness is a grouped count, and references are anti-joins against the
parent's distinct ids.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.schemas import SOURCE_RULES, Reference, not_null_columns


def row_rules(table: str) -> list[tuple[str, str, F.Column]]:
    """(column, rule, violation) of every not-null, length and positivity rule.

    A NULL passes the length and positivity rules; text is measured in
    characters, untrimmed.
    """
    rules = SOURCE_RULES[table]
    out = [(c, "not_null", F.col(c).isNull()) for c in not_null_columns(table)]
    out += [(c, "max_length", F.length(F.col(c)) > F.lit(n)) for c, n in rules.max_length.items()]
    out += [(c, "positive", F.col(c) <= F.lit(0)) for c in rules.positive]
    return out


def check_rows(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, rule, violations) for every rule, zeros included."""
    rules = row_rules(table)
    counts = df.agg(*[F.count_if(F.coalesce(v, F.lit(False))).alias(f"_r{i}") for i, (_, _, v) in enumerate(rules)])
    rows = F.array(
        *[
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.lit(rule).alias("rule"),
                F.col(f"_r{i}").cast("long").alias("violations"),
            )
            for i, (c, rule, _) in enumerate(rules)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def check_unique(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows; every row counts, repeats included.

    ``key_value`` is the values as text joined by '|'.
    """
    nonnull = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])
    grouped = df.filter(nonnull).groupBy(*keys).agg(F.count("*").alias("occurrences"))
    return grouped.filter(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(keys)).alias("key_columns"),
        F.concat_ws("|", *[F.col(k).cast("string") for k in keys]).alias("key_value"),
        F.col("occurrences").cast("long"),
    )


def check_references(child: DataFrame, table: str, ref: Reference, parent: DataFrame) -> DataFrame:
    """Missing parent ids per reference, with the number of child rows holding each.

    A NULL foreign key passes. Child rows are counted per id before the
    anti-join, so a popular missing id is reduced on the map side.
    """
    ids = parent.select(F.col(ref.parent_column).alias("missing_id")).filter("missing_id IS NOT NULL")
    per_id = (
        child.filter(F.col(ref.column).isNotNull())
        .groupBy(F.col(ref.column).alias("missing_id"))
        .agg(F.count("*").alias("child_rows"))
    )
    return per_id.join(ids, "missing_id", "left_anti").select(
        F.lit(table).alias("table_name"),
        F.lit(ref.column).alias("column_name"),
        "missing_id",
        F.col("child_rows").cast("long"),
    )
