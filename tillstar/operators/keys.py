"""Global numbering without a single-partition window.

A plain ``row_number().over(Window.orderBy(...))`` moves every row into one
task. Here rows are sorted by Spark's range partitioning on the whole sort
key, checkpointed, and numbered per range with the sizes of the ranges before
it added. The numbers depend only on the data, never on how the input was
partitioned, and every input takes the same path whatever its size.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Order:
    """One sort key of a global ranking."""

    column: str
    ascending: bool = True


def _order_list(order_by) -> list[Order]:
    out = []
    for item in order_by:
        out.append(item if isinstance(item, Order) else Order(item))
    return out


def _sort_col(o: Order) -> Column:
    return F.col(o.column).asc_nulls_first() if o.ascending else F.col(o.column).desc_nulls_last()


def global_rank(df: DataFrame, order_by, name: str = "rank", start: int = 1, with_total: str | None = None) -> DataFrame:
    """Add ``name``: the row's position in ``order_by`` order, from ``start``.

    The order must be total (unique keys) for the numbers to be fixed.
    ``with_total`` also adds the total row count under that name.

    The range partitioner samples the full key, so even a value shared by a
    third of the rows is split across ranges by the later sort columns. The
    sorted rows are checkpointed (in the session's checkpoint folder), so
    the per-range counts and the numbering see the same partitioning; each
    row's rank is the sizes of the ranges before it plus its position in
    its own range.
    """
    from tillstar.session import work_root

    sort = [_sort_col(o) for o in _order_list(order_by)]
    work_root(df.sparkSession)
    ordered = (
        df.orderBy(*sort)
        .withColumn("_range", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    sizes = ordered.groupBy("_range").agg(F.count("*").alias("_size"), F.min("_pos").alias("_first"))
    # One row per range (at most the shuffle partitions), so one task and a
    # broadcast are bounded.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range",
        "_first",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    ranked = ordered.join(F.broadcast(offsets), "_range").withColumn(
        name, (F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start)).cast("long")
    )
    if with_total:
        ranked = ranked.withColumn(with_total, F.col("_total").cast("long"))
    return ranked.drop("_range", "_pos", "_first", "_offset", "_total")


# Rows that one task sorts and aggregates in a few hundred MB.
ROWS_PER_TASK = 500_000


def parts_for(df: DataFrame) -> int:
    """Number of parts of about ``ROWS_PER_TASK`` rows each, but at least Spark's default for a shuffle."""
    default = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(math.ceil(df.count() / ROWS_PER_TASK), default)


def cluster_by(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """Bring equal ``keys`` together in parts of about ``ROWS_PER_TASK`` rows.

    Adaptive execution merges small parts up to a size in compressed bytes.
    Narrow rows take ten times that or more in memory, so on large tables each
    task would spill most of its rows. There the number of parts follows the
    number of ``rows`` (counted if not given); smaller tables are left to
    adaptive execution, which gives every core a part.
    """
    spark = df.sparkSession
    parts = math.ceil((df.count() if rows is None else rows) / ROWS_PER_TASK)
    if parts <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # Fewer parts than Spark's default would be dealt out again by the next join.
    return df.repartition(max(parts, int(spark.conf.get("spark.sql.shuffle.partitions", "200"))), *keys)


def assign_keys(df: DataFrame, key: str, order_by, start: int = 1) -> DataFrame:
    """Surrogate key ``key``, dense from ``start`` in natural-key order, as the first column."""
    ranked = global_rank(df, order_by, name=key, start=start)
    return ranked.select(key, *[c for c in df.columns if c != key])


def tiles_from_rank(rank: Column, total: Column, tiles: int) -> Column:
    """Tile of a 1-based rank when ``total`` rows split into ``tiles`` tiles.

    With total = tiles * q + r, tiles 1 to r hold q + 1 ranks and the rest q,
    as SQL's NTILE does.
    """
    q = F.floor(total / F.lit(tiles))
    r = total - q * F.lit(tiles)
    big = r * (q + F.lit(1))
    return (
        F.when(rank <= big, F.ceil(rank / (q + F.lit(1))))
        .otherwise(r + F.ceil((rank - big) / q))
        .cast("int")
    )
