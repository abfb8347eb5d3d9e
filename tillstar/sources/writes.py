"""Table writes: append, insert-if-absent, load-if-empty, clustered layout.

Parquet folders have no in-place update, so an insert that must see the
stored rows writes a new snapshot folder instead of the one it read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def append(df: DataFrame, location: str) -> None:
    """Append every row of ``df``: nothing is merged, checked or removed."""
    df.write.mode("append").parquet(location)


def is_empty_location(spark: SparkSession, location: str) -> bool:
    """True when ``location`` holds no table or a table without rows."""
    try:
        stored = spark.read.parquet(location)
    except AnalysisException:
        return True
    return stored.isEmpty()


def load_if_empty(df: DataFrame, location: str) -> bool:
    """Write ``df`` only when ``location`` holds no rows; return whether it wrote.

    An existing table with no rows counts as empty, so a first load into a
    pre-created table still happens, and a rerun finds rows and adds nothing.
    """
    if not is_empty_location(df.sparkSession, location):
        return False
    df.write.mode("append").option("compression", "zstd").parquet(location)
    return True


def first_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """The first row of each key by the ascending ``order_by`` columns.

    A minimum of (order columns, other columns) per key: partial aggregation
    reduces a key held by a great many rows, or by many copies of one row,
    on the map side instead of sorting it in one task. Rows that tie on the
    order columns must be identical copies for the choice to be fixed.
    """
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    first = df.groupBy(*keys).agg(F.min(F.struct(*order_by, *rest)).alias("_first"))
    return first.select(*[F.col(c) if c in keys else F.col(f"_first.{c}").alias(c) for c in df.columns])


def insert_if_absent(
    target: DataFrame,
    batch: DataFrame,
    keys: list[str],
    order_by: list[str],
) -> DataFrame:
    """``target`` plus the batch rows whose key is neither stored nor earlier in the batch.

    Stored rows win; within the batch the first row by ``order_by`` wins.
    Returns the table after the insert; the caller writes it to a new
    location. Inserting the same batch again adds nothing.
    """
    fresh = first_per_key(batch, keys, order_by).join(target.select(*keys), keys, "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def write_clustered(df: DataFrame, location: str, by: str, then: str, files: int | None = None) -> None:
    """Write ``df`` range-partitioned and sorted by ``by``, and by ``then`` among equal values.

    Each file then holds one contiguous range of ``by``, so the Parquet
    min/max statistics let a filter on ``by`` skip every other file and row
    group. A value that holds a large share of the rows is split over several
    files by ``then``.
    """
    spark = df.sparkSession
    n = files or int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    (
        df.repartitionByRange(n, by, then)
        .sortWithinPartitions(by, then)
        .write.mode("errorifexists")
        .parquet(location)
    )
