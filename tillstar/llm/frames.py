"""Small DataFrame helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.session import work_root

# A side of a join is broadcast only when a count has shown at most this many
# rows of a few numbers each, so that it takes a few MB on every executor.
BROADCAST_ROWS = 100_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back from there.

    Later steps then start from stored files, so that a lost executor costs
    the tasks it ran and not the steps before them.
    """
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` as a compressed Parquet table of its own in the shared folder.

    Takes less disk than a checkpoint for rows that hold texts or long arrays.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/{label}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame) -> DataFrame:
    """``df`` with a broadcast hint if its counted rows are few, else as it is."""
    return F.broadcast(df) if df.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else df


def fold(column: Column, residues: int) -> Column:
    """crc32 of the value's decimal text, modulo ``residues`` (null for null)."""
    return F.crc32(column.cast("string").cast("binary")) % F.lit(residues)


def in_fold(column: str, residues: int, wanted: int) -> Column:
    """Whether the id's ``fold`` is ``wanted``; false for a null id."""
    return F.coalesce(fold(F.col(column), residues) == F.lit(wanted), F.lit(False))


def packed(df: DataFrame) -> Column:
    """All columns of a row as one struct, so that added columns never clash with given names."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])
