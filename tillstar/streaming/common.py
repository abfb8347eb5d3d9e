"""Shared pieces of the streaming jobs: landing-folder sources and a batch commit log.

Raw extracts land as Parquet files named ``<table>*.parquet`` in one folder;
a stream of a table reads the files matching its name in arrival order.

``foreachBatch`` runs each micro-batch at least once. A job that writes
several tables per batch writes them under a fresh attempt id and then
appends ``(batch_id, attempt)`` to the commit log; readers keep only
committed attempts and a replayed batch that is already committed is
skipped. A stop between the write and the commit leaves an uncommitted
attempt that no reader sees, so a restart neither loses nor repeats rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillstar.sources.schemas import RAW_SCHEMAS


def stream_table(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """A stream of one raw table in ``landing_dir``, with its fixed schema.

    The table's files and folders of part files are named ``<table>*.parquet``.
    """
    reader = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(f"{landing_dir}/{table}*.parquet")


_LOG_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("attempt", T.StringType()),
        T.StructField("high", T.LongType()),
    ]
)


# Files that one batch of a stream job takes, which bounds its size.
FILES_PER_BATCH = 1000


class BatchLog:
    """Commit log of a ``foreachBatch`` job whose outputs live under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(f"{self.root}/_commits")
        except AnalysisException:
            return None

    def committed(self) -> list[tuple[int, str]]:
        log = self._log()
        return [] if log is None else [(r["batch_id"], r["attempt"]) for r in log.collect()]

    def high(self) -> int:
        """Largest ``high`` value recorded by a commit (0 before any)."""
        log = self._log()
        if log is None:
            return 0
        value = log.agg(F.max("high")).first()[0]
        return int(value or 0)

    def is_committed(self, batch_id: int) -> bool:
        return any(b == batch_id for b, _ in self.committed())

    def new_attempt(self) -> str:
        return uuid.uuid4().hex[:12]

    def write(self, name: str, attempt: str, df: DataFrame) -> None:
        df.write.mode("errorifexists").parquet(f"{self.root}/{name}/attempt={attempt}")

    def commit(self, batch_id: int, attempt: str, high: int | None = None) -> None:
        """Record a batch as done; ``high`` carries a running maximum, such as the last key used."""
        row = self.spark.createDataFrame([(int(batch_id), attempt, high)], _LOG_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(f"{self.root}/_commits")

    def read(self, name: str, schema: T.StructType) -> DataFrame:
        """Rows of ``name`` from committed attempts only (empty before the first commit).

        Every committed attempt has written all tables, so a missing one is an error.
        """
        attempts = [a for _, a in self.committed()]
        if not attempts:
            return self.spark.createDataFrame([], schema)
        full = T.StructType(schema.fields + [T.StructField("attempt", T.StringType())])
        df = self.spark.read.schema(full).option("basePath", f"{self.root}/{name}").parquet(
            *[f"{self.root}/{name}/attempt={a}" for a in attempts]
        )
        return df.filter(F.col("attempt").isin(attempts)).select(*schema.fieldNames())


def run_available(query) -> None:
    """Wait for an ``availableNow`` query and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
