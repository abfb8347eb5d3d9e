"""All-or-nothing publishing of a set of tables.

A job writes every table of a layer into a fresh run folder, checks them, and
only then writes the layer's marker naming that run. Readers follow the
marker, so a stopped job publishes nothing and a rerun after a stop starts a
new run. Nothing is overwritten or deleted: Parquet folders have no
multi-table transactions, and a marker written last gives the same effect
with one writer.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MARKER = "_published"

_MARKER_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("published_at", T.TimestampNTZType()),
        T.StructField("replaces", T.BooleanType()),
    ]
)


# Runs of layers published once (never replaced), remembered per application.
_ONCE: dict[tuple[str, str], str] = {}


def published_run(spark: SparkSession, layer_dir: str) -> str | None:
    """Run folder named by the layer's marker, or None if nothing is published."""
    cached = _ONCE.get((spark.sparkContext.applicationId, layer_dir))
    if cached is not None:
        return cached
    try:
        rows = spark.read.schema(_MARKER_SCHEMA).parquet(f"{layer_dir}/{MARKER}").collect()
    except AnalysisException:
        return None
    if not rows:
        return None
    newer = [r for r in rows if r["replaces"]]
    if newer:
        return f"{layer_dir}/{max(newer, key=lambda r: r['published_at'])['run_id']}"
    first = min(rows, key=lambda r: (r["published_at"], r["run_id"]))
    run = f"{layer_dir}/{first['run_id']}"
    _ONCE[(spark.sparkContext.applicationId, layer_dir)] = run
    return run


def new_run(layer_dir: str) -> str:
    """A fresh run folder inside the layer."""
    return f"{layer_dir}/run-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, layer_dir: str, run_dir: str, replace: bool = False) -> None:
    """Make ``run_dir`` the layer's published run.

    Without ``replace``, the first run ever published stays in force, so
    that two applications publishing at once agree. With it, the newest
    run replaces the earlier version as a whole. A marker folder left without
    rows by a stopped job counts as unpublished.
    """
    run_id = run_dir.rstrip("/").rsplit("/", 1)[-1]
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    marker = spark.createDataFrame([(run_id, now, replace)], _MARKER_SCHEMA)
    marker.coalesce(1).write.mode("append").parquet(f"{layer_dir}/{MARKER}")


_LOCKS: dict[str, threading.Lock] = {}
_LOCKS_GUARD = threading.Lock()


def _lock(layer_dir: str) -> threading.Lock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(layer_dir, threading.Lock())


def build_once(spark: SparkSession, layer_dir: str, build: Callable[[str], None]) -> str:
    """The layer's published run, building and publishing it first if there is none.

    ``build`` writes the layer's tables into the run folder it is given and
    raises to publish nothing. Jobs of one application building the same
    layer wait for each other instead of racing.
    """
    with _lock(layer_dir):
        run = published_run(spark, layer_dir)
        if run is not None:
            return run
        run = new_run(layer_dir)
        build(run)
        publish(spark, layer_dir, run)
        return published_run(spark, layer_dir) or run
