"""Spark session settings and the shared work folder of the warehouse jobs."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from tillstar.sources.schemas import RAW_SCHEMAS

# Settings every tillstar job assumes: adaptive execution (runtime join choice,
# partition coalescing, skew splitting), ANSI arithmetic so that decimal
# overflow raises instead of yielding NULL, and a fixed session time zone so
# that calendar parts do not depend on the machine.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "tillstar",
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    ``checkpoint_dir`` names the shared folder for checkpoints and the
    warehouse's intermediate tables. On a cluster it must be a shared file
    system; when omitted, the cluster's own ``spark.checkpoint.dir`` is used.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # An existing session keeps its static settings; SQL settings apply now.
    for key, value in conf.items():
        if key.startswith("spark.sql."):
            spark.conf.set(key, value)
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def work_root(spark: SparkSession) -> str:
    """Shared folder where jobs write intermediate and published tables.

    It is the cluster's checkpoint folder (``spark.checkpoint.dir``, or the
    folder given to ``setCheckpointDir``). Only a local-mode session without
    one uses a fixed folder under the machine's temporary directory, since
    there every task runs on this machine; a cluster session without a
    shared checkpoint folder is an error.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    if current:
        # setCheckpointDir adds a per-application folder; the shared root is its parent.
        return current.rstrip("/").rsplit("/", 1)[0]
    master = spark.sparkContext.master or ""
    if master.startswith("local"):
        folder = os.path.join(tempfile.gettempdir(), "tillstar-work")
        os.makedirs(folder, exist_ok=True)
        spark.sparkContext.setCheckpointDir(folder)
        return folder
    raise RuntimeError(
        "tillstar needs a shared folder: set spark.checkpoint.dir for the cluster"
    )


def extract_state(spark: SparkSession, source_dir: str) -> str:
    """Short text that changes whenever a raw extract at ``source_dir`` does.

    It covers the path, size and time of every file of the retail tables, so
    other files beside them don't matter. Spark lists the files without
    reading them.
    """
    name = (source_dir if "://" in source_dir else os.path.abspath(source_dir)).rstrip("/")
    extracts = f"{name}/{{{','.join(sorted(RAW_SCHEMAS))}}}.parquet"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(extracts)
    found = files.agg(F.count("*"), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return hashlib.sha1(f"{name}:{found[0]}:{found[1]}".encode()).hexdigest()[:16]


def warehouse_dir(spark: SparkSession, source_dir: str) -> str:
    """Folder of the warehouse built from the raw extracts at ``source_dir``.

    One set of extracts maps to one warehouse, so every job over them shares
    the clean source and the star loaded once, and changed extracts lead to a
    new load. A warehouse that follows extracts replaced in place, without
    loading anew, is kept by ``tillstar.plans.incremental``.
    """
    return f"{work_root(spark)}/warehouse-{extract_state(spark, source_dir)}"
