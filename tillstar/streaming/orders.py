"""Streaming order headers: de-duplication and hourly branch revenue.

Order headers arrive in ``ingested_at`` order. Repeats of an order are
identical copies delivered at the same ``ingested_at``, so de-duplication
keeps an order's state for one hour of arrival time and then forgets it.

Hourly revenue counts a kept line in the clock hour [h, h + 1) of its
order's ``order_timestamp`` only if the order arrived before h + 2 hours
(the window end plus one hour of allowed lateness); later lines are recorded
as late. The aggregation's watermark runs on that closing instant with a
two-hour delay: as arrivals are in ``ingested_at`` order, no counted line is
ever older than the watermark, and a window is emitted only once no later
arrival can count in it, so each window is emitted once, final.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import line_total
from tillstar.sources.schemas import MONEY, RAW_SCHEMAS
from tillstar.sources.writes import is_empty_location
from tillstar.streaming.common import FILES_PER_BATCH, run_available, stream_table


def dedup_orders(stream: DataFrame) -> DataFrame:
    """First arrival of each order id; state kept for one hour of arrival time."""
    return (
        stream.withColumn("_arrived", F.col("ingested_at").cast("timestamp"))
        .withWatermark("_arrived", "1 hour")
        .dropDuplicatesWithinWatermark(["order_id"])
        .drop("_arrived")
    )


def start_orders_dedup(spark: SparkSession, landing_dir: str, root: str, max_files: int | None = None):
    """Start the de-duplication stream into ``root``/orders (checkpoint beside it)."""
    stream = stream_table(spark, landing_dir, "order_headers", max_files)
    return (
        dedup_orders(stream)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/orders")
        .trigger(availableNow=True)
        .start(f"{root}/orders")
    )


def read_orders(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(RAW_SCHEMAS["order_headers"]).parquet(f"{root}/orders")


def hourly_lines(orders: DataFrame, kept_orders: DataFrame, kept_lines: DataFrame) -> DataFrame:
    """Streamed orders joined to their kept lines, with the hour window and its closing instant."""
    lines = kept_lines.select(
        "order_id", "product_id", line_total(F.col("quantity"), F.col("unit_price")).alias("line_total")
    )
    window_start = F.date_trunc("hour", F.col("order_timestamp")).cast("timestamp_ntz")
    closes = window_start + F.expr("INTERVAL 2 HOURS")
    return (
        orders.join(kept_orders.select("order_id"), "order_id", "left_semi")
        .select("order_id", "branch_id", "order_timestamp", "ingested_at", window_start.alias("window_start"))
        .withColumn("closes_at", closes)
        .join(lines, "order_id")
    )


HOURLY_COLUMNS = ["branch_id", "window_start", "revenue", "lines"]


def hourly_revenue(lines: DataFrame, control: DataFrame | None = None) -> DataFrame:
    """Final revenue and line count per (branch, hour) of the lines that are not late.

    ``control`` is an optional stream of end-of-input rows (``closes_at``
    only): one row closing after every window moves the watermark past all
    of them, so a bounded stream emits its last windows too. Control rows
    form no group of their own in the output.
    """
    counted = lines.filter(F.col("ingested_at") < F.col("closes_at")).select(
        "branch_id", "window_start", "closes_at", "line_total"
    )
    if control is not None:
        counted = counted.unionByName(
            control.select(
                F.lit(None).cast("long").alias("branch_id"),
                F.lit(None).cast("timestamp_ntz").alias("window_start"),
                "closes_at",
                F.lit(None).cast(MONEY).alias("line_total"),
            )
        )
    return (
        counted.withColumn("_close", F.col("closes_at").cast("timestamp"))
        .withWatermark("_close", "2 hours")
        .groupBy("branch_id", "window_start", "_close")
        .agg(
            F.sum("line_total").cast("decimal(20,2)").alias("revenue"),
            F.count("line_total").cast("long").alias("lines"),
        )
        # On an aggregate result, so the optimizer cannot push it below the
        # watermark and drop the control rows before they move it.
        .filter(F.col("lines") > 0)
        .select(*HOURLY_COLUMNS)
    )


CONTROL_SCHEMA = "closes_at timestamp_ntz"


def write_control(spark: SparkSession, root: str, complete: bool) -> str:
    """Write the control rows that are due; return the pattern of the files to stream.

    The first row closes before every window and only starts the control
    stream. When the order stream is ``complete``, two rows close after every
    window. A watermark moved by one micro-batch takes effect in the next, so
    the first of them moves the watermark and the second runs the batch that
    emits the last windows. Each row has a folder of its own and is written
    if that holds none, so a stop between them is made up for.
    """
    rows = {"0-start": dt.datetime(1970, 1, 1)}
    if complete:
        last = read_orders(spark, root).agg(F.max("order_timestamp").alias("m")).first()["m"]
        if last is not None:
            rows |= {name: last + dt.timedelta(hours=7) for name in ("1-end", "2-end")}
    for name, closes_at in rows.items():
        path = f"{root}/control/{name}"
        if is_empty_location(spark, path):
            spark.createDataFrame([(closes_at,)], CONTROL_SCHEMA).coalesce(1).write.mode("append").parquet(path)
    return f"{root}/control/*"


def late_lines(lines: DataFrame) -> DataFrame:
    """Lines whose order arrived after its window closed; recorded, not counted."""
    return lines.filter(F.col("ingested_at") >= F.col("closes_at")).select(
        "order_id", "product_id", "branch_id", "window_start", "ingested_at", "line_total"
    )


# Jobs over the raw extracts.


def _stream_root(spark: SparkSession, source_dir: str, name: str) -> str:
    from tillstar.session import warehouse_dir

    return f"{warehouse_dir(spark, source_dir)}/streams/{name}"


def orders_stream_dedup(spark: SparkSession, source_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Stream the order headers once through de-duplication; the orders table after it."""
    root = _stream_root(spark, source_dir, "orders_dedup")
    run_available(start_orders_dedup(spark, source_dir, root, max_files))
    return read_orders(spark, root)


def run_hourly(
    spark: SparkSession, landing_dir: str, root: str, source: dict[str, DataFrame], max_files=None, complete: bool = False
) -> None:
    """De-duplicate streamed orders, then aggregate final hours and record late lines.

    A later run goes on with the files that have come since. ``complete`` says
    that no more orders will come: then the last hours are emitted as well.
    """
    run_available(start_orders_dedup(spark, landing_dir, root, max_files))
    control_files = write_control(spark, root, complete)
    orders = spark.readStream.schema(RAW_SCHEMAS["order_headers"]).parquet(f"{root}/orders")
    lines = hourly_lines(orders, source["order_headers"], source["order_items"])
    control = spark.readStream.schema(CONTROL_SCHEMA).option("maxFilesPerTrigger", 1).parquet(control_files)
    windows = (
        hourly_revenue(lines, control)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{root}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start(f"{root}/hourly")
    )
    late = (
        late_lines(lines)
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{root}/_checkpoints/late")
        .trigger(availableNow=True)
        .start(f"{root}/late")
    )
    run_available(windows)
    run_available(late)


def hourly_branch_revenue_stream(spark: SparkSession, source_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """Final hourly revenue per branch after streaming all order headers."""
    from tillstar.plans.warehouse import clean

    root = _stream_root(spark, source_dir, "hourly_branch_revenue")
    run_hourly(spark, source_dir, root, clean(spark, source_dir), max_files, complete=True)
    return spark.read.parquet(f"{root}/hourly").select(*HOURLY_COLUMNS)


def late_lines_by_branch_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines the hourly stream recorded as late, per branch and day of their window.

    Runs the hourly stream (once per warehouse) and summarises its late-line
    sink: how many lines and how much revenue arrived too late to count.
    """
    hourly_branch_revenue_stream(spark, source_dir)
    root = _stream_root(spark, source_dir, "hourly_branch_revenue")
    late = spark.read.parquet(f"{root}/late")
    return late.groupBy("branch_id", F.to_date("window_start").alias("day")).agg(
        F.count("*").cast("long").alias("late_lines"),
        F.sum("line_total").cast("decimal(20,2)").alias("late_revenue"),
    )
