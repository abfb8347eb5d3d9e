"""Streaming order lines into the sales fact.

Each micro-batch is validated with the intake's rules against the clean
source (read whole): quarantined lines are written with the rules they
break, the first line per (order, product) in the batch is taken, and it is
inserted into the fact only if no earlier batch stored that pair. Keys come
from the published dimensions. Outputs are committed per batch through the
batch log, so a replayed batch is skipped and a stopped one is invisible.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.functions.calendar import date_key
from tillstar.functions.money import line_total
from tillstar.operators.keys import assign_keys, cluster_by
from tillstar.plans.warehouse import resolve_line_keys
from tillstar.sources.intake import KEPT, QUARANTINED, flag_table
from tillstar.sources.schemas import MONEY, RAW_SCHEMAS
from tillstar.streaming.common import FILES_PER_BATCH, BatchLog, run_available, stream_table

FACT_SCHEMA = T.StructType(
    [
        T.StructField("fact_key", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("date_key", T.IntegerType()),
        T.StructField("product_key", T.LongType()),
        T.StructField("branch_key", T.LongType()),
        T.StructField("customer_key", T.LongType()),
        T.StructField("employee_key", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("line_total", MONEY),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    RAW_SCHEMAS["order_items"].fields + [T.StructField("rules", T.ArrayType(T.StringType()))]
)


class LineIngest:
    """State and per-batch logic of the order-line stream."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        flagged_orders: DataFrame,
        flagged_products: DataFrame,
        orders: DataFrame,
        dims: dict[str, DataFrame],
    ):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.parents = {"order_headers": flagged_orders, "product": flagged_products}
        self.orders = orders
        self.dims = dims

    def fact(self) -> DataFrame:
        return self.log.read("fact", FACT_SCHEMA)

    def quarantine(self) -> DataFrame:
        return self.log.read("quarantine", QUARANTINE_SCHEMA)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        # Only orders in the batch's id range can match; a range filter lets
        # Parquet statistics skip other orders, and every other batch's files.
        n, lo, hi = batch.agg(F.count("*"), F.min("order_id"), F.max("order_id")).first()
        nearby = F.lit(False) if lo is None else F.col("order_id").between(lo, hi)
        parents = self.parents | {"order_headers": self.parents["order_headers"].filter(nearby)}
        lines = cluster_by(batch, "order_id", rows=n).distinct()
        # Flagged once and kept on disk, since several jobs below read the result.
        flagged = flag_table("order_items", lines, parents).persist(StorageLevel.DISK_ONLY)
        try:
            self._store(flagged, nearby, batch_id)
        finally:
            flagged.unpersist()

    def _store(self, flagged: DataFrame, nearby: Column, batch_id: int) -> None:
        """Write a batch's flagged lines and commit them; ``nearby`` selects its range of orders."""
        cols = RAW_SCHEMAS["order_items"].fieldNames()
        quarantined = flagged.filter(F.col("status") == QUARANTINED).select(*cols, "rules")
        first = flagged.filter(F.col("status") == KEPT).select(*cols)
        stored = self.fact().filter(nearby).select("order_id", "product_id")
        fresh = first.join(stored, ["order_id", "product_id"], "left_anti")
        top = self.log.high()
        keyed = assign_keys(
            fresh.select("order_id", "product_id", "quantity", "unit_price"),
            "fact_key",
            ["order_id", "product_id"],
            start=int(top) + 1,
        )
        rows = resolve_line_keys(keyed, self.orders.filter(nearby), self.dims).select(
            "fact_key",
            "order_id",
            "product_id",
            date_key(F.col("order_timestamp")).alias("date_key"),
            "product_key",
            "branch_key",
            "customer_key",
            "employee_key",
            "quantity",
            "unit_price",
            line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
        )
        attempt = self.log.new_attempt()
        self.log.write("fact", attempt, rows.sortWithinPartitions("order_id"))
        self.log.write("quarantine", attempt, quarantined)
        # The last key used, read from this attempt's own files only.
        batch_high = (
            self.spark.read.schema(FACT_SCHEMA)
            .parquet(f"{self.log.root}/fact/attempt={attempt}")
            .agg(F.max("fact_key"))
            .first()[0]
        )
        self.log.commit(batch_id, attempt, max(top, int(batch_high or 0)))

    def start(self, landing_dir: str, max_files: int | None = None):
        stream = stream_table(self.spark, landing_dir, "order_items", max_files)
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.log.root}/_checkpoints/lines")
            .trigger(availableNow=True)
            .start()
        )


def order_lines_stream_ingest(spark: SparkSession, source_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """The fact built by streaming every order line once."""
    from tillstar.plans.warehouse import published_star
    from tillstar.session import warehouse_dir
    from tillstar.sources.intake import flagged_table, clean_table, ensure_intake

    wh = warehouse_dir(spark, source_dir)
    run = ensure_intake(spark, source_dir, wh)
    star = published_star(spark, source_dir)
    ingest = LineIngest(
        spark,
        f"{wh}/streams/order_lines",
        flagged_table(spark, run, "order_headers"),
        flagged_table(spark, run, "product"),
        clean_table(spark, run, "order_headers"),
        {k: v for k, v in star.items() if k != "fact_retail"},
    )
    run_available(ingest.start(source_dir, max_files))
    return ingest.fact()
