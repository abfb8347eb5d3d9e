"""Streaming the product change feed into the Type 2 product dimension.

Every micro-batch is one merge: the source state is the catalog overlaid
with the latest change per product among all changes received so far, and
the merge date is the date of the batch's last ``received_at``. The batch
updates the kept latest-change table and writes a new dimension snapshot;
both are committed through the batch log. After the whole feed the
dimension equals a sequence of batch merges at the same instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.operators.updates import update_by_key
from tillstar.plans.scd2 import DIM_COLUMNS, latest_changes, merge
from tillstar.sources.schemas import RAW_SCHEMAS, STAR_SCHEMAS
from tillstar.streaming.common import FILES_PER_BATCH, BatchLog, run_available, stream_table


class ProductMerge:
    def __init__(self, spark: SparkSession, root: str, start: DataFrame, product: DataFrame, category: DataFrame):
        self.spark = spark
        self.log = BatchLog(spark, root)
        self.start_dim = start
        self.product = product
        self.category = category

    def _latest_attempt(self) -> str | None:
        done = self.log.committed()
        return max(done)[1] if done else None

    def dimension(self) -> DataFrame:
        attempt = self._latest_attempt()
        if attempt is None:
            return self.start_dim.select(*DIM_COLUMNS)
        return self.spark.read.schema(STAR_SCHEMAS["dim_product"]).parquet(
            f"{self.log.root}/dim_product/attempt={attempt}"
        )

    def changes(self) -> DataFrame:
        attempt = self._latest_attempt()
        if attempt is None:
            return self.spark.createDataFrame([], RAW_SCHEMAS["product_changes"])
        return self.spark.read.schema(RAW_SCHEMAS["product_changes"]).parquet(
            f"{self.log.root}/latest_changes/attempt={attempt}"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        if self.log.is_committed(batch_id):
            return
        last = batch.agg(F.max("received_at").alias("m")).first()["m"]
        if last is None:
            return
        seen = latest_changes(self.changes().unionByName(batch))
        state = update_by_key(
            self.product.select("product_id", "category_id", "name", "price"),
            seen,
            ["product_id"],
            ["category_id", "name", "price"],
        ).join(self.category.select("category_id", "category_name"), "category_id", "left")
        result = merge(self.dimension(), state, last.date())
        attempt = self.log.new_attempt()
        self.log.write("latest_changes", attempt, seen)
        self.log.write("dim_product", attempt, result.dimension)
        self.log.commit(batch_id, attempt)

    def start(self, landing_dir: str, max_files: int | None = None):
        stream = stream_table(self.spark, landing_dir, "product_changes", max_files)
        return (
            stream.writeStream.foreachBatch(self.process)
            .option("checkpointLocation", f"{self.log.root}/_checkpoints/changes")
            .trigger(availableNow=True)
            .start()
        )


def product_changes_stream_merge(spark: SparkSession, source_dir: str, max_files: int | None = FILES_PER_BATCH) -> DataFrame:
    """The product dimension after merging the whole change feed as it arrives."""
    from tillstar.plans.warehouse import clean, published_star
    from tillstar.session import warehouse_dir

    src = clean(spark, source_dir)
    job = ProductMerge(
        spark,
        f"{warehouse_dir(spark, source_dir)}/streams/product_changes",
        published_star(spark, source_dir)["dim_product"],
        src["product"],
        src["category"],
    )
    run_available(job.start(source_dir, max_files))
    return job.dimension()
