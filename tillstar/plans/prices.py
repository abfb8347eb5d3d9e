"""Type 2 history of list prices, beside the product dimension's history of categories."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.plans.scd2 import dedup_changes
from tillstar.plans.warehouse import LOAD_DATE, clean
from tillstar.session import warehouse_dir
from tillstar.sources.publish import build_once
from tillstar.sources.tables import read_table


def price_history(products: DataFrame, changes: DataFrame, start: dt.date = LOAD_DATE) -> DataFrame:
    """Unbroken runs of days with one price, from ``start`` on.

    ``products`` has the price on ``start`` before any change. A day's price is
    that of the latest change up to its end, by ``changed_at`` and then
    ``change_id``. Changes of other products, from before ``start`` or without
    a price above 0 are ignored.
    """
    first = F.lit(start).cast("date")
    known = products.select("product_id", "price")
    valid = dedup_changes(changes).where((F.col("price") > 0) & (F.to_date("changed_at") >= first))
    states = known.select(
        "product_id", first.alias("day"), F.lit(None).cast("timestamp_ntz").alias("changed_at"), F.lit(None).cast("long").alias("change_id"), "price"
    ).unionByName(
        valid.join(known.select("product_id"), "product_id", "left_semi").select(
            "product_id", F.to_date("changed_at").alias("day"), "changed_at", "change_id", "price"
        )
    )
    # The last state of a day counts; the list price, without a time, comes before any change.
    daily = states.groupBy("product_id", "day").agg(F.max(F.struct("changed_at", "change_id", "price"))["price"].alias("price"))
    in_time = Window.partitionBy("product_id").orderBy("day")
    runs = daily.withColumn("before", F.lag("price").over(in_time)).where(
        F.col("before").isNull() | (F.col("price") != F.col("before"))
    )
    until = F.lead("day").over(in_time)
    return runs.select(
        "product_id", "price", F.col("day").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current")
    )


def product_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """The price history of all products of the dimension, written once per set of extracts."""

    def write(run: str) -> None:
        source = clean(spark, source_dir)
        # The dimension's products: those of a known category.
        products = source["product"].join(source["category"].select("category_id"), "category_id", "left_semi")
        history = price_history(products, read_table(spark, source_dir, "product_changes"))
        history.write.mode("errorifexists").parquet(f"{run}/price_history")

    run = build_once(spark, f"{warehouse_dir(spark, source_dir)}/price_history", write)
    return spark.read.parquet(f"{run}/price_history")
