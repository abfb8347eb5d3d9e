"""Customer-clustered copy of the fact for fast reads of one customer.

The fact is written range-partitioned and sorted by ``customer_key``, so
each file covers one key range and Parquet min/max statistics let a filter
on one customer skip the files and row groups of every other customer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.sources.publish import build_once
from tillstar.sources.schemas import STAR_SCHEMAS
from tillstar.sources.writes import write_clustered


def clustered_fact(spark: SparkSession, star: dict[str, DataFrame], layer: str) -> DataFrame:
    """The fact stored clustered by customer key (written once per layer)."""
    run = build_once(spark, layer, lambda r: write_clustered(star["fact_retail"], f"{r}/fact_retail", "customer_key", "fact_key"))
    return spark.read.schema(STAR_SCHEMAS["fact_retail"]).parquet(f"{run}/fact_retail")


def customer_purchases(star: dict[str, DataFrame], clustered: DataFrame, customer_id: int) -> DataFrame:
    """Every fact row of one customer, with its customer and product ids.

    The customer's key is looked up first and used as a literal, so the
    filter reaches the Parquet scan and prunes by statistics.
    """
    keys = [
        r["customer_key"]
        for r in star["dim_customer"].filter(F.col("customer_id") == F.lit(customer_id)).select("customer_key").collect()
    ]
    product = star["dim_product"].select("product_key", "product_id")
    rows = clustered.filter(F.col("customer_key").isin(keys) if keys else F.lit(False))
    return rows.join(product, "product_key").select(
        "fact_key",
        F.lit(customer_id).cast("long").alias("customer_id"),
        "order_id",
        "product_id",
        "date_key",
        "quantity",
        "unit_price",
        "line_total",
    )


def customer_fact_lookup(spark: SparkSession, source_dir: str, customer_id: int = 3) -> DataFrame:
    """Purchases of one customer (the walk-in guest account unless told otherwise)."""
    from tillstar.plans.warehouse import published_star
    from tillstar.session import warehouse_dir

    star = published_star(spark, source_dir)
    clustered = clustered_fact(spark, star, f"{warehouse_dir(spark, source_dir)}/fact_by_customer")
    return customer_purchases(star, clustered, customer_id)
