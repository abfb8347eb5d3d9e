"""Every order as one self-contained document, stored so that one order is found without reading the rest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.labels import full_name
from tillstar.functions.money import money_sum
from tillstar.operators.keys import parts_for
from tillstar.plans.reports import Star
from tillstar.session import warehouse_dir
from tillstar.sources.publish import build_once

LINE = ("product_id", "name", "category_name", "quantity", "unit_price", "line_total")
ORDER = ("order_id", "date_key", "customer_key", "branch_key", "employee_key")


def order_documents(star: Star) -> DataFrame:
    """One row per order with its customer, branch, rep, total and lines (in product order).

    The rows come in ranges of order ids. Customers can be too many to
    broadcast, so each order's customer is found first and then travels to the
    order's range beside its lines. Lines travel without their product's texts,
    which are added where the documents are put together.
    """
    name = full_name(F.col("first_name"), F.col("last_name"))
    fact = star["fact_retail"]
    lines = fact.select(*ORDER, "product_key", "quantity", "unit_price", "line_total")
    customers = star["dim_customer"].select("customer_key", "customer_id", name.alias("customer"))
    buyers = fact.select(*ORDER).distinct().join(customers, "customer_key")
    products = star["dim_product"].select("product_key", "product_id", "name", "category_name")
    orders = (
        lines.unionByName(buyers, allowMissingColumns=True)
        .repartitionByRange(parts_for(fact), "order_id")
        .join(products, "product_key", "left")
        .groupBy(*ORDER)
        .agg(
            F.max("customer_id").alias("customer_id"),
            F.max("customer").alias("customer"),
            money_sum(F.when(F.col("product_id").isNotNull(), F.col("line_total"))).alias("total"),
            F.sort_array(F.collect_list(F.when(F.col("product_id").isNotNull(), F.struct(*LINE)))).alias("lines"),
        )
        .where("customer_id IS NOT NULL AND size(lines) > 0")
    )
    return (
        orders.join(star["dim_time"].select("date_key", F.col("full_date").alias("order_date")), "date_key")
        .join(star["dim_branch"].select("branch_key", "branch_id", "city", "region_name"), "branch_key")
        .join(star["dim_employee"].select("employee_key", "employee_id", name.alias("rep")), "employee_key", "left")
        .select(
            "order_id", "order_date", "customer_id", "customer", "branch_id", "city", "region_name", "employee_id", "rep", "total", "lines"
        )
    )


def published_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All order documents, written once per set of extracts.

    Each file holds a range of order ids, so a filter on ``order_id`` skips
    the files without it.
    """
    from tillstar.plans.warehouse import published_star

    def write(run: str) -> None:
        documents = order_documents(published_star(spark, source_dir)).sortWithinPartitions("order_id", "order_date")
        documents.write.mode("errorifexists").option("compression", "zstd").parquet(f"{run}/orders")

    run = build_once(spark, f"{warehouse_dir(spark, source_dir)}/order_documents", write)
    return spark.read.parquet(f"{run}/orders")
