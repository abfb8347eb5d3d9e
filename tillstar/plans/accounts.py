"""Merge customer accounts that share an e-mail, and move their orders to one of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.labels import email_key
from tillstar.functions.money import line_total, money_sum
from tillstar.operators.keys import cluster_by
from tillstar.session import warehouse_dir
from tillstar.sources.intake import KEPT, QUARANTINED, distinct_rows, ensure_intake, flag_table, flagged_table
from tillstar.sources.publish import build_once
from tillstar.sources.schemas import RAW_SCHEMAS
from tillstar.sources.tables import read_table

# Broken by the row itself, whatever the other accounts are.
OWN_RULES = ("not_null", "max_length")


def merged_accounts(accounts: DataFrame) -> DataFrame:
    """(customer_id, survivor, accounts) of every account.

    Accounts with the same e-mail, but for case and outer white space, form a
    group whose lowest id survives. An account without an e-mail stays alone.
    """
    key = email_key(F.col("email"))
    keyed = accounts.select("customer_id", F.when(key != "", key).alias("key"))
    groups = keyed.where("key IS NOT NULL").groupBy("key").agg(
        F.min("customer_id").alias("survivor"), F.count_distinct("customer_id").alias("accounts")
    )
    return keyed.join(groups, "key", "left").select(
        "customer_id", F.coalesce("survivor", "customer_id").alias("survivor"), F.coalesce("accounts", F.lit(1)).alias("accounts")
    )


def moved_orders(orders: DataFrame, merged: DataFrame) -> DataFrame:
    """Orders under their surviving customer's id, with the former one as ``original_id``."""
    ids = merged.select(F.col("customer_id").alias("original_id"), "survivor")
    return (
        orders.withColumnRenamed("customer_id", "original_id")
        .join(ids, "original_id", "left")
        .withColumn("customer_id", F.coalesce("survivor", "original_id"))
        .select(*orders.columns, "original_id")
    )


def write_merge(spark: SparkSession, source_dir: str, intake: str, run: str) -> None:
    """Write customers, merged, orders and lines after the merge into ``run``.

    Orders and lines pass the rules of source intake again, now with the
    surviving customers as the customers.
    """

    def write(rows: DataFrame, name: str) -> DataFrame:
        rows.write.mode("errorifexists").option("compression", "zstd").parquet(f"{run}/{name}")
        return spark.read.parquet(f"{run}/{name}")

    flagged = {t: flagged_table(spark, intake, t) for t in ("branch", "employee", "product", "customer_accounts")}
    sound = flagged["customer_accounts"].where(~F.arrays_overlap("rules", F.array(*map(F.lit, OWN_RULES))))
    accounts = sound.select(*RAW_SCHEMAS["customer_accounts"].names)
    merged = write(merged_accounts(accounts), "merged")
    survivors = merged.where("customer_id = survivor").select("customer_id")
    customers = write(accounts.join(survivors, "customer_id", "left_semi"), "customers")
    orders = write(moved_orders(distinct_rows("order_headers", read_table(spark, source_dir, "order_headers")), merged), "orders")
    parents = flagged | {"customer_accounts": customers.withColumn("status", F.lit(KEPT))}
    headers = write(flag_table("order_headers", distinct_rows("order_headers", orders.drop("original_id")), parents), "checked_orders")
    lines = distinct_rows("order_items", read_table(spark, source_dir, "order_items"))
    write(flag_table("order_items", lines, parents | {"order_headers": headers}), "checked_lines")


def merged_purchases(spark: SparkSession, intake: str, run: str) -> DataFrame:
    """Purchases of each surviving customer, and the part of them that intake alone would have lost."""
    lines = spark.read.parquet(f"{run}/checked_lines").where(F.col("status") == KEPT)
    per_order = lines.groupBy("order_id").agg(money_sum(line_total(F.col("quantity"), F.col("unit_price"))).alias("total"))
    orders = spark.read.parquet(f"{run}/orders").select("order_id", "customer_id", "original_id")
    orders = cluster_by(orders, "order_id").distinct()  # the sums are joined without another shuffle
    spent = per_order.join(orders, "order_id").groupBy("customer_id", "original_id").agg(F.sum("total").alias("total"))
    lost = flagged_table(spark, intake, "customer_accounts").where(F.col("status") == QUARANTINED)
    lost = lost.select(F.col("customer_id").alias("original_id"), F.lit(True).alias("lost")).distinct()
    sums = spent.join(lost, "original_id", "left").groupBy("customer_id").agg(
        money_sum("total").alias("total_purchase"),
        money_sum(F.when(F.col("lost"), F.col("total")).otherwise(0)).alias("recovered_purchase"),
    )
    sizes = spark.read.parquet(f"{run}/merged").where("customer_id = survivor").select("customer_id", "accounts").distinct()
    return sums.join(sizes, "customer_id").select("customer_id", "accounts", "total_purchase", "recovered_purchase")


def customer_account_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge repeated customer accounts (once per set of extracts); purchases of every surviving customer."""
    warehouse = warehouse_dir(spark, source_dir)
    intake = ensure_intake(spark, source_dir, warehouse)
    run = build_once(spark, f"{warehouse}/merged_accounts", lambda r: write_merge(spark, source_dir, intake, r))
    return merged_purchases(spark, intake, run)
