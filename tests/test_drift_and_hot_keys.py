"""Extracts whose columns changed, and a customer with a large share of the fact."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillstar.sources.intake import KEPT, distinct_rows, flag_table
from tillstar.sources.schemas import RAW_SCHEMAS
from tillstar.sources.tables import read_table
from tillstar.sources.writes import write_clustered


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_unchanged_extracts_are_read(spark, folder):
    for name in RAW_SCHEMAS:
        assert read_table(spark, f"{data_root()}/{folder}", name).columns == RAW_SCHEMAS[name].names


def test_renamed_or_retyped_column_stops_the_read(spark, scratch):
    made = spark.createDataFrame([], RAW_SCHEMAS["order_headers"])
    made.withColumnRenamed("employee_id", "rep_id").write.parquet(f"{scratch}/a/order_headers.parquet")
    made.withColumn("customer_id", F.col("customer_id").cast("string")).write.parquet(f"{scratch}/b/order_headers.parquet")
    with pytest.raises(ValueError, match="employee_id"):
        read_table(spark, f"{scratch}/a", "order_headers")
    with pytest.raises(ValueError, match="customer_id"):
        read_table(spark, f"{scratch}/b", "order_headers")


@pytest.mark.parametrize("change", ["renamed", "retyped"])
def test_one_drifted_file_of_a_folder_stops_the_read(spark, scratch, change):
    good = spark.createDataFrame([(n, "x") for n in range(20)], RAW_SCHEMAS["regions"]).repartition(4)
    good.write.parquet(f"{scratch}/regions.parquet")
    assert read_table(spark, scratch, "regions").count() == 20
    late = good.limit(1).withColumnRenamed("name", "title") if change == "renamed" else good.limit(1).withColumn("name", F.lit(5))
    late.write.mode("append").parquet(f"{scratch}/regions.parquet")
    with pytest.raises(ValueError, match="title|types|name"):
        read_table(spark, scratch, "regions")


def test_a_large_customer_spans_several_files(spark, scratch):
    fact = spark.range(3000).select(F.when(F.col("id") % 3 == 0, 3).otherwise(F.col("id")).alias("customer_key"), F.col("id").alias("fact_key"))
    write_clustered(fact, f"{scratch}/fact", "customer_key", "fact_key", files=8)
    stored = spark.read.parquet(f"{scratch}/fact").withColumn("file", F.input_file_name())
    assert stored.count() == 3000
    assert 1 < stored.where("customer_key = 3").select("file").distinct().count() < 5


def test_orders_move_once_to_be_made_distinct_and_meet_their_customers(spark):
    folder = f"{data_root()}/sf0.001"
    parents = {t: read_table(spark, folder, t).withColumn("status", F.lit(KEPT)) for t in ("customer_accounts", "branch", "employee")}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as with customers too many to broadcast
    try:
        orders = distinct_rows("order_headers", read_table(spark, folder, "order_headers"))
        plan = flag_table("order_headers", orders, parents)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "REPARTITION_BY_COL" in plan
    assert "hashpartitioning(order_id" not in plan  # a distinct of its own would hash all columns
