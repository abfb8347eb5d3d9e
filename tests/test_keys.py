"""Global numbering and tiles: exact, dense and independent of partitioning."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillstar.operators import keys
from tillstar.operators.keys import Order, assign_keys, cluster_by, global_rank, tiles_from_rank
from tillstar.plans.warehouse import resolve_line_keys
from tillstar.sources.intake import run_intake
from tillstar.sources.reports import source_unique_checks


def brute_ntile(n: int, tiles: int) -> list[int]:
    q, r = divmod(n, tiles)
    out = []
    for t in range(1, tiles + 1):
        out += [t] * (q + (1 if t <= r else 0))
    return out


@pytest.mark.parametrize("n", [0, 1, 2, 9, 10, 11, 23, 100, 10282])
def test_tiles_match_ntile(spark, n):
    df = spark.range(1, n + 1).select(F.col("id").alias("rank"), F.lit(n).alias("total"))
    got = [r[0] for r in df.orderBy("rank").select(tiles_from_rank(F.col("rank"), F.col("total"), 10)).collect()]
    assert got == brute_ntile(n, 10)


def test_first_tile_is_ceil_of_a_tenth():
    for n in range(1, 200):
        assert brute_ntile(n, 10).count(1) == math.ceil(n / 10)


def sparse_ids(spark, n: int, partitions: int):
    # Gapped, unordered ids, with one duplicate-heavy second column.
    return spark.range(0, n, numPartitions=partitions).select(
        (F.col("id") * 7919 % 100003).alias("natural_id"), (F.col("id") % 3).alias("other")
    )


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_keys_are_dense_ordered_and_partition_independent(spark, partitions):
    df = sparse_ids(spark, 5000, partitions)
    got = assign_keys(df, "k", ["natural_id"]).select("natural_id", "k").collect()
    expected = sorted(r["natural_id"] for r in df.collect())
    assert sorted(r["k"] for r in got) == list(range(1, 5001))
    assert [r["natural_id"] for r in sorted(got, key=lambda r: r["k"])] == expected


def test_multi_range_equals_single_window(spark):
    df = sparse_ids(spark, 3000, 5).withColumn("v", (F.col("natural_id") % 17).cast("decimal(20,2)"))
    ranked = global_rank(
        df, [Order("v", ascending=False), Order("natural_id")], name="r", with_total="n"
    ).select("natural_id", "r", "n")
    w = Window.orderBy(F.col("v").desc(), F.col("natural_id"))
    brute = df.select("natural_id", F.row_number().over(w).alias("r"))
    assert sorted(map(tuple, ranked.select("natural_id", "r").collect())) == sorted(map(tuple, brute.collect()))
    assert {r["n"] for r in ranked.collect()} == {3000}


def test_heavy_tie_is_ranked_exactly(spark):
    # A third of the rows share one leading value.
    df = spark.range(0, 3000, numPartitions=6).select(
        F.when(F.col("id") % 3 == 0, F.lit(5)).otherwise(F.col("id") % 101).alias("v"),
        (F.col("id") * 7 % 3001).alias("natural_id"),
    )
    ranked = global_rank(df, [Order("v", ascending=False), Order("natural_id")], name="r")
    w = Window.orderBy(F.col("v").desc(), F.col("natural_id"))
    brute = df.select("natural_id", F.row_number().over(w).alias("r"))
    assert sorted(map(tuple, ranked.select("natural_id", "r").collect())) == sorted(map(tuple, brute.collect()))


def test_start_offset_and_empty_input(spark):
    df = spark.range(5).select(F.col("id").alias("x"))
    assert sorted(r[0] for r in assign_keys(df, "k", ["x"], start=11).select("k").collect()) == list(range(11, 16))
    empty = spark.createDataFrame([], "x long")
    assert assign_keys(empty, "k", ["x"]).count() == 0


def test_parts_of_large_tables_hold_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    df = spark.range(5000).select((F.col("id") % 2500).alias("k"))
    parts = [rows for rows in cluster_by(df, "k").rdd.map(lambda r: r[0]).glom().collect() if rows]
    assert len(parts) == 50 and max(map(len, parts)) < 250
    assert sum(len(set(rows)) for rows in parts) == 2500  # equal keys share a part


def test_lines_are_taken_in_by_parts_that_follow_their_number(spark, monkeypatch, scratch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    run_intake(spark, str(data_root() / "sf0.001"), f"{scratch}/run")
    lines = spark.read.parquet(f"{scratch}/run/order_items")
    files = lines.filter("status = 'kept'").select(F.input_file_name()).distinct().count()
    assert files > lines.count() / 200


def test_only_orders_with_lines_need_a_known_customer(spark):
    known = {
        "dim_product": spark.createDataFrame([(1, 11, True)], "product_id long, product_key long, is_current boolean"),
        "dim_branch": spark.createDataFrame([(1, 21)], "branch_id long, branch_key long"),
        "dim_customer": spark.createDataFrame([(1, 31)], "customer_id long, customer_key long"),
        "dim_employee": spark.createDataFrame([(1, 41)], "employee_id long, employee_key long"),
    }
    orders = spark.createDataFrame(
        [(1, 1, None, 1, None), (2, 9, None, 1, 1)],
        "order_id long, customer_id long, order_timestamp timestamp_ntz, branch_id long, employee_id long",
    )
    lines = spark.createDataFrame([(1, 1), (2, 1)], "order_id long, product_id long")
    found = resolve_line_keys(lines.filter("order_id = 1"), orders, known)
    names = ["product_key", "branch_key", "customer_key", "employee_key"]
    assert [tuple(r) for r in found.select(*names).collect()] == [(11, 21, 31, None)]
    with pytest.raises(Exception, match="no customer_key for customer_id 9"):
        resolve_line_keys(lines, orders, known).collect()


def test_keys_of_orders_and_lines_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(keys, "ROWS_PER_TASK", 100)
    source = str(data_root() / "sf0.001")
    lines = spark.read.parquet(f"{source}/order_items.parquet").count()
    assert source_unique_checks(spark, source).rdd.getNumPartitions() > lines / 100
