"""Streaming jobs over many micro-batches equal their batch counterparts; restarts change nothing."""

from __future__ import annotations

import os
import shutil
import time

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root, same_rows
from tillstar import sql as reference
from tillstar.plans.warehouse import clean, published_star
from tillstar.session import warehouse_dir
from tillstar.sources.intake import flagged_table, clean_table, ensure_intake
from tillstar.sources.reports import orders_dedup
from tillstar.streaming import orders as order_stream
from tillstar.streaming.lines import LineIngest


def split_into_landing(table: str, source: str, landing: str, parts: int) -> None:
    """Cut a raw table into ``parts`` files in file order, oldest first."""
    data = pq.read_table(f"{source}/{table}.parquet")
    step = -(-data.num_rows // parts)
    now = time.time() - 1000
    for i in range(parts):
        path = f"{landing}/{table}-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), path)
        os.utime(path, (now + i, now + i))


@pytest.fixture(scope="module")
def source():
    return str(data_root() / "sf0.001")


@pytest.fixture(scope="module")
def landing(tmp_path_factory, source):
    folder = str(tmp_path_factory.mktemp("landing"))
    split_into_landing("order_headers", source, folder, 5)
    split_into_landing("order_items", source, folder, 4)
    split_into_landing("product_changes", source, folder, 3)
    return folder


def test_orders_dedup_stream_equals_batch_and_survives_restart(spark, source, landing, scratch):
    for _ in range(2):
        order_stream.run_available(order_stream.start_orders_dedup(spark, landing, scratch, 1))
        got = order_stream.read_orders(spark, scratch)
        assert got.count() == got.select("order_id").distinct().count()
        assert same_rows(got.collect(), orders_dedup(spark, source).collect())


def test_hourly_revenue_stream_matches_reference(spark, source, landing, scratch):
    src = clean(spark, source)
    # The first run sees only the older files; the second goes on, and a third changes nothing.
    early = f"{scratch}/early"
    os.makedirs(early)
    names = sorted(n for n in os.listdir(landing) if n.startswith("order_headers"))
    for k, complete in ((2, False), (len(names), True), (len(names), True)):
        for name in names[:k]:
            shutil.copy2(f"{landing}/{name}", f"{early}/{name}")
        order_stream.run_hourly(spark, early, scratch, src, max_files=1, complete=complete)
    got = spark.read.parquet(f"{scratch}/hourly").select(*order_stream.HOURLY_COLUMNS).collect()
    con = duckdb.connect()
    for t in ("regions", "category", "branch", "employee", "product", "customer_accounts", "order_headers", "order_items"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    expected = con.execute(reference.reference_sql("hourly_branch_revenue_stream")).fetchall()
    assert same_rows(got, expected)
    late = spark.read.parquet(f"{scratch}/late")
    assert late.filter(F.col("ingested_at") < F.col("window_start") + F.expr("INTERVAL 2 HOURS")).count() == 0


def test_line_stream_builds_the_fact(spark, source, landing, scratch):
    wh = warehouse_dir(spark, source)
    run = ensure_intake(spark, source, wh)
    star = published_star(spark, source)
    ingest = LineIngest(
        spark,
        scratch,
        flagged_table(spark, run, "order_headers"),
        flagged_table(spark, run, "product"),
        clean_table(spark, run, "order_headers"),
        {k: v for k, v in star.items() if k != "fact_retail"},
    )
    for _ in range(2):
        order_stream.run_available(ingest.start(landing, 1))
    fact = ingest.fact()
    assert fact.count() == fact.select("fact_key").distinct().count()
    cols = ["order_id", "product_key", "branch_key", "customer_key", "employee_key", "date_key", "quantity",
            "unit_price", "line_total"]
    assert same_rows(fact.select(*cols).collect(), star["fact_retail"].select(*cols).collect())
    quarantined = ingest.quarantine().drop("rules").distinct()
    expected = flagged_table(spark, run, "order_items").filter("status = 'quarantined'").drop("rules", "status")
    assert same_rows(quarantined.collect(), expected.collect())


def test_a_batch_of_lines_is_read_twice_at_most(spark, source, scratch):
    run = ensure_intake(spark, source, warehouse_dir(spark, source))
    star = published_star(spark, source)
    ingest = LineIngest(
        spark,
        scratch,
        flagged_table(spark, run, "order_headers"),
        flagged_table(spark, run, "product"),
        clean_table(spark, run, "order_headers"),
        {k: v for k, v in star.items() if k != "fact_retail"},
    )
    lines = spark.read.parquet(f"{source}/order_items.parquet")
    reads = spark.sparkContext.accumulator(0)

    def counted(row):
        reads.add(1)
        return row

    ingest.process(spark.createDataFrame(lines.rdd.map(counted), lines.schema), 0)
    assert ingest.fact().count() == star["fact_retail"].count()
    assert reads.value <= 2 * lines.count()
