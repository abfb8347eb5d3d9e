"""Table writes on small made-up rows, and hourly windows that are final when emitted."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import D, data_root, same_rows
from tillstar.plans.warehouse import clean
from tillstar.sources.schemas import ORDERS_SCHEMA, RAW_SCHEMAS
from tillstar.sources.tables import conform
from tillstar.sources.writes import append, first_per_key, is_empty_location, load_if_empty
from tillstar.streaming import orders as order_stream


def lines(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["order_items"])


def test_append_keeps_every_row_and_repeat(spark, scratch):
    target = f"{scratch}/lines"
    first = lines(spark, [(1, 1, 1, 1, D("1.00"))])
    first.write.parquet(target)
    append(lines(spark, [(1, 1, 1, 1, D("1.00")), (2, 1, 3, 2, D("4.00"))]), target)
    assert spark.read.parquet(target).count() == 3


def test_load_if_empty_counts_an_existing_empty_table_as_empty(spark, scratch):
    target = f"{scratch}/t"
    assert is_empty_location(spark, target)
    spark.createDataFrame([], RAW_SCHEMAS["order_items"]).write.parquet(target)
    assert is_empty_location(spark, target)
    batch = lines(spark, [(1, 1, 1, 1, D("1.00")), (1, 2, 2, 1, D("1.00"))])
    assert load_if_empty(batch, target) is True
    assert load_if_empty(batch, target) is False
    assert spark.read.parquet(target).count() == 2


def test_first_per_key_takes_lowest_line_and_collapses_copies(spark):
    rows = lines(
        spark,
        [(1, 3, 7, 5, D("1.00")), (1, 1, 7, 2, D("1.50")), (1, 1, 7, 2, D("1.50")), (2, 2, 7, 1, D("1.50"))],
    )
    got = sorted(tuple(r) for r in first_per_key(rows, ["order_id", "product_id"], ["line_no"]).collect())
    assert got == [(1, 1, 7, 2, D("1.50")), (2, 2, 7, 1, D("1.50"))]


def test_conform_fills_only_absent_columns(spark):
    now = dt.datetime(2026, 1, 1)
    present = spark.createDataFrame(
        [(1, 2, None, 3, None, dt.datetime(2025, 1, 1))], RAW_SCHEMAS["order_headers"]
    )
    kept = conform(present, ORDERS_SCHEMA, now=now).collect()
    assert kept[0]["order_timestamp"] is None and kept[0]["employee_id"] is None
    assert conform(present, ORDERS_SCHEMA, now=now).columns == ORDERS_SCHEMA.fieldNames()
    absent = present.drop("order_timestamp")
    filled = conform(absent, ORDERS_SCHEMA, now=now).collect()
    assert filled[0]["order_timestamp"] == now


@pytest.fixture(scope="module")
def source():
    return str(data_root() / "sf0.001")


def test_hourly_windows_are_final_when_emitted(spark, source, tmp_path):
    data = pq.read_table(f"{source}/order_headers.parquet")
    half = tmp_path / "half"
    full = tmp_path / "full"
    half.mkdir()
    full.mkdir()
    step = -(-data.num_rows // 4)
    for i in range(4):
        path = full / f"order_headers-{i:03d}.parquet"
        pq.write_table(data.slice(i * step, step), str(path))
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        if i < 2:
            shutil.copy2(path, half / path.name)
    src = clean(spark, source)
    early_root = str(tmp_path / "early")
    # Without the end-of-input marker: only windows closed by later arrivals are emitted.
    order_stream.run_available(order_stream.start_orders_dedup(spark, str(half), early_root, 1))
    orders = spark.readStream.schema(RAW_SCHEMAS["order_headers"]).parquet(f"{early_root}/orders")
    windows = (
        order_stream.hourly_revenue(order_stream.hourly_lines(orders, src["order_headers"], src["order_items"]))
        .writeStream.format("parquet")
        .option("checkpointLocation", f"{early_root}/_checkpoints/hourly")
        .trigger(availableNow=True)
        .start(f"{early_root}/hourly")
    )
    order_stream.run_available(windows)
    early = spark.read.parquet(f"{early_root}/hourly").select(*order_stream.HOURLY_COLUMNS)
    final_root = str(tmp_path / "final")
    order_stream.run_hourly(spark, str(full), final_root, src, max_files=1, complete=True)
    final = spark.read.parquet(f"{final_root}/hourly").select(*order_stream.HOURLY_COLUMNS)
    assert early.count() > 0
    assert same_rows(early.join(final, order_stream.HOURLY_COLUMNS, "left_semi").collect(), early.collect())
    assert final.filter(F.col("lines") <= 0).count() == 0


def test_loaded_tables_are_stored_compactly(spark, scratch):
    assert load_if_empty(spark.range(5).coalesce(1), f"{scratch}/t")
    (path,) = glob.glob(f"{scratch}/t/*.parquet")
    assert pq.ParquetFile(path).metadata.row_group(0).column(0).compression == "ZSTD"
