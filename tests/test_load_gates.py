"""What stops a load from publishing, and the totals every report must agree on."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import D, data_root
from tillstar.plans import jobs
from tillstar.plans.warehouse import LoadBlocked, require_clean, star_integrity_checks
from tillstar.sources import publish
from tillstar.sources.schemas import RAW_SCHEMAS, STAR_SCHEMAS


def test_rule_gate_blocks_a_violating_source(spark):
    # A made-up order line with quantity 0.
    lines = spark.createDataFrame([(1, 1, 1, 0, D("1.00"))], RAW_SCHEMAS["order_items"])
    with pytest.raises(LoadBlocked, match="order_items.quantity positive=1"):
        require_clean({"order_items": lines})


def test_star_checks_count_each_planted_fault(spark):
    day = dt.date(2025, 1, 2)
    star = {
        "dim_time": spark.createDataFrame([(20250102, day, 1, 1, 2025, 1)], STAR_SCHEMAS["dim_time"]),
        "dim_employee": spark.createDataFrame([(1, 1, "A", "B", "a@example.com")], STAR_SCHEMAS["dim_employee"]),
        "dim_branch": spark.createDataFrame(
            [(1, 1, "X", 1, "North"), (1, 2, "Y", 1, "North")], STAR_SCHEMAS["dim_branch"]
        ),
        "dim_customer": spark.createDataFrame(
            [(1, 1, "A", "B", "555", "c@example.com", None)], STAR_SCHEMAS["dim_customer"]
        ),
        "dim_product": spark.createDataFrame(
            [(1, 1, 1, "Home", "Lamp", D("0.00"), day, None, True),
             (2, 1, 1, "Home", "Lamp", D("1.00"), day, None, True)],
            STAR_SCHEMAS["dim_product"],
        ),
        "fact_retail": spark.createDataFrame(
            [
                (1, 20250102, 1, 1, 1, None, 1, 2, D("1.00"), D("2.00")),
                (2, 20250103, 9, 1, 7, 5, 1, 0, D("-1.00"), D("3.00")),
            ],
            STAR_SCHEMAS["fact_retail"],
        ),
    }
    kept = spark.createDataFrame([(1, 1, 1, 2, D("1.00"))], RAW_SCHEMAS["order_items"])
    got = {r["check_name"]: r["violations"] for r in star_integrity_checks(star, kept).collect()}
    assert got == {
        "fact_date_key_missing": 1,
        "fact_product_key_missing": 1,
        "fact_branch_key_missing": 0,
        "fact_customer_key_missing": 1,
        "fact_employee_key_missing": 1,
        "fact_rows_vs_kept_lines": 1,
        "fact_quantity_not_positive": 1,
        "fact_unit_price_negative": 1,
        "fact_line_total_wrong": 1,
        "product_price_not_positive": 1,
        "products_without_one_current_version": 1,
        "repeated_surrogate_keys": 1,
    }


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_reconcile_with_the_fact(spark, scale):
    row = jobs.fact_revenue_reconciliation(spark, str(data_root() / scale)).first()
    assert row["fact_rows"] == row["kept_lines"] > 0
    revenues = {
        row[c]
        for c in ("total_revenue", "category_monthly_revenue", "branch_revenue", "region_revenue", "rep_quarterly_revenue")
    }
    assert len(revenues) == 1


def test_marker_folder_without_rows_is_unpublished(spark, scratch):
    layer = f"{scratch}/layer"
    os.makedirs(f"{layer}/{publish.MARKER}")
    assert publish.published_run(spark, layer) is None
    run = publish.build_once(spark, layer, lambda folder: None)
    assert publish.published_run(spark, layer) == run


def test_a_replacement_is_read_at_once(spark, scratch):
    layer = f"{scratch}/layer"
    for run in ("run-a", "run-b"):
        publish.publish(spark, layer, f"{layer}/{run}", replace=True)
        assert publish.published_run(spark, layer) == f"{layer}/{run}"
