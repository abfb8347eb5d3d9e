"""Physical plans: no pair-forming joins or Python stages, pruned scans, pushed filters."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_root
from tillstar.plans import insights, reports
from tillstar.plans.documents import order_documents
from tillstar.plans.drilldown import sales_drilldown
from tillstar.plans.lookup import clustered_fact, customer_purchases
from tillstar.plans.warehouse import published_star

FORBIDDEN = re.compile(r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython|PythonUDF")

REPORTS = [
    reports.category_monthly_sales,
    reports.branch_revenue,
    reports.region_revenue,
    reports.customer_lifetime_value,
    reports.top_decile_customers,
    reports.top_decile_category_mix,
    reports.order_totals,
    reports.weekly_avg_order_value,
    reports.unsold_products,
    reports.rep_quarterly_revenue,
    reports.warehouse_overview,
    insights.approx_distinct_customers_by_branch_month,
    insights.customer_value_segments,
]


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def star(spark):
    return published_star(spark, str(data_root() / "sf0.001"))


@pytest.mark.parametrize("report", REPORTS, ids=lambda f: f.__name__)
def test_no_pair_forming_join_or_python_stage(star, report):
    assert not FORBIDDEN.findall(plan_of(report(star)))


def test_fact_scan_reads_only_needed_columns(star):
    plan = plan_of(reports.category_monthly_sales(star))
    fact_scans = [s for s in re.findall(r"ReadSchema: (struct<[^\n]*>)", plan) if "line_total" in s]
    assert fact_scans
    for schema in fact_scans:
        assert "customer_key" not in schema and "order_id" not in schema


def test_customer_filter_reaches_the_parquet_scan(spark, star, tmp_path):
    clustered = clustered_fact(spark, star, str(tmp_path / "by_customer"))
    plan = plan_of(customer_purchases(star, clustered, 3))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", plan)
    assert any("customer_key" in p for p in pushed)


def test_drilldown_does_not_copy_customers_for_every_level(star):
    copied = re.findall(r"\) Expand[^\n]*\nInput \[\d+\]: (\[[^\n]*\])", plan_of(sales_drilldown(star)))
    assert copied
    assert not any("customer_key" in columns for columns in copied)


def test_texts_of_products_are_not_shuffled_for_order_documents(star):
    moved = re.findall(r"\) Exchange[^\n]*\nInput \[\d+\]: (\[[^\n]*\])", plan_of(order_documents(star)))
    assert moved
    assert not any("category_name" in columns or "lines" in columns for columns in moved)
