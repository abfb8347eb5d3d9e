"""A hand-checked retail fixture: every expected value was worked out by hand.

Names, e-mails and phones below are made up for the test.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.conftest import D, as_rows, write_tables
from tillstar.functions.money import line_total
from tillstar.plans import reports, warehouse
from tillstar.plans.warehouse import published_star
from tillstar.sources.intake import clean_source, ensure_intake
from tillstar.operators.deletes import delete_rows
from tillstar.session import warehouse_dir
from tillstar.sources.writes import insert_if_absent

TS = dt.datetime


def fixture_tables():
    seen = TS(2025, 1, 5)
    return {
        "regions": [(1, "North"), (2, "South")],
        "category": [(1, "Home"), (2, "Toys")],
        "branch": [(1, "Alton", 1), (2, "Brill", 2), (3, "Brill", 2)],
        "product": [(1, 1, "Lamp", D("10.00")), (2, 2, "Kite", D("5.50")), (3, 2, "Yoyo", D("2.00"))],
        "customer_accounts": [
            (1, "Ann", "Ash", "555-0101", "ann@example.com", None),
            (2, "Bob", "Birch", "555-0102", "bob@example.com", "1 Elm St"),
            (3, "Walk-in", "Guest", "555-0103", "guest@example.com", None),
        ],
        "employee": [
            (1, "Sam", "Lee", "sam1@example.com", 1),
            (2, "Sam", "Lee", "sam2@example.com", 2),
        ],
        "order_headers": [
            (1, 1, TS(2024, 1, 2, 9, 0), 1, 1, seen),
            (2, 2, TS(2024, 12, 30, 23, 59), 2, 2, seen),
            (3, 1, TS(2025, 1, 2, 12, 0), 1, None, seen),
            (4, 3, TS(2025, 1, 3, 8, 0), 1, 1, seen),
        ],
        "order_items": [
            (1, 1, 1, 2, D("10.00")),
            (1, 2, 2, 2, D("5.00")),
            (2, 1, 1, 4, D("10.00")),
            (3, 1, 1, 1, D("10.00")),
        ],
        "product_changes": [],
    }


@pytest.fixture(scope="module")
def fixture_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    return write_tables(spark, folder, fixture_tables())


@pytest.fixture(scope="module")
def star(spark, fixture_dir):
    return published_star(spark, fixture_dir)


def test_calendar_covers_orders_without_items(star):
    assert star["dim_time"].count() == 368


def test_fact_uses_the_charged_price(star):
    fact = star["fact_retail"]
    assert fact.count() == 4
    assert fact.agg(F.sum("line_total")).first()[0] == D("80.00")


def test_category_monthly_sales_order_and_years(star):
    rows = [tuple(r) for r in reports.category_monthly_sales(star).collect()]
    assert rows == [
        (2024, 1, "Home", 2, D("20.00")),
        (2024, 12, "Home", 4, D("40.00")),
        (2025, 1, "Home", 1, D("10.00")),
        (2024, 1, "Toys", 2, D("10.00")),
    ]


def test_branch_revenue_skips_idle_branch(star):
    rows = as_rows(reports.branch_revenue(star).collect())
    assert rows == [(1, "North", 40.0), (2, "South", 40.0)]


def test_top_decile_tie_goes_to_lower_id(star):
    rows = reports.top_decile_customers(star).collect()
    assert [r["customer_id"] for r in rows] == [1]


def test_top_decile_category_mix(star):
    rows = [tuple(r) for r in reports.top_decile_category_mix(star).collect()]
    assert rows == [("Home", D("30.00"), 3), ("Toys", D("10.00"), 2)]


def test_weekly_average_pairs_calendar_year_with_iso_week(star):
    rows = [tuple(r) for r in reports.weekly_avg_order_value(star).collect()]
    assert rows == [(2024, 1, 35.0), (2025, 1, 10.0)]


def test_unsold_pairs(star):
    rows = {(r["product_key"], r["branch_key"]) for r in reports.unsold_products(star).collect()}
    assert len(rows) == 6
    assert not rows & {(1, 1), (2, 1), (1, 2)}


def test_rep_quarterly_keeps_no_rep_group_last(star):
    rows = [(r[0], r[3], r[4], r[5]) for r in reports.rep_quarterly_revenue(star).collect()]
    assert rows == [(1, 2024, 1, D("30.00")), (2, 2024, 4, D("40.00")), (None, 2025, 1, D("10.00"))]


def test_pivot_keeps_missing_cells_null(star):
    rows = {r["period"]: r for r in reports.category_revenue_pivot(star).collect()}
    assert rows["2024-12"]["Toys"] is None and rows["2025-01"]["Toys"] is None
    assert rows["2024-01"]["Toys"] == D("10.00")


def test_namesakes_share_a_label(star):
    assert [r["rep"] for r in reports.rep_directory(star).collect()] == ["Sam Lee"]
    series = reports.rep_series(star, "Sam Lee").collect()
    assert [(r["employee_id"], r["period"]) for r in series] == [(1, "2024 Q1"), (2, "2024 Q4")]


def test_overview_counts(star):
    row = reports.warehouse_overview(star).first()
    assert tuple(row) == (3, 4, 3, 3)


def test_insert_if_absent_stored_rows_win_then_first_in_batch(spark, star):
    stored = spark.createDataFrame(
        [(1, 1, 1, 2, D("10.00")), (1, 2, 2, 2, D("5.00"))],
        "order_id long, line_no int, product_id long, quantity int, unit_price decimal(10,2)",
    )
    batch = spark.createDataFrame(
        [(1, 3, 1, 9, D("10.00")), (4, 1, 3, 1, D("2.00")), (4, 2, 3, 7, D("2.00"))], stored.schema
    )
    after = insert_if_absent(stored, batch, ["order_id", "product_id"], ["line_no"])
    added = as_rows(after.subtract(stored).collect())
    assert added == [(4, 1, 3, 1, 2.0)]
    again = insert_if_absent(after, batch, ["order_id", "product_id"], ["line_no"])
    assert again.count() == after.count()


def test_delete_actions(spark, fixture_dir):
    run = ensure_intake(spark, fixture_dir, warehouse_dir(spark, fixture_dir))
    src = clean_source(spark, run)
    one = spark.createDataFrame([(1,)], "order_id long")
    res = delete_rows(src, "order_headers", "order_id", one)
    effects = {r["effect"]: r["rows"] for r in res.effects.collect()}
    assert effects["order_items_cascaded"] == 2 and not res.refused
    assert res.source["order_items"].count() == 2
    emp = spark.createDataFrame([(1,)], "employee_id long")
    res2 = delete_rows(src, "employee", "employee_id", emp)
    nulled = res2.source["order_headers"].filter(F.col("employee_id").isNull()).select("order_id").collect()
    assert sorted(r[0] for r in nulled) == [1, 3, 4]
    prod = spark.createDataFrame([(1,)], "product_id long")
    res3 = delete_rows(src, "product", "product_id", prod)
    assert res3.refused
    assert res3.source["product"].count() == 3


def test_line_total_overflow_fails(spark):
    df = spark.createDataFrame([(100, D("1000000.00"))], "q int, p decimal(10,2)")
    with pytest.raises(PySparkException):
        df.select(line_total(F.col("q"), F.col("p"))).collect()


def test_second_load_changes_nothing(spark, fixture_dir):
    first = {r["table_name"]: r["rows"] for r in warehouse.warehouse_load(spark, fixture_dir).collect()}
    second = {r["table_name"]: r["rows"] for r in warehouse.warehouse_load(spark, fixture_dir).collect()}
    assert first == second
    assert first["fact_retail"] == 4
