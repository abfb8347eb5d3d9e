"""Buying patterns, price runs and account merging on small rows worked out by hand. All people are made up for the test."""

from __future__ import annotations

import datetime as dt
import re

from tests.conftest import D, as_rows, data_root
from tillstar.plans import patterns
from tillstar.plans.accounts import customer_account_merge, merged_accounts
from tillstar.plans.patterns import customer_cohort_retention, product_companions
from tillstar.plans.prices import price_history
from tillstar.sources.schemas import RAW_SCHEMAS, STAR_SCHEMAS


def fact(spark, rows):
    """Fact rows from (order_id, customer_key, product_key, date_key, total)."""
    full = [(n, day, product, 1, customer, None, order, 1, D(total), D(total)) for n, (order, customer, product, day, total) in enumerate(rows)]
    return spark.createDataFrame(full, STAR_SCHEMAS["fact_retail"])


def test_companions_of_products_and_ties(spark):
    products = spark.createDataFrame([(k, 10 * k) for k in range(1, 5)], "product_key long, product_id long")
    sales = [(1, p) for p in (1, 2, 3)] + [(2, p) for p in (1, 2)] + [(3, 3), (4, 4)]
    star = {"dim_product": products, "fact_retail": fact(spark, [(o, 1, p, 20250101, "1.00") for o, p in sales])}
    assert as_rows(product_companions(star).collect()) == as_rows(
        [(10, 1, 20, 2, 1.0), (10, 2, 30, 1, 1 / 3), (20, 1, 10, 2, 1.0), (20, 2, 30, 1, 1 / 3), (30, 1, 10, 1, 1 / 3), (30, 2, 20, 1, 1 / 3)]
    )
    assert {r.companion_id for r in product_companions(star, most=1).collect()} == {10, 20}


def test_pairs_are_counted_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(patterns, "PAIRS_PER_TASK", 1)
    products = spark.createDataFrame([(k, k) for k in range(1, 8)], "product_key long, product_id long")
    star = {"dim_product": products, "fact_retail": fact(spark, [(1, 1, k, 20250101, "1.00") for k in range(1, 8)])}
    found = product_companions(star, most=9)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(low#\d+L, high#\d+L, 21\)", plan)  # one part for each pair of the seven
    assert found.count() == 42


def test_cohorts_keep_months_without_sales(spark):
    rows = [(1, 7, 1, 20241231, "5.00"), (2, 7, 1, 20250201, "1.00"), (3, 8, 1, 20241201, "2.00")]
    found = customer_cohort_retention({"fact_retail": fact(spark, rows)}).collect()
    assert as_rows(found) == as_rows([("2024-12", 0, 2, 2, 1.0, 7), ("2024-12", 1, 2, 0, 0.0, 0), ("2024-12", 2, 2, 1, 0.5, 1)])


def test_price_runs(spark):
    at = lambda day, hour=9: dt.datetime(2026, 1, day, hour)
    change = lambda n, price, when: (n, 1, 1, "Green", D(price), when, when)
    changes = [
        change(1, "3.00", at(5)), change(2, "2.00", at(5, 12)),  # back to the list price on the same day
        change(3, "4.00", at(7)), change(4, "4.00", at(7)),  # the second is a resent row
        change(5, "4.00", at(9)), change(6, "0.00", at(10)), change(7, "2.00", at(12)),
    ]
    products = spark.createDataFrame([(1, D("2.00")), (2, D("9.00"))], "product_id long, price decimal(10,2)")
    found = price_history(products, spark.createDataFrame(changes, RAW_SCHEMAS["product_changes"])).collect()
    day = lambda n: dt.date(2026, 1, n)
    assert as_rows(found) == as_rows(
        [(1, 2, day(1), day(7), False), (1, 4, day(7), day(12), False), (1, 2, day(12), None, True), (2, 9, day(1), None, True)]
    )


def test_accounts_with_one_email(spark):
    rows = [(4, "A@example.com"), (2, " a@example.com "), (3, ""), (5, " "), (6, "b@example.com")]
    found = merged_accounts(spark.createDataFrame(rows, "customer_id long, email string")).collect()
    assert sorted(map(tuple, found)) == [(2, 2, 2), (3, 3, 1), (4, 2, 2), (5, 5, 1), (6, 6, 1)]


def test_purchases_of_merged_accounts_move_orders_once(spark):
    found = customer_account_merge(spark, f"{data_root()}/sf0.001")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "REPARTITION_BY_COL" in plan
    assert not re.search(r"hashpartitioning\(order_id#\d+L, customer_id", plan)  # a distinct of its own would hash all columns
