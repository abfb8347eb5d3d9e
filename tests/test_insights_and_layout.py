"""Approximate reports stay within their bounds; the clustered fact lets reads skip files."""

from __future__ import annotations

import glob
import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from tillstar.operators.checks import check_references, check_rows, check_unique
from tillstar.plans import insights, reports
from tillstar.plans.lookup import clustered_fact, customer_purchases
from tillstar.plans.warehouse import published_star
from tillstar.sources.schemas import SOURCE_RULES


@pytest.fixture(scope="module")
def star(spark):
    return published_star(spark, str(data_root() / "sf0.01"))


def exact_quantile(values: list[float], q: float) -> float:
    ordered = sorted(values)
    k = max(1, math.ceil(q * len(ordered)))
    return ordered[k - 1]


def test_distinct_customers_within_five_percent(star):
    approx = {
        (r["branch_id"], r["year"], r["month"]): r["customers_estimate"]
        for r in insights.approx_distinct_customers_by_branch_month(star).collect()
    }
    fact = star["fact_retail"].join(star["dim_branch"], "branch_key").join(star["dim_time"], "date_key")
    exact = {
        (r["branch_id"], r["year"], r["month"]): r["n"]
        for r in fact.groupBy("branch_id", "year", "month").agg(F.count_distinct("customer_key").alias("n")).collect()
    }
    assert set(approx) == set(exact)
    for key, n in exact.items():
        assert abs(approx[key] - n) <= 0.05 * n


def test_order_value_quantiles_within_rank_bounds(star):
    totals = reports.order_totals(star).collect()
    by_week: dict = {}
    for r in totals:
        by_week.setdefault((r["year"], r["week"]), []).append(float(r["total_revenue"]))
    for r in insights.approx_order_value_quantiles(star).collect():
        values = by_week[(r["year"], r["week"])]
        assert r["orders"] == len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = exact_quantile(values, max(0.0, q - 0.01))
            hi = exact_quantile(values, min(1.0, q + 0.01))
            assert lo <= r[col] <= hi


def test_top_decile_threshold(star):
    spend = [float(r["total_purchase"]) for r in reports.customer_lifetime_value(star).collect()]
    row = insights.approx_top_decile_threshold(star).first()
    assert row["customers"] == len(spend)
    assert exact_quantile(spend, 0.89) <= row["threshold"] <= exact_quantile(spend, 0.91)
    assert row["at_or_above"] == sum(1 for v in spend if v >= row["threshold"])


def test_segments_cover_every_buying_customer(star):
    seg = insights.customer_value_segments(star)
    assert seg.count() == reports.customer_lifetime_value(star).count()
    tiers = {r["spend_tier"]: r["n"] for r in seg.groupBy("spend_tier").agg(F.count("*").alias("n")).collect()}
    assert set(tiers) == {"top", "middle", "lower"}
    assert seg.filter((F.col("top_category_share") <= 0) | (F.col("top_category_share") > 1)).count() == 0


def test_forecast_follows_the_last_week(star):
    rows = insights.weekly_aov_forecast(star, horizon=3).collect()
    assert [r["weeks_ahead"] for r in rows] == [1, 2, 3]
    assert all(r["forecast_avg_order_value"] is not None for r in rows)
    assert rows[1]["week_start"].toordinal() - rows[0]["week_start"].toordinal() == 7


def test_clustered_fact_files_hold_disjoint_customer_ranges(spark, star, tmp_path):
    layer = str(tmp_path / "by_customer")
    clustered = clustered_fact(spark, star, layer)
    assert clustered.count() == star["fact_retail"].count()
    ranges = []
    for path in glob.glob(f"{layer}/run-*/fact_retail/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        idx = meta.schema.to_arrow_schema().get_field_index("customer_key")
        for g in range(meta.num_row_groups):
            stats = meta.row_group(g).column(idx).statistics
            ranges.append((stats.min, stats.max))
    ranges.sort()
    assert all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    guest = customer_purchases(star, clustered, 3)
    fact = star["fact_retail"].join(star["dim_customer"].filter("customer_id = 3"), "customer_key")
    assert guest.count() == fact.count() > 0


def test_checks_find_planted_violations(spark):
    # Made-up rows with one planted violation per rule.
    product = spark.createDataFrame(
        [(1, 1, "Lamp", 1.0), (2, 9, "x" * 256, -1.0), (3, None, "Lamp", 2.0), (3, 1, "Kite", 2.0)],
        "product_id long, category_id long, name string, price double",
    ).withColumn("price", F.col("price").cast("decimal(10,2)"))
    rows = {(r["column_name"], r["rule"]): r["violations"] for r in check_rows(product, "product").collect()}
    assert rows[("name", "max_length")] == 1
    assert rows[("price", "positive")] == 1
    assert rows[("category_id", "not_null")] == 1
    assert rows[("product_id", "not_null")] == 0
    dupes = {(r["key_columns"], r["key_value"]): r["occurrences"] for r in check_unique(product, "product", ["name"]).collect()}
    assert dupes == {("name", "Lamp"): 2}
    category = spark.createDataFrame([(1, "Home")], "category_id long, category_name string")
    ref = SOURCE_RULES["product"].references[0]
    missing = [tuple(r) for r in check_references(product, "product", ref, category).collect()]
    assert missing == [("product", "category_id", 9, 1)]
