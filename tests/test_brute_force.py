"""Reports without reference SQL, checked against brute-force recomputations in pandas and numpy."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from tests.conftest import data_root
from tillstar.plans import insights, reports
from tillstar.plans.warehouse import published_star


@pytest.fixture(scope="module")
def star(spark):
    return published_star(spark, str(data_root() / "sf0.001"))


def test_forecast_equals_least_squares_line(star):
    fact = star["fact_retail"].select("order_id", "date_key", "line_total").toPandas()
    day = fact["date_key"].map(lambda k: dt.datetime.strptime(str(k), "%Y%m%d").date())
    fact["monday"] = day.map(lambda d: d - dt.timedelta(days=d.weekday()))
    weekly = fact.groupby(["monday", "order_id"])["line_total"].sum().astype(float).groupby("monday").mean()
    t = np.array([(d - weekly.index[0]).days / 7 for d in weekly.index])
    slope, intercept = np.polyfit(t, weekly.to_numpy(), 1)
    got = insights.weekly_aov_forecast(star, horizon=4).toPandas()
    expected = intercept + slope * (t[-1] + np.arange(1, 5))
    assert np.allclose(got["forecast_avg_order_value"].to_numpy(), expected, rtol=1e-9)
    last_key = star["fact_retail"].agg({"date_key": "max"}).first()[0]
    last = dt.datetime.strptime(str(last_key), "%Y%m%d").date()
    monday = last - dt.timedelta(days=last.weekday())
    starts = [monday + dt.timedelta(days=7 * h) for h in range(1, 5)]
    assert list(got["week_start"]) == starts
    assert list(got["week"]) == [d.isocalendar()[1] for d in starts]
    assert list(got["year"]) == [d.year for d in starts]


def test_segments_equal_pandas_recomputation(star):
    fact = star["fact_retail"].toPandas()
    prod = star["dim_product"].select("product_key", "category_name").toPandas()
    cust = star["dim_customer"].select("customer_key", "customer_id").toPandas()
    df = fact.merge(prod, on="product_key").merge(cust, on="customer_key")
    df["line_total"] = df["line_total"].astype(float)
    per_cat = df.groupby(["customer_id", "category_name"])["line_total"].sum().reset_index()
    per_cat = per_cat.sort_values(["customer_id", "line_total", "category_name"], ascending=[True, False, True])
    top = per_cat.groupby("customer_id").first()
    total = df.groupby("customer_id")["line_total"].sum()
    orders = df.groupby("customer_id")["order_id"].nunique()
    cats = df.groupby("customer_id")["category_name"].nunique()
    ranked = total.reset_index().sort_values(["line_total", "customer_id"], ascending=[False, True])
    n = len(ranked)
    tier = {}
    for rank, cid in enumerate(ranked["customer_id"], start=1):
        tier[cid] = "top" if rank * 3 <= n else ("middle" if rank * 3 <= 2 * n else "lower")
    got = {r["customer_id"]: r for r in insights.customer_value_segments(star).collect()}
    assert set(got) == set(total.index)
    for cid, row in got.items():
        assert round(float(row["total_purchase"]), 2) == round(total[cid], 2)
        assert row["orders"] == orders[cid]
        assert row["categories"] == cats[cid]
        assert row["top_category"] == top.loc[cid, "category_name"]
        assert row["spend_tier"] == tier[cid]
        freq = "repeat" if orders[cid] >= 2 else "one_time"
        breadth = "broad" if cats[cid] >= 3 else ("focused" if cats[cid] == 2 else "single")
        assert row["segment"] == f"{tier[cid]}/{freq}/{breadth}"


def test_pivot_round_trips_to_monthly_sales(star):
    pivot = reports.category_revenue_pivot(star).toPandas().set_index("period")
    monthly = reports.category_monthly_sales(star).collect()
    cells = 0
    for r in monthly:
        period = f"{r['year']}-{r['month']:02d}"
        assert pivot.loc[period, r["category_name"]] == r["total_revenue"]
        cells += 1
    assert int(pivot.notna().sum().sum()) == cells
