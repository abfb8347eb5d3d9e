"""The demand forecast against its definition, and on sales that follow a pattern."""

from __future__ import annotations

import random

import pytest

from tillstar.plans.demand import branch_demand_forecast

DAYS = [20241115 + 100 * m if m < 2 else 20250115 + 100 * (m - 2) for m in range(12)]  # November 2024 to October 2025


def star(spark, sales):
    return {
        "fact_retail": spark.createDataFrame(sales, "product_key long, branch_key long, date_key int, quantity int"),
        "dim_product": spark.range(1, 90).selectExpr("id AS product_key", "id % 30 + 100 AS product_id"),  # three versions each
        "dim_branch": spark.range(1, 9).selectExpr("id AS branch_key", "id + 50 AS branch_id"),
    }


def test_forecast_beats_averages_and_knows_only_the_past(spark):
    rng = random.Random(4)
    sales = [(p, b, day, rng.randint(1, 3)) for day in DAYS for p in range(1, 31) for b in range(1, 9) if rng.random() < p * b / 300]
    rows = branch_demand_forecast(star(spark, sales)).collect()
    found = {(r.product_id, r.branch_id, r.month): r for r in rows}
    months = ["2025-05", "2025-06", "2025-07", "2025-08", "2025-09", "2025-10", "2025-11"]
    assert len(found) == len(rows) and sorted({m for *_, m in found}) == months
    ours = plain = 0.0
    for (product, branch, month), r in found.items():
        own = [(DAYS.index(d), q) for p, b, d, q in sales if (p % 30 + 100, b + 50) == (product, branch)]
        at = 6 + months.index(month)
        before = sum(q for k, q in own if k < at)
        assert before > 0 and r.forecast_units >= 0
        if month == months[-1]:
            assert r.units is None
        else:
            assert r.units == sum(q for k, q in own if k == at)
            ours, plain = ours + (r.forecast_units - r.units) ** 2, plain + (before / at - r.units) ** 2
    assert ours < plain

    earlier = branch_demand_forecast(star(spark, [s for s in sales if s[2] < DAYS[-2]])).collect()
    for r in earlier:
        if r.month in months:
            assert found[r.product_id, r.branch_id, r.month].forecast_units == pytest.approx(r.forecast_units)


def test_forecast_of_one_month_and_of_none(spark):
    (row,) = branch_demand_forecast(star(spark, [(1, 1, 20250115, 4)])).collect()
    assert tuple(row) == (101, 51, "2025-02", 4.0, None)
    assert branch_demand_forecast(star(spark, [])).count() == 0
