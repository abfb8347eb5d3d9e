"""A warehouse that follows extracts replaced in place. All people and e-mails are made up for the test."""

from __future__ import annotations

import datetime as dt

from tests.conftest import D, as_rows, write_tables
from tests.test_plans import plan_of
from tillstar.plans import warehouse as star_jobs
from tillstar.plans.incremental import lines_by_day, read_version, update_warehouse, version_runs
from tillstar.sources.schemas import RAW_SCHEMAS


def at(month: int, day: int) -> dt.datetime:
    return dt.datetime(2025, month, day, 12)


TABLES = {
    "regions": [(1, "North")],
    "category": [(1, "Tea")],
    "branch": [(1, "Aville", 1)],
    "employee": [(1, "Ada", "Low", "ada@example.com", 1)],
    "product": [(1, 1, "Green", D("2.00")), (2, 1, "Black", D("3.00"))],
    "product_changes": [],
    "customer_accounts": [(5, "Bo", "Ek", "555-0101", "bo@example.com", None)],
    "order_headers": [(10, 5, at(3, 2), 1, 1, at(3, 2)), (11, 5, at(3, 4), 1, None, at(3, 4))],
    "order_items": [(10, 1, 1, 2, D("2.00")), (11, 1, 2, 1, D("3.00"))],
}


def replace(spark, folder: str, **added) -> None:
    for name, rows in added.items():
        spark.createDataFrame(TABLES[name] + rows, RAW_SCHEMAS[name]).coalesce(1).write.mode("overwrite").parquet(
            f"{folder}/{name}.parquet"
        )


def test_update_adds_lines_days_and_members(spark, scratch):
    source, warehouse = write_tables(spark, f"{scratch}/in", TABLES), f"{scratch}/wh"
    first = update_warehouse(spark, source, warehouse)
    before = {t: as_rows(df.collect()) for t, df in read_version(spark, first).items()}
    assert update_warehouse(spark, source, warehouse) == first  # nothing changed, nothing written
    spark.range(1).write.parquet(f"{source}/unrelated.parquet")
    assert update_warehouse(spark, source, warehouse) == first

    replace(
        spark,
        source,
        customer_accounts=[(4, "Cy", "Fox", "555-0102", "cy@example.com", "1 Lane")],
        order_headers=[(12, 4, at(3, 7), 1, 1, at(3, 7))],
        # A new order, and a further product of an order that is loaded.
        order_items=[(12, 1, 1, 5, D("1.50")), (10, 2, 2, 1, D("3.00"))],
    )
    second = update_warehouse(spark, source, warehouse)
    assert second != first and len(version_runs(spark, second)) == 2
    after = {t: as_rows(df.collect()) for t, df in read_version(spark, second).items()}
    for table, rows in before.items():
        assert set(rows) <= set(after[table])  # keys included
        assert len({r[0] for r in after[table]}) == len(after[table])
    assert {t: len(after[t]) - len(before[t]) for t in after if after[t] != before[t]} == {
        "dim_time": 3, "dim_customer": 1, "fact_retail": 2,
    }  # the days between the last loaded and the new one, too
    assert as_rows(lines_by_day(spark, second).collect()) == as_rows(
        [(20250302, 1, 1, 7), (20250303, 0, 0, 0), (20250304, 1, 0, 3), (20250305, 0, 0, 0), (20250306, 0, 0, 0), (20250307, 0, 1, 7.5)]
    )
    assert update_warehouse(spark, source, warehouse) == second


def test_stopped_update_publishes_nothing(spark, scratch, monkeypatch):
    source, warehouse = write_tables(spark, f"{scratch}/in", TABLES), f"{scratch}/wh"
    first = update_warehouse(spark, source, warehouse)
    replace(spark, source, order_items=[(10, 2, 2, 1, D("3.00"))])
    with monkeypatch.context() as broken:
        broken.setattr("tillstar.plans.incremental.publish", lambda *a, **k: 1 / 0)
        try:
            update_warehouse(spark, source, warehouse)
        except ZeroDivisionError:
            pass
    second = update_warehouse(spark, source, warehouse)
    assert [run for run, _ in version_runs(spark, second)] == [first, second]
    assert read_version(spark, second)["fact_retail"].count() == 3


def test_an_update_looks_for_new_lines_once(spark, scratch, monkeypatch):
    source, warehouse = write_tables(spark, f"{scratch}/in", TABLES), f"{scratch}/wh"
    update_warehouse(spark, source, warehouse)
    replace(spark, source, order_items=[(10, 2, 2, 1, D("3.00"))])
    checked, check = [], star_jobs.require_sound
    monkeypatch.setattr(star_jobs, "require_sound", lambda star, lines: checked.append(lines) or check(star, lines))
    update_warehouse(spark, source, warehouse)
    assert [lines.count() for lines in checked] == [1]
    assert "Join" not in plan_of(checked[0])
