"""Dashboard refresh: recompute the report tables from the published star.

The seven reports are written into a fresh run folder and published with a
newer marker, so the dashboard switches from the previous set to the new one
as a whole and never reads a mix of versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.plans import reports
from tillstar.sources.intake import run_concurrently
from tillstar.sources.publish import new_run, publish, published_run

# The report tables the dashboard reads, in page order.
DASHBOARD_REPORTS = {
    "category_monthly_sales": reports.category_monthly_sales,
    "branch_revenue": reports.branch_revenue,
    "region_revenue": reports.region_revenue,
    "top_decile_category_mix": reports.top_decile_category_mix,
    "weekly_avg_order_value": reports.weekly_avg_order_value,
    "unsold_products": reports.unsold_products,
    "rep_quarterly_revenue": reports.rep_quarterly_revenue,
}


def refresh(spark: SparkSession, star: dict[str, DataFrame], layer: str) -> tuple[str, DataFrame]:
    """Write every report to a new run, publish it, and return the run and row counts."""
    run = new_run(layer)

    def write(name: str) -> None:
        DASHBOARD_REPORTS[name](star).write.mode("errorifexists").parquet(f"{run}/{name}")

    # The reports are independent jobs over the same star.
    run_concurrently({name: (lambda name=name: write(name)) for name in DASHBOARD_REPORTS})
    publish(spark, layer, run, replace=True)
    return run, report_counts(spark, run)


def report_counts(spark: SparkSession, run: str) -> DataFrame:
    parts = [
        spark.read.parquet(f"{run}/{name}").agg(F.count("*").cast("long").alias("rows")).select(
            F.lit(name).alias("report_name"), "rows"
        )
        for name in DASHBOARD_REPORTS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_report(spark: SparkSession, layer: str, name: str) -> DataFrame:
    """The last published version of one report, as it was stored.

    Each refresh is stored in a folder of its own, so an application that has
    read an earlier version gets the new one whole, and a reading never mixes
    two. An unknown name is an error.
    """
    if name not in DASHBOARD_REPORTS:
        raise ValueError(f"no report is called {name}; there are {', '.join(DASHBOARD_REPORTS)}")
    run = published_run(spark, layer)
    if run is None:
        raise FileNotFoundError(f"no published reports in {layer}")
    return spark.read.parquet(f"{run}/{name}")


def dashboard_report_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Recompute and publish the seven report tables; one row per report with its rows."""
    from tillstar.plans.warehouse import published_star
    from tillstar.session import warehouse_dir

    star = published_star(spark, source_dir)
    _, counts = refresh(spark, star, f"{warehouse_dir(spark, source_dir)}/reports")
    return counts
