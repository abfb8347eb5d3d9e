"""Report jobs over the published star of a set of raw extracts.

Each job takes the Spark session and the folder of the raw extracts, loads
the star once if it is not yet published, and returns its report over the
published tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.plans import reports
from tillstar.plans.warehouse import clean, published_star


def category_monthly_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_monthly_sales(published_star(spark, source_dir))


def category_revenue_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_revenue_pivot(published_star(spark, source_dir))


def branch_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_revenue(published_star(spark, source_dir))


def region_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.region_revenue(published_star(spark, source_dir))


def category_mix_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.category_mix_by_region(published_star(spark, source_dir))


def branch_above_region_average(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.branch_above_region_average(published_star(spark, source_dir))


def customer_lifetime_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_lifetime_value(published_star(spark, source_dir))


def customer_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.customer_deciles(published_star(spark, source_dir))


def top_decile_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_decile_customers(published_star(spark, source_dir))


def top_decile_category_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_decile_category_mix(published_star(spark, source_dir))


def order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.order_totals(published_star(spark, source_dir))


def weekly_avg_order_value(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_avg_order_value(published_star(spark, source_dir))


def weekly_aov_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_aov_series(published_star(spark, source_dir))


def weekly_aov_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.weekly_aov_trend(published_star(spark, source_dir))


def unsold_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unsold_products(published_star(spark, source_dir))


def unsold_for_branch(spark: SparkSession, source_dir: str, branch_id: int | None = 1) -> DataFrame:
    """Unsold product versions of one branch (branch 1 unless told otherwise)."""
    return reports.unsold_products(published_star(spark, source_dir), branch_id=branch_id)


def unsold_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unsold_summary(published_star(spark, source_dir))


def rep_quarterly_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_quarterly_revenue(published_star(spark, source_dir))


def rep_directory(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.rep_directory(published_star(spark, source_dir))


def rep_series(spark: SparkSession, source_dir: str, rep: str | None = None) -> DataFrame:
    """Quarterly series of one rep label (the directory's first unless given)."""
    return reports.rep_series(published_star(spark, source_dir), rep)


def warehouse_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.warehouse_overview(published_star(spark, source_dir))


def fact_revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Line counts, units and revenue of the fact next to the sums of four reports.

    All parts are stacked into one frame and summed in a single aggregation.
    """
    star = published_star(spark, source_dir)
    kept = clean(spark, source_dir)["order_items"]
    zero_money = F.lit(None).cast("decimal(20,2)")
    none_long = F.lit(None).cast("long")

    def part(df: DataFrame, **cols) -> DataFrame:
        names = [
            "fact_rows",
            "kept_lines",
            "total_units",
            "total_revenue",
            "category_monthly_revenue",
            "branch_revenue",
            "region_revenue",
            "rep_quarterly_revenue",
        ]
        out = []
        for n in names:
            if n in cols:
                out.append(cols[n].alias(n))
            elif n in ("fact_rows", "kept_lines", "total_units"):
                out.append(none_long.alias(n))
            else:
                out.append(zero_money.alias(n))
        return df.select(*out)

    fact = star["fact_retail"]
    stacked = (
        part(
            fact,
            fact_rows=F.lit(1).cast("long"),
            total_units=F.col("quantity").cast("long"),
            total_revenue=F.col("line_total").cast("decimal(20,2)"),
        )
        .unionByName(part(kept, kept_lines=F.lit(1).cast("long")))
        .unionByName(part(reports.category_monthly_sales(star), category_monthly_revenue=F.col("total_revenue")))
        .unionByName(part(reports.branch_revenue(star), branch_revenue=F.col("revenue")))
        .unionByName(part(reports.region_revenue(star), region_revenue=F.col("revenue")))
        .unionByName(part(reports.rep_quarterly_revenue(star), rep_quarterly_revenue=F.col("revenue")))
    )
    return stacked.agg(
        F.coalesce(F.sum("fact_rows"), F.lit(0)).cast("long").alias("fact_rows"),
        F.coalesce(F.sum("kept_lines"), F.lit(0)).cast("long").alias("kept_lines"),
        F.sum("total_units").cast("long").alias("total_units"),
        money_sum("total_revenue").alias("total_revenue"),
        money_sum("category_monthly_revenue").alias("category_monthly_revenue"),
        money_sum("branch_revenue").alias("branch_revenue"),
        money_sum("region_revenue").alias("region_revenue"),
        money_sum("rep_quarterly_revenue").alias("rep_quarterly_revenue"),
    )
