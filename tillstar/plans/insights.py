"""Approximate and model-based reports over the star.

Sketches keep these reports cheap on a large fact: a HyperLogLog sketch
(``hll_sketch_agg``) for distinct customers and Greenwald-Khanna summaries
(``percentile_approx``) for quantiles, both merged from partial
per-partition states, so no group is ever gathered whole into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.operators.keys import Order, global_rank
from tillstar.plans import reports

Star = dict[str, DataFrame]

# Size of the distinct-count sketch: 2^14 buckets, about 0.8% standard
# error on large groups; small groups are kept as exact hash lists.
DISTINCT_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_distinct_customers_by_branch_month(star: Star) -> DataFrame:
    """Estimated distinct customers per branch, calendar year and month."""
    fact = star["fact_retail"].select("branch_key", "date_key", "customer_key")
    branch = star["dim_branch"].select("branch_key", "branch_id")
    time = star["dim_time"].select("date_key", "year", "month")
    return (
        fact.join(branch, "branch_key")
        .join(time, "date_key")
        .groupBy("branch_id", "year", "month")
        .agg(F.hll_sketch_agg("customer_key", DISTINCT_LG_K).alias("_sketch"))
        .select(
            "branch_id",
            "year",
            "month",
            F.hll_sketch_estimate("_sketch").cast("double").alias("customers_estimate"),
        )
    )


def approx_order_value_quantiles(star: Star) -> DataFrame:
    """Exact order count and estimated median, 90th and 99th percentile per year and week."""
    totals = reports.order_totals(star)
    q = F.percentile_approx(F.col("total_revenue").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        totals.groupBy("year", "week")
        .agg(F.count("*").cast("long").alias("orders"), q.alias("_q"))
        .select(
            "year",
            "week",
            "orders",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def approx_top_decile_threshold(star: Star) -> DataFrame:
    """Estimated 90th percentile of lifetime spend and the exact count at or above it."""
    clv = reports.customer_lifetime_value(star)
    spend = F.col("total_purchase").cast("double")
    summary = clv.agg(
        F.count("*").cast("long").alias("customers"),
        F.percentile_approx(spend, 0.9, QUANTILE_ACCURACY).alias("threshold"),
    )
    # The threshold is one scalar: it is read back, a second pass counts the
    # customers at or above it, and the result holds that same value.
    customers, threshold = summary.first()
    at_or_above = clv.filter(spend >= F.lit(threshold)).count() if threshold is not None else 0
    row = [(customers, None if threshold is None else float(threshold), at_or_above)]
    return clv.sparkSession.createDataFrame(row, "customers long, threshold double, at_or_above long")


def weekly_aov_forecast(star: Star, horizon: int = 4) -> DataFrame:
    """Average order value forecast for the ``horizon`` weeks after that of the last sale.

    A least-squares line through the means of all weeks with sales, placed by
    the Monday they begin on and extended forward. Each forecast week is
    labelled by the warehouse calendar rule: calendar year of its Monday with
    its ISO week number.
    """
    monday = F.date_trunc("week", F.to_date(F.col("date_key").cast("string"), "yyyyMMdd")).cast("date")
    orders = star["fact_retail"].groupBy("order_id", "date_key").agg(F.sum("line_total").alias("total"))
    weekly = orders.groupBy(monday.alias("monday")).agg((F.sum("total").cast("double") / F.count("*")).alias("value"))
    place = F.datediff("monday", F.lit("1970-01-05").cast("date")) / F.lit(7)
    fit = weekly.agg(
        F.regr_slope("value", place).alias("slope"),
        F.regr_intercept("value", place).alias("intercept"),
        F.avg("value").alias("mean"),
        F.max("monday").alias("last"),
        F.max(place).alias("last_place"),
    ).where(F.col("last").isNotNull())
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("weeks_ahead"))
    start = F.date_add("last", F.col("weeks_ahead") * 7)
    line = F.col("intercept") + F.col("slope") * (F.col("last_place") + F.col("weeks_ahead"))
    return ahead.select(
        F.col("weeks_ahead").cast("int"),
        start.alias("week_start"),
        F.year(start).cast("short").alias("year"),
        F.weekofyear(start).cast("short").alias("week"),
        F.coalesce(line, "mean").alias("forecast_avg_order_value"),
    )


def customer_value_segments(star: Star) -> DataFrame:
    """Segment buying customers by spend tier, order frequency and category breadth.

    Spend tier: top, middle or lower third of the spend ranking (ties to the
    lower id). Frequency: repeat (two or more orders) or one-time. Breadth:
    broad (three or more categories), focused (two) or single. Also reports
    the share of spend in the customer's leading category.
    """
    fact = star["fact_retail"].select("customer_key", "order_id", "product_key", "line_total")
    product = star["dim_product"].select("product_key", "category_name")
    per_cat = (
        fact.join(product, "product_key")
        .groupBy("customer_key", "category_name")
        .agg(money_sum("line_total").alias("spend"))
    )
    lead_w = Window.partitionBy("customer_key").orderBy(F.col("spend").desc(), F.col("category_name"))
    cats = (
        per_cat.withColumn("_r", F.row_number().over(lead_w))
        .groupBy("customer_key")
        .agg(
            F.count("*").alias("categories"),
            F.max(F.when(F.col("_r") == 1, F.col("category_name"))).alias("top_category"),
            F.max(F.when(F.col("_r") == 1, F.col("spend"))).alias("_top_spend"),
            F.sum("spend").alias("total_purchase"),
        )
    )
    orders = (
        fact.groupBy("customer_key", "order_id").agg(F.count("*").alias("_l"))
        .groupBy("customer_key")
        .agg(F.count("*").cast("long").alias("orders"))
    )
    customers = star["dim_customer"].select("customer_key", "customer_id")
    base = cats.join(orders, "customer_key").join(customers, "customer_key")
    ranked = global_rank(
        base,
        [Order("total_purchase", ascending=False), Order("customer_id")],
        name="_rank",
        with_total="_n",
    )
    third = F.col("_rank") * 3
    tier = (
        F.when(third <= F.col("_n"), F.lit("top"))
        .when(third <= F.col("_n") * 2, F.lit("middle"))
        .otherwise(F.lit("lower"))
    )
    frequency = F.when(F.col("orders") >= 2, F.lit("repeat")).otherwise(F.lit("one_time"))
    breadth = (
        F.when(F.col("categories") >= 3, F.lit("broad"))
        .when(F.col("categories") == 2, F.lit("focused"))
        .otherwise(F.lit("single"))
    )
    share = F.when(
        F.col("total_purchase") != 0, F.col("_top_spend").cast("double") / F.col("total_purchase").cast("double")
    )
    return ranked.select(
        "customer_id",
        F.col("total_purchase").cast("decimal(20,2)").alias("total_purchase"),
        "orders",
        F.col("categories").cast("long").alias("categories"),
        "top_category",
        share.alias("top_category_share"),
        tier.alias("spend_tier"),
        frequency.alias("frequency"),
        breadth.alias("breadth"),
        F.concat_ws("/", tier, frequency, breadth).alias("segment"),
    )


# Jobs over the raw extracts.


def _star(spark: SparkSession, source_dir: str) -> Star:
    from tillstar.plans.warehouse import published_star

    return published_star(spark, source_dir)


def approx_distinct_customers_by_branch_month_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_distinct_customers_by_branch_month(_star(spark, source_dir))


def approx_order_value_quantiles_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_order_value_quantiles(_star(spark, source_dir))


def approx_top_decile_threshold_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_top_decile_threshold(_star(spark, source_dir))


def weekly_aov_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weekly_aov_forecast(_star(spark, source_dir))


def customer_value_segments_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return customer_value_segments(_star(spark, source_dir))
