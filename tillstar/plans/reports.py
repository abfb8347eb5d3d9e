"""Business reports over the star schema.

Each report is a function of the star's tables (a dict of DataFrames) and
returns a lazy DataFrame. The fact is always the streamed side of a join;
dimensions are small enough for Spark's size-checked broadcast, and large
ones fall back to a shuffle join with adaptive skew splitting. Aggregations
run partial-then-final, so a hot key (a busy customer or product) is reduced
on the map side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstar.functions.labels import full_name, quarter_label, week_label
from tillstar.functions.money import money_sum
from tillstar.operators.keys import Order, global_rank, tiles_from_rank

Star = dict[str, DataFrame]


def sorted_report(df: DataFrame, *order) -> DataFrame:
    """Sort a report whose rows are bounded by dimension sizes, not by the fact.

    The aggregated rows are moved into one partition by a small shuffle and
    sorted there, which avoids the sampling job of a range-partitioned sort.
    """
    return df.repartition(1).orderBy(*order)


def category_monthly_sales(star: Star) -> DataFrame:
    """Units and revenue per calendar year, month and category of the product version sold."""
    month = F.floor(F.col("date_key") / 100)  # yyyymm: few rows per product version remain to be joined
    sold = star["fact_retail"].groupBy("product_key", month.alias("_month")).agg(
        F.sum("quantity").alias("_units"), money_sum("line_total").alias("_rev")
    )
    return (
        sold.join(star["dim_product"].select("product_key", "category_name"), "product_key")
        .groupBy(
            F.floor(F.col("_month") / 100).cast("short").alias("year"),
            (F.col("_month") % 100).cast("short").alias("month"),
            "category_name",
        )
        .agg(F.sum("_units").cast("long").alias("units_sold"), money_sum("_rev").alias("total_revenue"))
    ).transform(lambda d: sorted_report(d, "category_name", "year", "month")).select(
        "year", "month", "category_name", "units_sold", "total_revenue"
    )


def category_revenue_pivot(star: Star, categories: list[str] | None = None) -> DataFrame:
    """Monthly revenue as one row per 'YYYY-MM' and one column per category.

    A month without sales in a category stays NULL, not zero. Without
    ``categories`` the columns are the categories sold, in name order.
    """
    monthly = category_monthly_sales(star).withColumn(
        "period", F.format_string("%d-%02d", F.col("year").cast("int"), F.col("month").cast("int"))
    )
    pivoted = monthly.groupBy("period")
    if categories is None:
        pivoted = pivoted.pivot("category_name")
    else:
        pivoted = pivoted.pivot("category_name", categories)
    return sorted_report(pivoted.agg(F.first("total_revenue")), "period")


def branch_revenue(star: Star) -> DataFrame:
    """Revenue per branch with sales, highest first."""
    fact, branch = star["fact_retail"], star["dim_branch"]
    return (
        fact.join(branch.select("branch_key", "branch_id", "region_name"), "branch_key")
        .groupBy("branch_id", "region_name")
        .agg(money_sum("line_total").alias("revenue"))
        .transform(lambda d: sorted_report(d, F.col("revenue").desc()))
    )


def region_revenue(star: Star) -> DataFrame:
    """Revenue per region name, highest first."""
    fact, branch = star["fact_retail"], star["dim_branch"]
    return (
        fact.join(branch.select("branch_key", "region_name"), "branch_key")
        .groupBy("region_name")
        .agg(money_sum("line_total").alias("revenue"))
        .transform(lambda d: sorted_report(d, F.col("revenue").desc()))
    )


def category_mix_by_region(star: Star) -> DataFrame:
    """Revenue of each category per region and its share of the region's revenue.

    Aggregated per (branch, product version) first, so the two dimension
    joins see one row per pair instead of one per line.
    """
    per_pair = star["fact_retail"].groupBy("branch_key", "product_key").agg(money_sum("line_total").alias("_rev"))
    joined = per_pair.join(star["dim_branch"].select("branch_key", "region_name"), "branch_key").join(
        star["dim_product"].select("product_key", "category_name"), "product_key"
    )
    per_cat = joined.groupBy("region_name", "category_name").agg(F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
    totals = per_cat.groupBy("region_name").agg(F.sum("revenue").alias("_region_total"))
    out = per_cat.join(totals, "region_name").select(
        "region_name",
        "category_name",
        "revenue",
        (F.col("revenue").cast("double") / F.col("_region_total").cast("double")).alias("share"),
    )
    return sorted_report(out, "region_name", F.col("revenue").desc(), "category_name")


def branch_above_region_average(star: Star) -> DataFrame:
    """Branch revenue next to its region's mean branch revenue, flagged when above."""
    by_branch = branch_revenue(star)
    region_avg = by_branch.groupBy("region_name").agg(
        (F.sum(F.col("revenue").cast("double")) / F.count("*")).alias("region_avg_revenue"),
        F.sum("revenue").alias("_region_total"),
        F.count("*").alias("_branches"),
    )
    out = by_branch.join(region_avg, "region_name")
    # Exact comparison: revenue > total / n  <=>  revenue * n > total.
    above = (F.col("revenue") * F.col("_branches")) > F.col("_region_total")
    return out.select(
        "branch_id",
        "region_name",
        "revenue",
        "region_avg_revenue",
        F.coalesce(above, F.lit(False)).alias("above"),
    )


def _customer_totals(star: Star) -> DataFrame:
    """customer_key and all-time spend, aggregated before any join."""
    return star["fact_retail"].groupBy("customer_key").agg(money_sum("line_total").alias("total_purchase"))


def customer_lifetime_value(star: Star, with_key: bool = False) -> DataFrame:
    """All-time spend of each customer with at least one fact row."""
    customers = star["dim_customer"].select("customer_key", "customer_id", "first_name", "last_name")
    out = _customer_totals(star).join(customers, "customer_key")
    cols = ["customer_id", "first_name", "last_name", "total_purchase"]
    return out.select(*(["customer_key"] if with_key else []), *cols)


def _ranked_customers(star: Star) -> DataFrame:
    """Buying customers ranked by spend (ties to the lower id), with their count.

    Buying customers are at most the customer dimension's rows, a count read
    from the stored table, which decides whether one ordered range will do.
    """
    clv = customer_lifetime_value(star, with_key=True)
    return global_rank(
        clv,
        [Order("total_purchase", ascending=False), Order("customer_id")],
        name="_rank",
        with_total="_n",
    )


def customer_deciles(star: Star, tiles: int = 10) -> DataFrame:
    """Every buying customer's spend tile: 1 is the top, ties go to the lower id."""
    ranked = _ranked_customers(star)
    return ranked.select(
        "customer_id",
        "total_purchase",
        tiles_from_rank(F.col("_rank"), F.col("_n"), tiles).alias("decile"),
    )


def _top_decile(star: Star, tiles: int = 10) -> DataFrame:
    ranked = _ranked_customers(star)
    first_tile = F.ceil(F.col("_n") / F.lit(tiles))
    return ranked.filter(F.col("_rank") <= first_tile)


def top_decile_customers(star: Star, tiles: int = 10) -> DataFrame:
    """Tile 1 of the spend ranking: the first ceil(n / tiles) customers."""
    return _top_decile(star, tiles).select(
        "customer_id", "first_name", "last_name", "total_purchase", F.lit(1).alias("decile")
    )


def top_decile_category_mix(star: Star, tiles: int = 10) -> DataFrame:
    """Revenue and units per category over all purchases of the top-decile customers."""
    top = _top_decile(star, tiles).select("customer_key")
    sold = (
        star["fact_retail"]
        .join(top, "customer_key", "left_semi")
        .groupBy("product_key")
        .agg(money_sum("line_total").alias("_rev"), F.sum("quantity").alias("_units"))
    )
    return (
        sold.join(star["dim_product"].select("product_key", "category_name"), "product_key")
        .groupBy("category_name")
        .agg(money_sum("_rev").alias("total_revenue"), F.sum("_units").cast("long").alias("total_units"))
        .transform(lambda d: sorted_report(d, F.col("total_revenue").desc()))
    )


def order_totals(star: Star) -> DataFrame:
    """One value per order with its calendar year and ISO week.

    Lines are first rolled up per (order, day), so the calendar join sees one
    row per order instead of one per line.
    """
    per_order = star["fact_retail"].groupBy("order_id", "date_key").agg(
        money_sum("line_total").alias("total_revenue")
    )
    # An order's lines share its date, so (order, day) is one row per order.
    time = star["dim_time"].select("date_key", "year", "week")
    return per_order.join(time, "date_key").select("order_id", "year", "week", "total_revenue")


def weekly_avg_order_value(star: Star) -> DataFrame:
    """Mean order value per calendar year and ISO week, in time order."""
    return (
        order_totals(star)
        .groupBy("year", "week")
        .agg((F.sum("total_revenue").cast("double") / F.count("*")).alias("avg_order_value"))
        .transform(lambda d: sorted_report(d, "year", "week"))
    )


def weekly_aov_series(star: Star) -> DataFrame:
    """Weekly average order value labelled '2025-W01' for a chart."""
    return (
        weekly_avg_order_value(star)
        .select("year", "week", week_label(F.col("year"), F.col("week")).alias("period"), "avg_order_value")
        .transform(lambda d: sorted_report(d, "year", "week"))
        .select("period", "avg_order_value")
    )


def weekly_aov_trend(star: Star) -> DataFrame:
    """Week-over-week change of the average order value.

    One row per week present, so the window runs over a series as long as
    the calendar in weeks, never over fact rows.
    """
    w = Window.orderBy("year", "week")
    weekly = weekly_avg_order_value(star)
    prev = F.lag("avg_order_value").over(w)
    return weekly.select(
        "year",
        "week",
        "avg_order_value",
        prev.alias("prev_avg_order_value"),
        (F.col("avg_order_value") - prev).alias("change"),
    ).transform(lambda d: sorted_report(d, "year", "week"))


def _sold_sets(star: Star) -> DataFrame:
    """product_key and the set of branch keys where that version sold."""
    return (
        star["fact_retail"]
        .select("product_key", "branch_key")
        .groupBy("product_key")
        .agg(F.collect_set("branch_key").alias("_sold"))
    )


def unsold_products(star: Star, branch_id: int | None = None) -> DataFrame:
    """Every (product version, branch) pair without a fact row.

    Each version carries the set of branch keys where it sold (at most the
    number of branches); its unsold branches are the complement of that set
    within the branch keys, exploded and matched to the branch dimension by
    key. The work is proportional to the output and no pair is formed twice.
    The branch keys are the one list taken to the driver: the branch
    dimension's key column, which also bounds each version's output.
    ``branch_id`` restricts the branches before the complement is taken.
    """
    product = star["dim_product"].select(
        "product_key", "product_id", F.col("name").alias("product_name")
    )
    branch = star["dim_branch"].select("branch_key", "branch_id", "region_name")
    if branch_id is not None:
        branch = branch.filter(F.col("branch_id") == F.lit(branch_id))
    keys = sorted(r[0] for r in branch.select("branch_key").distinct().collect())
    all_keys = F.array(*[F.lit(k).cast("bigint") for k in keys]) if keys else F.array().cast("array<bigint>")
    with_sold = product.join(_sold_sets(star), "product_key", "left")
    sold = F.coalesce(F.col("_sold"), F.array().cast("array<bigint>"))
    unsold = with_sold.select(
        "product_key",
        "product_id",
        "product_name",
        F.explode(F.array_except(all_keys, sold)).alias("branch_key"),
    )
    return unsold.join(branch, "branch_key").select(
        "product_key", "product_id", "product_name", "branch_key", "branch_id", "region_name"
    )


def unsold_summary(star: Star) -> DataFrame:
    """Unsold pairs per branch that has any, with the overall total on every row."""
    per_branch = unsold_products(star).groupBy("branch_id").agg(F.count("*").alias("unsold_pairs"))
    # One row per branch, so the total window is over the branch count only.
    return per_branch.select(
        "branch_id",
        "unsold_pairs",
        F.sum("unsold_pairs").over(Window.partitionBy()).cast("long").alias("total_pairs"),
    ).transform(lambda d: sorted_report(d, "branch_id"))


def rep_quarterly_revenue(star: Star) -> DataFrame:
    """Revenue per rep, calendar year and quarter; sales without a rep form NULL groups.

    Fact rows are first reduced per (employee, day), then matched to the rep
    and calendar.
    """
    fact = star["fact_retail"].groupBy("employee_key", "date_key").agg(
        money_sum("line_total").alias("_rev")
    )
    emp = star["dim_employee"].select("employee_key", "employee_id", "first_name", "last_name")
    time = star["dim_time"].select("date_key", "year", "quarter")
    return (
        fact.join(emp, "employee_key", "left")
        .join(time, "date_key")
        .groupBy("employee_id", "first_name", "last_name", "year", "quarter")
        .agg(F.sum("_rev").cast("decimal(20,2)").alias("revenue"))
        .transform(
            lambda d: sorted_report(
                d, F.col("employee_id").asc_nulls_last(), F.col("year").desc(), F.col("quarter").asc()
            )
        )
    )


def rep_directory(star: Star) -> DataFrame:
    """Sorted distinct full names of reps with sales, NULL labels dropped."""
    return (
        rep_quarterly_revenue(star)
        .select(full_name(F.col("first_name"), F.col("last_name")).alias("rep"))
        .filter(F.col("rep").isNotNull())
        .distinct()
        .transform(lambda d: sorted_report(d, "rep"))
    )


def rep_series(star: Star, rep: str | None = None) -> DataFrame:
    """Quarterly revenue of every rep carrying the label ``rep``, for a chart.

    Without ``rep`` the first label of the directory is used.
    """
    quarterly = rep_quarterly_revenue(star).withColumn(
        "rep", full_name(F.col("first_name"), F.col("last_name"))
    )
    if rep is None:
        chosen = rep_directory(star).limit(1)
        matched = quarterly.join(chosen, "rep", "left_semi")
    else:
        matched = quarterly.filter(F.col("rep") == F.lit(rep))
    return sorted_report(
        matched, F.col("employee_id").asc_nulls_last(), F.col("year").desc(), F.col("quarter").asc()
    ).select(
        "employee_id", "rep", quarter_label(F.col("year"), F.col("quarter")).alias("period"), "revenue"
    )


def warehouse_overview(star: Star) -> DataFrame:
    """Orders, order lines, products (not versions) and branches in the warehouse.

    The three tables are stacked into one frame and counted in a single
    aggregation.
    """
    none = F.lit(None).cast("bigint")
    stacked = (
        star["fact_retail"].select(
            F.col("order_id"), F.lit(1).alias("line"), none.alias("product_id"), F.lit(None).cast("int").alias("branch")
        )
        .unionByName(
            star["dim_product"].select(
                none.alias("order_id"), F.lit(None).cast("int").alias("line"), "product_id", F.lit(None).cast("int").alias("branch")
            )
        )
        .unionByName(
            star["dim_branch"].select(
                none.alias("order_id"), F.lit(None).cast("int").alias("line"), none.alias("product_id"), F.lit(1).alias("branch")
            )
        )
    )
    return stacked.agg(
        F.count_distinct("order_id").cast("long").alias("orders"),
        F.count("line").cast("long").alias("order_lines"),
        F.count_distinct("product_id").cast("long").alias("products"),
        F.count("branch").cast("long").alias("branches"),
    )
