"""Reports on buying patterns: products bought together, and customers over time.

Like the reports in ``reports``, each is a function of the star's tables that
aggregates the fact before it joins anything, so busy customers and popular
products are reduced on the map side.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.operators.keys import Order, global_rank, tiles_from_rank
from tillstar.plans.reports import Star

# Pairs of products that one task counts and ranks in a few hundred MB. Many more
# tasks would each keep the best companions of every product for the final ranking.
PAIRS_PER_TASK = 2_000_000


def product_companions(star: Star, most: int = 5) -> DataFrame:
    """The ``most`` products most often bought together with each product.

    Overlap is the share of the orders with either product that have both.
    Equal overlaps go to the lower product id. The few distinct products of an
    order are paired once, in id order, and the counted pairs then serve both
    products. Overlaps are compared as doubles, which keeps different
    fractions apart up to about 90 million orders for a pair.

    Most pairs of a large catalog are met only once or twice, so they are
    gathered in parts sized by the number of pairs that the orders hold.
    """
    product = star["dim_product"].select("product_key", "product_id")
    bought = star["fact_retail"].select("order_id", "product_key").join(product, "product_key")
    orders = bought.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("products"))
    sold = orders.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("n"))
    met = (
        orders.where(F.size("products") > 1)
        .select("products", F.posexplode("products").alias("place", "low"))
        .select("low", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("high"))
    )
    lines = star["fact_retail"].groupBy("order_id").agg(F.count("*").cast("double").alias("n"))
    most_met = lines.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    parts = max(math.ceil(most_met / PAIRS_PER_TASK), met.sparkSession.sparkContext.defaultParallelism)
    pairs = met.repartition(parts, "low", "high").groupBy("low", "high").agg(F.count("*").alias("orders_together"))
    either = F.col("low_orders") + F.col("high_orders") - F.col("orders_together")
    pairs = (
        pairs.join(sold.select(F.col("product_id").alias("low"), F.col("n").alias("low_orders")), "low")
        .join(sold.select(F.col("product_id").alias("high"), F.col("n").alias("high_orders")), "high")
        .withColumn("overlap", F.col("orders_together") / either)
    )
    both_ways = pairs.select(
        "orders_together",
        "overlap",
        F.explode(
            F.array(
                F.struct(F.col("low").alias("product_id"), F.col("high").alias("companion_id")),
                F.struct(F.col("high").alias("product_id"), F.col("low").alias("companion_id")),
            )
        ).alias("pair"),
    ).select("pair.*", "orders_together", "overlap")
    place = F.row_number().over(Window.partitionBy("product_id").orderBy(F.desc("overlap"), "companion_id"))
    return (
        both_ways.withColumn("rank", place)
        .where(F.col("rank") <= most)
        .select("product_id", "rank", "companion_id", "orders_together", "overlap")
    )


def _month(date_key: Column) -> Column:
    """Months since year 0 of a yyyymmdd key."""
    return (F.floor(date_key / 10000) * 12 + F.floor(date_key / 100) % 100 - 1).cast("int")


def customer_cohort_retention(star: Star) -> DataFrame:
    """Customers by the month of their first purchase, and how many of them buy in each later month."""
    bought = star["fact_retail"].groupBy("customer_key", _month(F.col("date_key")).alias("month")).agg(
        money_sum("line_total").alias("revenue")
    )
    # A customer has at most one row for each month here.
    first = F.min("month").over(Window.partitionBy("customer_key"))
    cells = (
        bought.withColumn("cohort", first)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active"), money_sum("revenue").alias("revenue"))
    )
    # From here on there are only cohorts and months.
    last = F.max("month").over(Window.partitionBy())
    grid = (
        cells.withColumn("last", last)
        .where(F.col("month") == F.col("cohort"))
        .select("cohort", F.col("active").alias("customers"), F.explode(F.sequence("cohort", "last")).alias("month"))
    )
    active = F.coalesce("active", F.lit(0))
    return grid.join(cells, ["cohort", "month"], "left").select(
        F.format_string("%d-%02d", F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).alias("months_since"),
        "customers",
        active.alias("active"),
        (active / F.col("customers")).alias("retention"),
        F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"),
    )


def customer_deciles_history(star: Star, tiles: int = 10) -> DataFrame:
    """Spend tiles of all customers so far at the end of each calendar quarter.

    All quarters are ranked by one global sort. A customer's rank within a
    quarter is the place in that sort less the sizes of the quarters before.
    """
    quarter = F.floor(_month(F.col("date_key")) / 3).cast("int")
    bought = star["fact_retail"].groupBy("customer_key", quarter.alias("q")).agg(money_sum("line_total").alias("spent"))
    last = star["fact_retail"].agg(F.max(quarter)).first()[0]
    # A customer's total holds until the quarter before their next purchase.
    in_time = Window.partitionBy("customer_key").orderBy("q")
    held = bought.select(
        "customer_key",
        "q",
        F.coalesce(F.lead("q").over(in_time) - 1, F.lit(last)).alias("until"),
        F.sum("spent").over(in_time).cast("decimal(20,2)").alias("total_purchase"),
    )
    totals = held.select("customer_key", "total_purchase", F.explode(F.sequence("q", "until")).alias("q")).join(
        star["dim_customer"].select("customer_key", "customer_id"), "customer_key"
    )
    order = [Order("q"), Order("total_purchase", ascending=False), Order("customer_id")]
    ranked = global_rank(totals.select("q", "customer_id", "total_purchase"), order, name="place")
    sizes = ranked.groupBy("q").agg(F.count("*").alias("n"), F.min("place").alias("first"))  # one row per quarter
    decile = tiles_from_rank(F.col("place") - F.col("first") + 1, F.col("n"), tiles)
    tiled = ranked.join(F.broadcast(sizes), "q").withColumn("decile", decile)
    return tiled.select(
        F.floor(F.col("q") / 4).cast("short").alias("year"),
        (F.col("q") % 4 + 1).cast("short").alias("quarter"),
        "customer_id",
        "total_purchase",
        "decile",
        F.lag("decile").over(Window.partitionBy("customer_id").orderBy("q")).alias("previous_decile"),
    )


def category_sales_restated(star: Star) -> DataFrame:
    """Sales by the category a product had when sold, and by the one it has now.

    ``dim_product`` holds all versions of the products, one of them current.
    """
    sold = star["fact_retail"].groupBy("product_key").agg(
        F.sum("quantity").cast("long").alias("units"), money_sum("line_total").alias("revenue")
    )
    versions = star["dim_product"]
    current = versions.where("is_current").select("product_id", F.col("category_name").alias("now"))
    both = sold.join(versions.select("product_key", "product_id", "category_name"), "product_key").join(current, "product_id")
    views = F.array(
        F.struct(F.col("category_name").alias("name"), F.lit(True).alias("as_sold")),
        F.struct(F.col("now").alias("name"), F.lit(False).alias("as_sold")),
    )
    rows = both.select("units", "revenue", F.explode(views).alias("view"))

    def total(value: str, as_sold: bool, result: str) -> Column:
        chosen = F.when(F.col("view.as_sold") == as_sold, F.col(value)).otherwise(0)
        return F.sum(chosen).cast("long" if value == "units" else "decimal(20,2)").alias(result)

    return rows.groupBy(F.col("view.name").alias("category_name")).agg(
        total("units", True, "units_as_sold"),
        total("revenue", True, "revenue_as_sold"),
        total("units", False, "units_restated"),
        total("revenue", False, "revenue_restated"),
    )


# Jobs over the raw extracts.


def _star(spark: SparkSession, source_dir: str) -> Star:
    from tillstar.plans.warehouse import published_star

    return published_star(spark, source_dir)


def product_companions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most bought together with each product, for shelf placement."""
    return product_companions(_star(spark, source_dir))


def customer_cohort_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly retention and revenue of each cohort of new customers."""
    return customer_cohort_retention(_star(spark, source_dir))


def customer_deciles_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each customer's spend tile at the end of every quarter, with the one before."""
    return customer_deciles_history(_star(spark, source_dir))


def category_sales_restated_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category sales as sold and under today's categories, over the replayed product history."""
    from tillstar.plans.scd2 import scd2_history_replay

    star = _star(spark, source_dir)
    return category_sales_restated(star | {"dim_product": scd2_history_replay(spark, source_dir)})
