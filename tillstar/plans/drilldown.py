"""Sales figures for all levels of place, product and time at once.

Units, revenue and orders are added up from small cells: an order has one
place and one time, so it counts once per category it holds, and once for all
products together. Distinct customers cannot be added up. The cells in which a
customer bought are gathered once, and the customer is then counted once in
every cell above them. Cells are numbers there, so that few bytes are compared.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.plans.reports import Star

PLACE = ((), ("region_name",), ("region_name", "branch_id"))
PRODUCT = ((), ("category_name",))
TIME = ((), ("year",), ("year", "quarter"), ("year", "quarter", "month"))
COLUMNS = ("region_name", "branch_id", "category_name", "year", "quarter", "month")


# A cell as one number: 20 bits of place, 27 of category, 16 of time; 0 stands for all.
CATEGORY_BITS, TIME_BITS = 27, 16


def customers_by_cell(star: Star) -> DataFrame:
    """Distinct customers of every combination of levels, by ``COLUMNS``; NULL stands for all."""
    # A region and a category go by the lowest key they have; regions are even places, branches odd ones.
    region = (F.min("branch_key").over(Window.partitionBy("region_name")) * 2).alias("region")
    place = star["dim_branch"].select("branch_key", "region_name", "branch_id", region, (F.col("branch_key") * 2 + 1).alias("branch"))
    category = F.min("product_key").over(Window.partitionBy("category_name")).alias("category")
    products = star["dim_product"].select("product_key", "category_name", category)
    # A year takes 17 numbers: its own, 4 quarters and 12 months.
    year = F.col("year").cast("long") * 17
    time = star["dim_time"].select("date_key", year.alias("year"), (year + F.col("quarter")).alias("quarter"), (year + 4 + F.col("month")).alias("month"))
    cells = (
        star["fact_retail"]
        .select("customer_key", "branch_key", "product_key", "date_key")
        .join(place.select("branch_key", "region", "branch"), "branch_key")
        .join(products.select("product_key", "category"), "product_key")
        .join(time, "date_key")
        .groupBy("customer_key")
        .agg(F.collect_set(F.struct("region", "branch", "category", "year", "quarter", "month")).alias("cells"))
    )

    def numbers(*level: str | None) -> Column:
        def number(cell: Column) -> Column:
            a, b, c = (cell[name] if name else F.lit(0).cast("long") for name in level)
            return F.shiftleft(a, CATEGORY_BITS + TIME_BITS) + F.shiftleft(b, TIME_BITS) + c

        return F.array_distinct(F.transform("cells", number))

    levels = product((None, "region", "branch"), (None, "category"), (None, "year", "quarter", "month"))
    counts = cells.select(F.explode(F.flatten(F.array(*[numbers(*level) for level in levels]))).alias("cell")).groupBy("cell").count()
    found = counts.select(
        F.shiftright("cell", CATEGORY_BITS + TIME_BITS).alias("place"),
        F.shiftright("cell", TIME_BITS).bitwiseAND(F.lit((1 << CATEGORY_BITS) - 1)).alias("category"),
        F.col("cell").bitwiseAND(F.lit((1 << TIME_BITS) - 1)).alias("time"),
        F.col("count").alias("customers"),
    )
    places = place.select(F.col("region").alias("place"), "region_name", F.lit(None).cast("long").alias("branch_id")).distinct()
    places = places.unionByName(place.select(F.col("branch").alias("place"), "region_name", "branch_id"))
    part = F.col("time") % 17
    return (
        found.join(places, "place", "left")
        .join(products.select("category", "category_name").distinct(), "category", "left")
        .select(
            "region_name",
            "branch_id",
            "category_name",
            F.when(F.col("time") > 0, F.floor(F.col("time") / 17)).cast("short").alias("year"),
            F.when(part > 4, F.ceil((part - 4) / 3)).when(part > 0, part).cast("short").alias("quarter"),
            F.when(part > 4, part - 4).cast("short").alias("month"),
            "customers",
        )
    )


def sales_drilldown(star: Star) -> DataFrame:
    """Orders, customers, units and revenue for every combination of levels; NULL stands for all."""
    category = star["dim_product"].select("product_key", "category_name")
    place = star["dim_branch"].select("branch_key", "region_name", "branch_id")
    time = star["dim_time"].select("date_key", "year", "quarter", "month")
    in_order = (
        star["fact_retail"]
        .select("order_id", "branch_key", "date_key", "customer_key", "product_key", "quantity", "line_total")
        .join(category, "product_key")
        .repartition("order_id")  # serves both steps that follow
        .groupBy("order_id", "customer_key", "branch_key", "date_key", "category_name")
        .agg(F.sum("quantity").alias("units"), money_sum("line_total").alias("revenue"))
        # An order's few categories, of which the first stands for the order as a whole.
        .groupBy("order_id", "customer_key", "branch_key", "date_key")
        .agg(F.collect_list(F.struct("category_name", "units", "revenue")).alias("parts"))
        .select("branch_key", "date_key", F.posexplode("parts").alias("place", "part"))
    )
    cells = (
        in_order.join(place, "branch_key")
        .join(time, "date_key")
        .groupBy(*[c for c in COLUMNS if c != "category_name"], F.col("part.category_name").alias("category_name"))
        .agg(
            F.count("*").alias("in_category"),
            F.count_if(F.col("place") == 0).alias("whole"),
            F.sum("part.units").alias("units"),
            F.sum("part.revenue").alias("revenue"),
        )
    )
    levels = [[*a, *b, *c] for a, b, c in product(PLACE, PRODUCT, TIME)]
    sums = cells.groupingSets(levels, *COLUMNS).agg(
        F.when(F.grouping("category_name") == 1, F.sum("whole")).otherwise(F.sum("in_category")).alias("orders"),
        F.sum("units").alias("units"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        sums.unionByName(customers_by_cell(star), allowMissingColumns=True)
        .groupBy(*COLUMNS)
        .agg(
            *[F.sum(c).cast("long").alias(c) for c in ("orders", "customers", "units")],
            money_sum("revenue").alias("revenue"),
        )
        .where("orders > 0")
    )


def sales_drilldown_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales figures from the company down to branch, category and month."""
    from tillstar.plans.warehouse import published_star

    return sales_drilldown(published_star(spark, source_dir))
