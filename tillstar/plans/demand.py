"""Forecast of the units that each branch will sell of each product.

A single product sells rarely in a single branch, so its own average is mostly
chance. The forecast blends it with what the product's sales everywhere and the
branch's share of all sales suggest. How much each counts is learned from the
months before: the blend with the least squared error there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.plans.reports import Star

SHOWN_MONTHS = 6  # past months that are forecast too, to compare with what was sold
LEARNED_FROM = 6  # months before each forecast that its weights come from


def _month(date_key: Column) -> Column:
    return (F.floor(date_key / 10000) * 12 + F.floor(date_key / 100) % 100 - 1).cast("int")


def monthly_units(star: Star) -> DataFrame:
    """(product_id, branch_id, sold): units by month of each product and branch that ever met.

    ``sold`` has one entry for each month with sales, counted in months since
    year 0, so it is as long as the history at most.
    """
    keyed = star["fact_retail"].groupBy("product_key", "branch_key", _month(F.col("date_key")).alias("month")).agg(F.sum("quantity").alias("units"))
    named = keyed.join(star["dim_product"].select("product_key", "product_id"), "product_key").join(
        star["dim_branch"].select("branch_key", "branch_id"), "branch_key"
    )
    return (
        named.groupBy("product_id", "branch_id", "month")
        .agg(F.sum("units").alias("units"))
        .groupBy("product_id", "branch_id")
        .agg(F.collect_list(F.struct("month", "units")).alias("sold"))
    )


def _signals(sold: DataFrame, first: int, last: int) -> DataFrame:
    """Every month to forecast or learn from, with the two monthly rates known before it and the units sold in it.

    ``first`` and ``last`` are the months of the earliest and the latest sale.
    """
    months = range(max(first + 1, last - SHOWN_MONTHS - LEARNED_FROM + 1), last + 2)
    units = lambda keep: F.aggregate(F.filter("sold", keep), F.lit(0).cast("long"), lambda n, s: n + s["units"])
    pairs = (
        sold.select("product_id", "branch_id", "sold", F.explode(F.array(*[F.lit(m) for m in months])).alias("month"))
        .withColumn("before", units(lambda s: s["month"] < F.col("month")))
        .withColumn("units", units(lambda s: s["month"] == F.col("month")))
        .where(F.exists("sold", lambda s: s["month"] < F.col("month")))
        .drop("sold")
    )
    by_product = pairs.groupBy("month", "product_id").agg(F.sum("before").alias("of_product"))
    by_branch = pairs.groupBy("month", "branch_id").agg(F.sum("before").alias("of_branch"))
    share = F.col("of_branch") / F.sum("of_branch").over(Window.partitionBy("month"))
    passed = F.col("month") - F.lit(first)
    return (
        pairs.join(by_product, ["month", "product_id"])
        .join(by_branch.withColumn("share", share), ["month", "branch_id"])
        .withColumn("own", F.col("before") / passed)
        .withColumn("expected", F.col("of_product") * F.col("share") / passed)
    )


def _weights(signals: DataFrame) -> DataFrame:
    """(month, own_weight, expected_weight) with the least squared error over the months before."""
    own, expected, units = F.col("own"), F.col("expected"), F.col("units")
    products = {"oo": own * own, "oe": own * expected, "ee": expected * expected, "ou": own * units, "eu": expected * units}
    sums = signals.groupBy("month").agg(*[F.sum(p).alias(c) for c, p in products.items()])
    earlier = Window.orderBy("month").rangeBetween(-LEARNED_FROM, -1)  # one row per month
    s = sums.select("month", *[F.sum(c).over(earlier).alias(c) for c in products])
    spread = F.col("oo") * F.col("ee") - F.col("oe") * F.col("oe")

    def weight(above: Column) -> Column:
        # Without earlier months, or if both signals say the same, each counts half.
        return F.when(spread > 1e-9 * F.col("oo") * F.col("ee"), above / spread).otherwise(F.lit(0.5))

    return s.select(
        "month",
        weight(F.col("ou") * F.col("ee") - F.col("eu") * F.col("oe")).alias("own_weight"),
        weight(F.col("eu") * F.col("oo") - F.col("ou") * F.col("oe")).alias("expected_weight"),
    )


def branch_demand_forecast(star: Star) -> DataFrame:
    """Units forecast for every product and branch with earlier sales, by month.

    Covers the month after the latest sale, whose ``units`` are null, and the
    six months before, forecast from what was known then.
    """
    first, last = star["fact_retail"].agg(_month(F.min("date_key")), _month(F.max("date_key"))).first()
    if first is None:  # no sales: no rows either, whatever the months
        first = last = 0
    signals = _signals(monthly_units(star), first, last)
    forecast = F.col("own_weight") * F.col("own") + F.col("expected_weight") * F.col("expected")
    name = F.format_string("%04d-%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1)
    return (
        signals.join(F.broadcast(_weights(signals)), "month")  # a row for each of a dozen months
        .where(F.col("month") > last - SHOWN_MONTHS)
        .select(
            "product_id",
            "branch_id",
            name.alias("month"),
            F.greatest(forecast, F.lit(0.0)).alias("forecast_units"),
            F.when(F.col("month") <= last, F.col("units")).alias("units"),
        )
    )


def branch_demand_forecast_job(spark: SparkSession, source_dir: str) -> DataFrame:
    from tillstar.plans.warehouse import published_star

    return branch_demand_forecast(published_star(spark, source_dir))
