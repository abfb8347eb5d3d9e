"""Star schema build and load.

The clean source becomes a day-grain calendar, four dimensions with surrogate
keys and a sales fact with one row per kept order line. Dimensions are
written first and read back, so the fact resolves keys against stored values.
The six tables are published together only after the integrity checks pass.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.calendar import calendar_columns, date_key
from tillstar.functions.money import line_total
from tillstar.operators.checks import check_rows
from tillstar.operators.keys import assign_keys, cluster_by
from tillstar.operators.lookup import require_key, resolve_key
from tillstar.sources.intake import clean_source, ensure_intake, run_concurrently
from tillstar.sources.publish import build_once
from tillstar.sources.schemas import STAR_KEYS, STAR_SCHEMAS, STAR_TABLES
from tillstar.sources.writes import load_if_empty

LOAD_DATE = dt.date(2026, 1, 1)


def dim_time(orders: DataFrame) -> DataFrame:
    """Every day from the first to the last order date inclusive, sales or not."""
    bounds = orders.agg(
        F.min(F.to_date("order_timestamp")).alias("lo"),
        F.max(F.to_date("order_timestamp")).alias("hi"),
    )
    days = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("d"))
    return days.select(*calendar_columns(F.col("d")))


def dim_employee(employee: DataFrame) -> DataFrame:
    """Id, names and e-mail as stored, without the branch."""
    cols = employee.select("employee_id", "first_name", "last_name", "email")
    return assign_keys(cols, "employee_key", ["employee_id"])


def dim_branch(branch: DataFrame, regions: DataFrame) -> DataFrame:
    """Branch with its region's id and name folded in."""
    joined = branch.join(
        regions.select("region_id", F.col("name").alias("region_name")), "region_id"
    ).select("branch_id", "city", "region_id", "region_name")
    return assign_keys(joined, "branch_key", ["branch_id"])


def dim_customer(customer: DataFrame) -> DataFrame:
    """All six customer columns as stored."""
    cols = customer.select("customer_id", "first_name", "last_name", "phone", "email", "address")
    return assign_keys(cols, "customer_key", ["customer_id"])


def dim_product(product: DataFrame, category: DataFrame, as_of: dt.date = LOAD_DATE) -> DataFrame:
    """Product with its category; version one open from ``as_of``."""
    joined = product.join(category, "category_id").select(
        "product_id",
        "category_id",
        "category_name",
        "name",
        "price",
        F.lit(as_of).cast("date").alias("valid_from"),
        F.lit(None).cast("date").alias("valid_to"),
        F.lit(True).alias("is_current"),
    )
    return assign_keys(joined, "product_key", ["product_id"])


def resolve_line_keys(
    lines: DataFrame,
    orders: DataFrame,
    dims: dict[str, DataFrame],
) -> DataFrame:
    """Kept lines with their order's fields and the four dimension keys.

    Product, branch and customer keys are required (a miss fails the job);
    the employee key is NULL for an order without a rep or with an unknown rep.
    Customers, branches and reps are looked up once for each order, so that a
    large customer dimension is not joined to every line. Only an order with
    lines can fail the job.
    """
    header = orders.select("order_id", "customer_id", "order_timestamp", "branch_id", "employee_id")
    for name in ("branch", "customer", "employee"):
        header = resolve_key(header, dims[f"dim_{name}"], f"{name}_id", f"{name}_key", False)
    df = lines.join(header, "order_id")
    df = resolve_key(
        df, dims["dim_product"], "product_id", "product_key", True, where=F.col("is_current")
    )
    df = require_key(df, "branch_id", "branch_key")
    return require_key(df, "customer_id", "customer_key")


def fact_retail(lines: DataFrame, orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """One fact row per kept line; fact_key dense in (order_id, product_id) order."""
    keyed = assign_keys(
        lines.select("order_id", "product_id", "quantity", "unit_price"),
        "fact_key",
        ["order_id", "product_id"],
    )
    return fact_rows(cluster_by(keyed, "order_id"), orders, dims)


def fact_rows(keyed: DataFrame, orders: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """The fact rows of lines that have their fact_key."""
    df = resolve_line_keys(keyed, orders, dims)
    return df.select(
        "fact_key",
        date_key(F.col("order_timestamp")).alias("date_key"),
        "product_key",
        "branch_key",
        "customer_key",
        "employee_key",
        "order_id",
        "quantity",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
    )


def star_dir(warehouse: str) -> str:
    return f"{warehouse}/star"


def read_star(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The six tables of a published star run."""
    return {t: spark.read.schema(STAR_SCHEMAS[t]).parquet(f"{run}/{t}") for t in STAR_TABLES}


def star_integrity_checks(star: dict[str, DataFrame], kept_lines: DataFrame) -> DataFrame:
    """One violation count per check; every count is 0 on a correct load."""
    fact = star["fact_retail"]
    joined = fact
    for table, col in (
        ("dim_time", "date_key"),
        ("dim_product", "product_key"),
        ("dim_branch", "branch_key"),
        ("dim_employee", "employee_key"),
    ):
        found = star[table].select(F.col(col).alias(f"_{col}_found")).distinct()
        joined = joined.join(found, F.col(col) == F.col(f"_{col}_found"), "left")

    def missing(col: str, required: bool) -> F.Column:
        absent = F.col(f"_{col}_found").isNull()
        return F.count_if(absent if required else (F.col(col).isNotNull() & absent))

    fact_checks = joined.agg(
        missing("date_key", True).alias("fact_date_key_missing"),
        missing("product_key", True).alias("fact_product_key_missing"),
        missing("branch_key", True).alias("fact_branch_key_missing"),
        missing("employee_key", False).alias("fact_employee_key_missing"),
        F.count_if(~F.coalesce(F.col("quantity") > 0, F.lit(False))).alias(
            "fact_quantity_not_positive"
        ),
        F.count_if(F.col("unit_price") < 0).alias("fact_unit_price_negative"),
        F.count_if(
            ~F.col("line_total").eqNullSafe(
                F.col("quantity").cast("decimal(12,0)") * F.col("unit_price")
            )
        ).alias("fact_line_total_wrong"),
    )
    fact_names = [
        "fact_date_key_missing",
        "fact_product_key_missing",
        "fact_branch_key_missing",
        "fact_employee_key_missing",
        "fact_quantity_not_positive",
        "fact_unit_price_negative",
        "fact_line_total_wrong",
    ]
    parts = [_as_rows(fact_checks, fact_names)]
    # Customers can be too many to broadcast: count lines per customer instead of moving every line.
    unknown = fact.groupBy("customer_key").agg(F.count("*").alias("n")).join(
        star["dim_customer"].select("customer_key"), "customer_key", "left_anti"
    )
    parts.append(
        unknown.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("v")).select(
            F.lit("fact_customer_key_missing").alias("check_name"), F.col("v").cast("long").alias("violations")
        )
    )
    # Fact rows minus kept lines, as one signed sum.
    parts.append(
        fact.select(F.lit(1).alias("d"))
        .unionByName(kept_lines.select(F.lit(-1).alias("d")))
        .agg(F.abs(F.coalesce(F.sum("d"), F.lit(0))).alias("v"))
        .select(F.lit("fact_rows_vs_kept_lines").alias("check_name"), F.col("v").cast("long").alias("violations"))
    )
    product = star["dim_product"]
    parts.append(
        product.agg(F.count_if(~F.coalesce(F.col("price") > 0, F.lit(False))).alias("v")).select(
            F.lit("product_price_not_positive").alias("check_name"),
            F.col("v").cast("long").alias("violations"),
        )
    )
    parts.append(
        product.groupBy("product_id")
        .agg(F.count_if(F.coalesce(F.col("is_current"), F.lit(False))).alias("n"))
        .agg(F.count_if(F.col("n") != 1).alias("v"))
        .select(
            F.lit("products_without_one_current_version").alias("check_name"),
            F.col("v").cast("long").alias("violations"),
        )
    )
    keys = {t: star[t].select(STAR_KEYS[t]) for t in STAR_TABLES}
    keys["fact_retail"] = cluster_by(keys["fact_retail"], STAR_KEYS["fact_retail"])
    parts.append(
        reduce(
            DataFrame.unionByName,
            [
                keys[t].groupBy(STAR_KEYS[t]).count().filter("count > 1").select(F.lit(1).alias("r"))
                for t in STAR_TABLES
            ],
        )
        .agg(F.count("*").alias("v"))
        .select(
            F.lit("repeated_surrogate_keys").alias("check_name"),
            F.col("v").cast("long").alias("violations"),
        )
    )
    return reduce(DataFrame.unionByName, parts)


def _as_rows(one_row: DataFrame, names: list[str]) -> DataFrame:
    """Turn the named columns of a one-row frame into (check_name, violations) rows."""
    return one_row.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(n).alias("check_name"), F.col(n).cast("long").alias("violations"))
                    for n in names
                ]
            )
        ).alias("c")
    ).select("c.check_name", "c.violations")


class LoadBlocked(RuntimeError):
    """The loaded star failed a check and was not published."""


def require_clean(source: dict[str, DataFrame]) -> None:
    """Fail the load if any source table breaks a not-null, length or positivity rule.

    The clean source passes by construction; the check guards the load
    against a source layer written by anything else.
    """
    checks = reduce(DataFrame.unionByName, [check_rows(df, t) for t, df in source.items()])
    bad = [r for r in checks.filter(F.col("violations") > 0).collect()]
    if bad:
        raise LoadBlocked(
            "source rule violations: "
            + ", ".join(f"{r['table_name']}.{r['column_name']} {r['rule']}={r['violations']}" for r in bad)
        )


def build_star(
    spark: SparkSession, source: dict[str, DataFrame], run: str, as_of: dt.date = LOAD_DATE
) -> None:
    """Write the six star tables into ``run``; dimensions first, then the fact."""
    dims = {
        "dim_time": dim_time(source["order_headers"]),
        "dim_employee": dim_employee(source["employee"]),
        "dim_branch": dim_branch(source["branch"], source["regions"]),
        "dim_customer": dim_customer(source["customer_accounts"]),
        "dim_product": dim_product(source["product"], source["category"], as_of),
    }

    def load(name: str) -> DataFrame:
        path = f"{run}/{name}"
        load_if_empty(dims[name].select(*STAR_SCHEMAS[name].fieldNames()), path)
        return spark.read.schema(STAR_SCHEMAS[name]).parquet(path)

    # The five dimensions are independent: load them concurrently.
    stored = run_concurrently({name: (lambda name=name: load(name)) for name in dims})
    fact = fact_retail(source["order_items"], source["order_headers"], stored)
    load_if_empty(fact, f"{run}/fact_retail")


def star_counts(spark: SparkSession, run: str) -> DataFrame:
    star = read_star(spark, run)
    parts = [star[t].select(F.lit(t).alias("table_name")).groupBy("table_name").count() for t in STAR_TABLES]
    counts = reduce(DataFrame.unionByName, parts).select(
        "table_name", F.col("count").cast("long").alias("rows")
    )
    empty = spark.createDataFrame([(t,) for t in STAR_TABLES], "table_name string")
    return empty.join(counts, "table_name", "left").select(
        "table_name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def require_sound(star: dict[str, DataFrame], kept_lines: DataFrame) -> None:
    """Fail the load if the star breaks an integrity check."""
    failed = [r for r in star_integrity_checks(star, kept_lines).collect() if r["violations"] != 0]
    if failed:
        raise LoadBlocked(
            "star not published: " + ", ".join(f"{r['check_name']}={r['violations']}" for r in failed)
        )


def load_star(spark: SparkSession, source: dict[str, DataFrame], run: str, as_of: dt.date = LOAD_DATE) -> None:
    """Write and check the six tables of a new star in ``run``."""
    # The source rule gate runs beside the build; both finish before publishing.
    run_concurrently(
        {"rules": lambda: require_clean(source), "build": lambda: build_star(spark, source, run, as_of)}
    )
    require_sound(read_star(spark, run), source["order_items"])


def ensure_star(
    spark: SparkSession, source_dir: str, warehouse: str, as_of: dt.date = LOAD_DATE
) -> str:
    """Load the star from the clean source once; return the published run folder.

    A published star is left as it is. Otherwise all six tables are written to
    a fresh run folder, checked (fact rows equal kept lines, every reference
    resolves, values and keys are valid), and published together.
    """
    def load(run: str) -> None:
        load_star(spark, clean_source(spark, ensure_intake(spark, source_dir, warehouse)), run, as_of)

    return build_once(spark, star_dir(warehouse), load)


def published_star(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The published star of the extracts at ``source_dir``, loading it if needed."""
    from tillstar.session import warehouse_dir

    run = ensure_star(spark, source_dir, warehouse_dir(spark, source_dir))
    return read_star(spark, run)


def clean(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The clean source of the extracts at ``source_dir``, taking it in if needed."""
    from tillstar.session import warehouse_dir

    run = ensure_intake(spark, source_dir, warehouse_dir(spark, source_dir))
    return clean_source(spark, run)


# Jobs over the extracts at ``source_dir``.


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row count of each star table after loading the star (once)."""
    from tillstar.session import warehouse_dir

    run = ensure_star(spark, source_dir, warehouse_dir(spark, source_dir))
    return star_counts(spark, run)


def dim_time_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_time(clean(spark, source_dir)["order_headers"])


def dim_employee_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_employee(clean(spark, source_dir)["employee"])


def dim_branch_build(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clean(spark, source_dir)
    return dim_branch(src["branch"], src["regions"])


def dim_customer_build(spark: SparkSession, source_dir: str) -> DataFrame:
    return dim_customer(clean(spark, source_dir)["customer_accounts"])


def dim_product_build(spark: SparkSession, source_dir: str) -> DataFrame:
    src = clean(spark, source_dir)
    return dim_product(src["product"], src["category"], LOAD_DATE)


def fact_retail_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published fact table (written by the star load)."""
    return published_star(spark, source_dir)["fact_retail"]


def order_line_key_resolution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each kept line's natural ids with their surrogate keys."""
    src = clean(spark, source_dir)
    star = published_star(spark, source_dir)
    dims = {k: v for k, v in star.items() if k != "fact_retail"}
    df = resolve_line_keys(
        src["order_items"].select("order_id", "product_id"), src["order_headers"], dims
    )
    return df.select("order_id", "product_id", "product_key", "branch_key", "customer_key", "employee_key")


def line_total_derivation(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = clean(spark, source_dir)["order_items"]
    return lines.select(
        "order_id",
        "product_id",
        "quantity",
        "unit_price",
        line_total(F.col("quantity"), F.col("unit_price")).alias("line_total"),
    )


def surrogate_key_assignment(spark: SparkSession, source_dir: str) -> DataFrame:
    customers = clean(spark, source_dir)["customer_accounts"].select("customer_id")
    return assign_keys(customers, "customer_key", ["customer_id"]).select("customer_id", "customer_key")


def star_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    star = published_star(spark, source_dir)
    return star_integrity_checks(star, clean(spark, source_dir)["order_items"])

