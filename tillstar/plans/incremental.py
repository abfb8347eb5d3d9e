"""Keep a loaded warehouse up to date with extracts that are replaced in place.

The first load writes the whole star. An update adds only what the new extracts
hold beyond it: sales lines by their order and product, calendar days, and
members of the dimensions. Rows that are stored keep their keys and values.

A published version is the list of run folders that make it up, so an update
writes the added rows alone and is published, with all six tables, by one
marker. A stopped update publishes nothing, and one from unchanged extracts
writes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import money_sum
from tillstar.plans import warehouse as star_jobs
from tillstar.session import extract_state, work_root
from tillstar.sources.intake import clean_source, ensure_intake, run_concurrently
from tillstar.sources.publish import new_run, publish, published_run
from tillstar.sources.schemas import STAR_KEYS, STAR_SCHEMAS, STAR_TABLES

Star = dict[str, DataFrame]
VERSION_SCHEMA = "number int, run string, state string"

# Source table and natural key of each dimension but the calendar.
MEMBERS = {
    "dim_employee": ("employee", "employee_id"),
    "dim_branch": ("branch", "branch_id"),
    "dim_customer": ("customer_accounts", "customer_id"),
    "dim_product": ("product", "product_id"),
}


def _layer(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/followed-star"


def version_runs(spark: SparkSession, version: str) -> list[tuple[str, str]]:
    """(run folder, state of the extracts it was made from) of each load that a version consists of, first to last."""
    layer = version.rsplit("/", 1)[0]
    rows = spark.read.schema(VERSION_SCHEMA).parquet(f"{version}/_version").orderBy("number").collect()
    return [(f"{layer}/{r['run']}", r["state"]) for r in rows]


def _read(spark: SparkSession, runs: list[str]) -> Star:
    return {t: spark.read.schema(STAR_SCHEMAS[t]).parquet(*[f"{run}/{t}" for run in runs]) for t in STAR_TABLES}


def read_version(spark: SparkSession, version: str) -> Star:
    """The six star tables of a published version."""
    return _read(spark, [run for run, _ in version_runs(spark, version)])


def _with_free_keys(rows: DataFrame, stored: DataFrame, key: str) -> DataFrame:
    """``rows``, whose keys count from 1, with keys above those of ``stored``."""
    top = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    return rows.withColumn(key, F.col(key) + F.lit(top))


def new_days(star: Star, orders: DataFrame) -> DataFrame:
    """Days missing for a calendar without gaps over the stored days and the orders."""
    known = star["dim_time"].select(F.col("full_date").cast("timestamp_ntz").alias("order_timestamp"))
    days = star_jobs.dim_time(known.unionByName(orders.select("order_timestamp")))
    return days.join(star["dim_time"].select("date_key"), "date_key", "left_anti")


def new_lines(star: Star, lines: DataFrame) -> DataFrame:
    """Sales lines whose order and product have no fact row yet."""
    sold = star["fact_retail"].select("order_id", "product_key").join(
        star["dim_product"].select("product_key", "product_id"), "product_key"
    )
    return lines.join(sold, ["order_id", "product_id"], "left_anti")


def add_new_rows(spark: SparkSession, star: Star, source: Star, earlier: list[str], run: str, as_of: dt.date) -> None:
    """Write into ``run`` what ``source`` holds beyond ``star``, which the runs ``earlier`` make up."""
    seen = {}
    for table, (origin, natural_key) in MEMBERS.items():
        seen[table] = source[origin].join(star[table].select(natural_key), natural_key, "left_anti")
    added = {
        "dim_time": lambda: new_days(star, source["order_headers"]),
        "dim_employee": lambda: star_jobs.dim_employee(seen["dim_employee"]),
        "dim_branch": lambda: star_jobs.dim_branch(seen["dim_branch"], source["regions"]),
        "dim_customer": lambda: star_jobs.dim_customer(seen["dim_customer"]),
        "dim_product": lambda: star_jobs.dim_product(seen["dim_product"], source["category"], as_of),
    }

    def write(table: str, rows: DataFrame) -> None:
        if table != "dim_time":
            rows = _with_free_keys(rows, star[table], STAR_KEYS[table])
        rows.select(*STAR_SCHEMAS[table].names).write.mode("errorifexists").parquet(f"{run}/{table}")

    run_concurrently({t: (lambda t=t: write(t, added[t]())) for t in added})
    dims = {t: spark.read.schema(STAR_SCHEMAS[t]).parquet(*[f"{r}/{t}" for r in [*earlier, run]]) for t in added}
    # Found once: the numbering, the fact and its checks all read them.
    work_root(spark)
    lines = new_lines(star, source["order_items"]).checkpoint()
    write("fact_retail", star_jobs.fact_retail(lines, source["order_headers"], dims))
    # The added facts against all dimensions; stored facts were checked when they were added.
    fact = spark.read.schema(STAR_SCHEMAS["fact_retail"]).parquet(f"{run}/fact_retail")
    star_jobs.require_sound({**dims, "fact_retail": fact}, lines)


def update_warehouse(
    spark: SparkSession, source_dir: str, warehouse: str, as_of: dt.date = star_jobs.LOAD_DATE
) -> str:
    """Bring the star in the folder ``warehouse`` up to date with ``source_dir``; return the published version.

    An empty warehouse gets a first load. Rows that left the extracts or
    changed there stay as they were loaded. One application at a time may
    update a warehouse.
    """
    layer, state = _layer(warehouse), extract_state(spark, source_dir)
    version = published_run(spark, layer)
    loads = version_runs(spark, version) if version else []
    if loads and loads[-1][1] == state:
        return version
    source = clean_source(spark, ensure_intake(spark, source_dir, f"{warehouse.rstrip('/')}/extracts-{state}"))
    run = new_run(layer)
    earlier = [r for r, _ in loads]
    if not earlier:
        star_jobs.load_star(spark, source, run, as_of)
    else:
        star_jobs.require_clean(source)
        add_new_rows(spark, _read(spark, earlier), source, earlier, run, as_of)
    rows = [(n, r.rsplit("/", 1)[-1], s) for n, (r, s) in enumerate([*loads, (run, state)])]
    spark.createDataFrame(rows, VERSION_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(f"{run}/_version")
    publish(spark, layer, run, replace=True)
    return run


def lines_by_day(spark: SparkSession, version: str) -> DataFrame:
    """For every day of the calendar: fact rows of the first load, those added by updates, and their revenue."""
    first, *updates = [run for run, _ in version_runs(spark, version)]
    schema = STAR_SCHEMAS["fact_retail"]
    facts = spark.read.schema(schema).parquet(f"{first}/fact_retail").select("date_key", "line_total", F.lit(1).alias("first"))
    if updates:
        more = spark.read.schema(schema).parquet(*[f"{run}/fact_retail" for run in updates])
        facts = facts.unionByName(more.select("date_key", "line_total", F.lit(0).alias("first")))
    sums = facts.groupBy("date_key").agg(
        F.sum("first").alias("first_lines"), F.sum(1 - F.col("first")).alias("added_lines"), money_sum("line_total").alias("revenue")
    )
    days = read_version(spark, version)["dim_time"].select("date_key")
    return days.join(sums, "date_key", "left").select(
        "date_key",
        *[F.coalesce(c, F.lit(0)).cast(t).alias(c) for c, t in (("first_lines", "long"), ("added_lines", "long"), ("revenue", "decimal(20,2)"))],
    )
