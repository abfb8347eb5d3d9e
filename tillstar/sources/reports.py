"""Jobs over the raw extracts and the clean source.

Each job takes the Spark session and the folder of the raw extracts. Those
over the clean source take it in first (once per warehouse).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.labels import email_key
from tillstar.operators.checks import check_references, check_rows, check_unique
from tillstar.operators.keys import cluster_by
from tillstar.sources.intake import ensure_intake, intake_counts
from tillstar.sources.intake import quarantine_by_rule as _quarantine_by_rule
from tillstar.sources.schemas import RAW_TABLES, SOURCE_RULES
from tillstar.sources.tables import read_table
from tillstar.sources.writes import first_per_key


def _intake_run(spark: SparkSession, source_dir: str) -> str:
    from tillstar.session import warehouse_dir

    return ensure_intake(spark, source_dir, warehouse_dir(spark, source_dir))


def source_intake(spark: SparkSession, source_dir: str) -> DataFrame:
    """Take in the eight raw tables once; rows read, distinct, quarantined, dropped, kept."""
    return intake_counts(spark, _intake_run(spark, source_dir))


def quarantine_by_rule(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantined rows per table and broken rule."""
    return _quarantine_by_rule(spark, _intake_run(spark, source_dir))


def source_row_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each not-null, length and positivity rule, zeros included."""
    parts = [check_rows(read_table(spark, source_dir, t), t) for t in RAW_TABLES]
    return reduce(DataFrame.unionByName, parts)


# Keys checked for uniqueness: each table's primary key, the composite key of
# order lines, and the unique names and e-mails.
UNIQUE_KEYS = [
    ("regions", ["region_id"]),
    ("category", ["category_id"]),
    ("branch", ["branch_id"]),
    ("employee", ["employee_id"]),
    ("product", ["product_id"]),
    ("customer_accounts", ["customer_id"]),
    ("order_headers", ["order_id"]),
    ("order_items", ["order_id", "product_id"]),
    ("regions", ["name"]),
    ("category", ["category_name"]),
    ("product", ["name"]),
    ("customer_accounts", ["email"]),
    ("employee", ["email"]),
]


def source_unique_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Key values held by two or more raw rows, compared exactly."""
    parts = []
    for table, keys in UNIQUE_KEYS:
        rows = read_table(spark, source_dir, table, keys)
        if table in ("order_headers", "order_items"):
            # Nearly every row has a key of its own, so counting before the shuffle only fills memory.
            rows = cluster_by(rows, *keys)
        parts.append(check_unique(rows, table, keys))
    return reduce(DataFrame.unionByName, parts)


def source_reference_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw child rows whose foreign key names no raw parent row."""
    parts = []
    for table in RAW_TABLES:
        for ref in SOURCE_RULES[table].references:
            child = read_table(spark, source_dir, table, [ref.column])
            parent = read_table(spark, source_dir, ref.parent, [ref.parent_column])
            parts.append(check_references(child, table, ref, parent))
    return reduce(DataFrame.unionByName, parts)


def duplicate_customer_emails(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer accounts sharing an e-mail once case and outer white space are ignored."""
    rows = read_table(spark, source_dir, "customer_accounts", ["customer_id", "email"]).filter(
        F.col("email").isNotNull()
    )
    per_exact = rows.groupBy(email_key(F.col("email")).alias("email_key"), "email").agg(
        F.count("*").alias("n"), F.min("customer_id").alias("first_id")
    )
    return (
        per_exact.groupBy("email_key")
        .agg(
            F.sum("n").cast("long").alias("customers"),
            F.min("first_id").alias("first_customer_id"),
            F.max(F.col("n") >= 2).alias("exact_repeat"),
        )
        .filter(F.col("customers") >= 2)
    )


def orders_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw order header per order id (repeats are identical copies)."""
    return read_table(spark, source_dir, "order_headers").dropDuplicates(["order_id"])


def order_items_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """First raw line per (order, product) by line number, with no validation."""
    return first_per_key(read_table(spark, source_dir, "order_items"), ["order_id", "product_id"], ["line_no"])


def late_order_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders that reached the extract more than an hour after they were placed."""
    orders = orders_dedup(spark, source_dir).filter(F.col("order_timestamp").isNotNull())
    late = orders.filter(
        F.col("ingested_at") > F.col("order_timestamp") + F.expr("INTERVAL 1 HOUR")
    )
    seconds = F.floor(
        (F.unix_micros(F.col("ingested_at").cast("timestamp")) - F.unix_micros(F.col("order_timestamp").cast("timestamp")))
        / F.lit(1_000_000)
    ).cast("long")
    return late.select("order_id", "order_timestamp", "ingested_at", seconds.alias("delay_seconds"))


def rep_branch_mismatch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders served by a rep whose own branch is another one."""
    orders = orders_dedup(spark, source_dir).select("order_id", "branch_id", "employee_id")
    reps = read_table(spark, source_dir, "employee", ["employee_id", "branch_id"]).select(
        "employee_id", F.col("branch_id").alias("employee_branch_id")
    )
    return (
        orders.join(reps, "employee_id")
        .filter(F.col("employee_branch_id").isNotNull() & (F.col("employee_branch_id") != F.col("branch_id")))
        .select("order_id", "branch_id", "employee_id", "employee_branch_id")
    )


def orders_without_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Kept orders without a kept line: absent from the fact, still in the calendar."""
    from tillstar.sources.intake import clean_table

    run = _intake_run(spark, source_dir)
    orders = clean_table(spark, run, "order_headers")
    lines = clean_table(spark, run, "order_items").select("order_id")
    return orders.join(lines, "order_id", "left_anti").select(
        "order_id", "customer_id", "order_timestamp", "branch_id"
    )
