"""Source intake: fixed schemas, quarantine, de-duplication, clean source.

Every raw table is read with its fixed schema and reduced to distinct rows.
A distinct row is quarantined when it breaks a source rule:

- ``not_null``: a column under the not-null rule is NULL;
- ``max_length``: text longer than its limit in characters;
- ``not_positive``: price, quantity or unit price not above 0;
- ``missing_parent``: a foreign key names an id in no raw parent row;
- ``quarantined_parent``: the parent exists but was quarantined itself;
- ``repeated_unique_value``: among rows passing every other rule, it repeats a
  lower id's value of a unique column (names, e-mails), compared exactly;
- ``no_timestamp``: an order without ``order_timestamp``;
- ``total_overflow``: a line whose quantity times unit price does not fit
  in money precision.

Among surviving order lines only the first per (order, product) by line
number is kept; the others are dropped, not quarantined. Tables are flagged
parent first, so a child sees its parents' final status, and each flagged
table is written once, partitioned by status, so the clean source is the
``status=kept`` part of it.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstar.operators.keys import cluster_by
from tillstar.sources.publish import build_once
from tillstar.sources.schemas import (
    MONEY_MAX,
    RAW_SCHEMAS,
    RAW_TABLES,
    SOURCE_RULES,
    not_null_columns,
)
from tillstar.sources.tables import read_table

KEPT, DROPPED, QUARANTINED = "kept", "dropped", "quarantined"

# Rule names, in the order they are reported on a quarantined row.
RULES = (
    "not_null",
    "max_length",
    "not_positive",
    "missing_parent",
    "quarantined_parent",
    "repeated_unique_value",
    "no_timestamp",
    "total_overflow",
)

COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("rows_read", T.LongType()),
        T.StructField("rows_distinct", T.LongType()),
        T.StructField("rows_quarantined", T.LongType()),
        T.StructField("rows_dropped", T.LongType()),
        T.StructField("rows_kept", T.LongType()),
    ]
)


def _any(conds: list[Column]) -> Column:
    if not conds:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def line_total_exceeds(quantity: Column, unit_price: Column) -> Column:
    """True when quantity x unit price does not fit a decimal(10,2) column."""
    return (quantity.cast("decimal(12,0)") * unit_price) > F.lit(MONEY_MAX).cast("decimal(10,2)")


# The large tables are brought together by their largest parent's id once: the
# distinct, the lookup of that parent and, for lines, the first-line window all
# reuse this partitioning.
CLUSTERED_BY = {"order_headers": "customer_id", "order_items": "order_id"}


def distinct_rows(table: str, rows: DataFrame) -> DataFrame:
    """Distinct rows of ``table``, placed so that ``flag_table`` need not move them again."""
    return (cluster_by(rows, CLUSTERED_BY[table]) if table in CLUSTERED_BY else rows).distinct()


def parent_status(flagged_parent: DataFrame, id_col: str) -> DataFrame:
    """(id, kept) per raw parent id; kept is true when any row of that id is kept."""
    return flagged_parent.groupBy(F.col(id_col).alias("_pid")).agg(
        F.max(F.col("status") == F.lit(KEPT)).alias("_pkept")
    )


def flag_table(
    table: str,
    distinct_rows: DataFrame,
    parents: dict[str, DataFrame],
) -> DataFrame:
    """Distinct rows of ``table`` with ``rules`` (broken rules) and ``status``.

    ``parents`` maps each referenced table to its own flagged rows.
    """
    rules = SOURCE_RULES[table]
    df = distinct_rows
    not_null = [F.col(c).isNull() for c in not_null_columns(table)]
    too_long = [F.length(F.col(c)) > F.lit(n) for c, n in rules.max_length.items()]
    not_positive = [F.col(c) <= F.lit(0) for c in rules.positive]

    missing, quarantined = [], []
    for i, ref in enumerate(rules.references):
        status = parent_status(parents[ref.parent], ref.parent_column).select(
            F.col("_pid").alias(f"_pid{i}"), F.col("_pkept").alias(f"_pkept{i}")
        )
        df = df.join(status, F.col(ref.column) == F.col(f"_pid{i}"), "left")
        missing.append(F.col(ref.column).isNotNull() & F.col(f"_pid{i}").isNull())
        quarantined.append(F.col(ref.column).isNotNull() & ~F.col(f"_pkept{i}"))

    extra: dict[str, Column] = {}
    if table == "order_headers":
        extra["no_timestamp"] = F.col("order_timestamp").isNull()
    if table == "order_items":
        extra["total_overflow"] = line_total_exceeds(F.col("quantity"), F.col("unit_price"))

    checks = {
        "not_null": _any(not_null),
        "max_length": _any(too_long),
        "not_positive": _any(not_positive),
        "missing_parent": _any(missing),
        "quarantined_parent": _any(quarantined),
        "no_timestamp": _any([extra["no_timestamp"]]) if "no_timestamp" in extra else None,
        "total_overflow": _any([extra["total_overflow"]]) if "total_overflow" in extra else None,
    }
    other = _any([c for c in checks.values() if c is not None])
    df = df.withColumn("_other", other)

    # A unique value repeated among rows that pass every other rule: the
    # lowest id keeps it. Minimum per value, then a join back, so a value held
    # by many rows is pre-aggregated instead of sorted in one task.
    repeated = []
    id_col = rules.key[0]
    for j, cols in enumerate(rules.unique):
        passing = df.filter(~F.col("_other"))
        first = passing.groupBy(*[F.col(c).alias(f"_u{j}_{c}") for c in cols]).agg(
            F.min(id_col).alias(f"_u{j}_min")
        )
        cond = reduce(
            lambda a, b: a & b, [F.col(c) == F.col(f"_u{j}_{c}") for c in cols]
        )
        df = df.join(first, cond, "left")
        repeated.append(~F.col("_other") & (F.col(id_col) > F.col(f"_u{j}_min")))
    checks["repeated_unique_value"] = _any(repeated)

    broken = F.array_compact(
        F.array(*[F.when(checks[name], F.lit(name)) for name in RULES if checks.get(name) is not None])
    )
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    df = df.select(*cols, broken.alias("rules"))
    if table == "order_items":
        # Rank only among surviving lines: a quarantined first line must not
        # hide a valid later line of the same product. Copies were already
        # collapsed by the distinct (map-side), and the partitioning by order
        # is reused, so this window adds a sort but no shuffle.
        first_line = Window.partitionBy(
            "order_id", "product_id", F.size("rules") == 0
        ).orderBy("line_no")
        rank = F.when(F.size("rules") == 0, F.row_number().over(first_line))
        df = df.withColumn(
            "status",
            F.when(F.size("rules") > 0, F.lit(QUARANTINED))
            .when(rank == 1, F.lit(KEPT))
            .otherwise(F.lit(DROPPED)),
        )
    else:
        df = df.withColumn(
            "status", F.when(F.size("rules") > 0, F.lit(QUARANTINED)).otherwise(F.lit(KEPT))
        )
    return df


# Parents before children: each level only names tables of earlier levels.
INTAKE_LEVELS = (
    ("regions", "category", "customer_accounts"),
    ("branch", "product"),
    ("employee",),
    ("order_headers",),
    ("order_items",),
)
INTAKE_ORDER = tuple(t for level in INTAKE_LEVELS for t in level)


def run_concurrently(tasks: dict[str, Callable[[], object]]) -> dict[str, object]:
    """Run independent Spark jobs from driver threads, so small jobs share the cluster."""
    if len(tasks) == 1:
        return {k: f() for k, f in tasks.items()}
    with ThreadPoolExecutor(max_workers=len(tasks)) as pool:
        futures = {k: pool.submit(f) for k, f in tasks.items()}
        return {k: fut.result() for k, fut in futures.items()}


def run_intake(spark: SparkSession, source_dir: str, run_dir: str) -> None:
    """Flag and write every raw table and the intake counts into ``run_dir``."""
    flagged: dict[str, DataFrame] = {}

    def take_in(table: str) -> DataFrame:
        raw = read_table(spark, source_dir, table)
        parents = {ref.parent: flagged[ref.parent] for ref in SOURCE_RULES[table].references}
        rows = flag_table(table, distinct_rows(table, raw), parents)
        path = f"{run_dir}/{table}"
        rows.write.mode("errorifexists").partitionBy("status").option("compression", "zstd").parquet(path)
        return spark.read.parquet(path)

    # Each table starts as soon as the tables it names are written, so a slow
    # table delays only its own children. Submission follows INTAKE_ORDER,
    # so every wait is on a task that was submitted earlier.
    with ThreadPoolExecutor(max_workers=len(INTAKE_ORDER)) as pool:
        futures = {}

        def after_parents(table: str) -> DataFrame:
            for ref in SOURCE_RULES[table].references:
                flagged[ref.parent] = futures[ref.parent].result()
            return take_in(table)

        for table in INTAKE_ORDER:
            futures[table] = pool.submit(after_parents, table)
        for table in INTAKE_ORDER:
            flagged[table] = futures[table].result()

    # All counts in one job: raw rows per table and stored rows per status.
    parts = [
        read_table(spark, source_dir, t, []).select(F.lit(t).alias("t"), F.lit("read").alias("s"))
        for t in RAW_TABLES
    ] + [flagged[t].select(F.lit(t).alias("t"), F.col("status").alias("s")) for t in RAW_TABLES]
    tally = {
        (r["t"], r["s"]): r["n"]
        for r in reduce(DataFrame.unionByName, parts).groupBy("t", "s").agg(F.count("*").alias("n")).collect()
    }
    counts = []
    for t in RAW_TABLES:
        n_q, n_d, n_k = (tally.get((t, s), 0) for s in (QUARANTINED, DROPPED, KEPT))
        counts.append((t, tally.get((t, "read"), 0), n_q + n_d + n_k, n_q, n_d, n_k))
    spark.createDataFrame(counts, COUNTS_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(
        f"{run_dir}/_counts"
    )


def intake_dir(warehouse: str) -> str:
    return f"{warehouse}/intake"


def ensure_intake(spark: SparkSession, source_dir: str, warehouse: str) -> str:
    """Run the intake once per warehouse; return the published run folder."""
    return build_once(spark, intake_dir(warehouse), lambda run: run_intake(spark, source_dir, run))


def flagged_table(spark: SparkSession, run: str, table: str) -> DataFrame:
    """Every distinct row of one table with its broken ``rules`` and ``status``."""
    schema = T.StructType(
        RAW_SCHEMAS[table].fields
        + [
            T.StructField("rules", T.ArrayType(T.StringType())),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.read.schema(schema).parquet(f"{run}/{table}")


def clean_table(spark: SparkSession, run: str, table: str) -> DataFrame:
    """Kept rows of one table: the clean source."""
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    return flagged_table(spark, run, table).filter(F.col("status") == KEPT).select(*cols)


def quarantined_rows(spark: SparkSession, run: str, table: str) -> DataFrame:
    """Quarantined distinct rows of one table with the rules they break."""
    cols = [f.name for f in RAW_SCHEMAS[table].fields]
    return (
        flagged_table(spark, run, table)
        .filter(F.col("status") == QUARANTINED)
        .select(*cols, "rules")
    )


def clean_source(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """All eight clean source tables of a published intake run."""
    return {t: clean_table(spark, run, t) for t in RAW_TABLES}


def intake_counts(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.schema(COUNTS_SCHEMA).parquet(f"{run}/_counts")


def quarantine_by_rule(spark: SparkSession, run: str) -> DataFrame:
    """Quarantined rows per (table, rule); a row breaking several rules counts under each."""
    parts = [
        quarantined_rows(spark, run, t).select(F.lit(t).alias("table_name"), "rules")
        for t in RAW_TABLES
    ]
    rows = reduce(DataFrame.unionByName, parts)
    return (
        rows.select("table_name", F.explode("rules").alias("rule"))
        .groupBy("table_name", "rule")
        .agg(F.count("*").alias("rows"))
    )
