"""Reading and conforming source tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from tillstar.sources.schemas import ORDERS_SCHEMA, RAW_SCHEMAS


def table_path(location: str, name: str) -> str:
    """Path of one raw extract: one Parquet file (or folder) per table."""
    return f"{location.rstrip('/')}/{name}.parquet"


def held_columns(spark: SparkSession, path: str, name: str) -> dict[str, T.DataType]:
    """Columns that all files of a table agree on."""
    rows = spark.read.parquet(path)
    one = {f.name: f.dataType for f in rows.schema}
    if len(rows.inputFiles()) == 1:
        return one
    try:
        merged = spark.read.option("mergeSchema", True).parquet(path).schema
    except Exception as error:  # Spark gives this one no class of its own
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise ValueError(f"files of table {name} have different types: {error}") from error
    if added := sorted(set(merged.names) - one.keys()):
        raise ValueError(f"only some files of table {name} have the columns {', '.join(added)}")
    return one


def read_table(
    spark: SparkSession,
    location: str,
    name: str,
    columns: list[str] | None = None,
) -> DataFrame:
    """Read a raw table with its fixed schema, optionally only some columns.

    The schema is given, never inferred, so a file that drifted fails here
    instead of downstream: a missing or retyped column raises a ValueError
    with its name. So does a file of a folder table whose columns have other
    names or types than the rest; Spark reads all footers for that. Selecting
    columns prunes the Parquet scan.
    """
    schema, path = RAW_SCHEMAS[name], table_path(location, name)
    held = held_columns(spark, path, name)
    drifted = [f"{f.name} ({f.dataType.simpleString()})" for f in schema if held.get(f.name) != f.dataType]
    if drifted:
        raise ValueError(f"table {name} lacks the columns {', '.join(drifted)}")
    df = spark.read.schema(schema).parquet(path)
    if columns is not None:
        df = df.select(*columns)
    return df


def read_raw(spark: SparkSession, location: str, names) -> dict[str, DataFrame]:
    """Read several raw tables by name."""
    return {name: read_table(spark, location, name) for name in names}


def source_table_read(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order ids, customers and timestamps exactly as stored, repeats and NULLs kept."""
    return read_table(
        spark, source_dir, "order_headers", ["order_id", "customer_id", "order_timestamp"]
    )


def conform(
    df: DataFrame,
    schema: T.StructType,
    now: dt.datetime | None = None,
    defaults: dict[str, Column] | None = None,
) -> DataFrame:
    """Give ``df`` the fixed columns, order and types of ``schema``.

    Columns outside the schema are dropped. A column the input lacks entirely
    takes its default (timestamps ``now``, flags true, other columns NULL);
    an explicit NULL in a present column stays NULL. Rows are untouched.
    """
    defaults = dict(defaults or {})
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
            continue
        if f.name in defaults:
            value = defaults[f.name]
        elif isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
            if now is None:
                raise ValueError(f"column {f.name} is missing and no load time was given")
            value = F.lit(now)
        elif isinstance(f.dataType, T.BooleanType):
            value = F.lit(True)
        else:
            value = F.lit(None)
        cols.append(value.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def schema_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order headers conformed to the source orders schema."""
    raw = read_table(spark, source_dir, "order_headers")
    return conform(raw, ORDERS_SCHEMA, now=dt.datetime(2026, 1, 1))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table exists at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def read_if_exists(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """Read a stored Parquet table, or None when the location holds none."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException:
        return None
