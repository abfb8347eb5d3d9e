"""Deletes with the source schema's declared foreign-key actions.

Deleting an order deletes its lines (cascade); deleting an employee sets the
rep of their orders to NULL, and deleting a branch sets its employees'
branch to NULL (set null); any other referenced parent refuses the delete
(restrict), and a refused delete changes nothing. Every delete returns a
new snapshot of the source tables.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CASCADE, SET_NULL, RESTRICT = "cascade", "set_null", "restrict"


@dataclass(frozen=True)
class ForeignKey:
    child: str
    column: str
    parent: str
    parent_column: str
    on_delete: str


# The declared foreign keys of the source schema and what a parent delete does.
FOREIGN_KEYS = (
    ForeignKey("branch", "region_id", "regions", "region_id", RESTRICT),
    ForeignKey("product", "category_id", "category", "category_id", RESTRICT),
    ForeignKey("employee", "branch_id", "branch", "branch_id", SET_NULL),
    ForeignKey("order_headers", "branch_id", "branch", "branch_id", RESTRICT),
    ForeignKey("order_headers", "employee_id", "employee", "employee_id", SET_NULL),
    ForeignKey("order_headers", "customer_id", "customer_accounts", "customer_id", RESTRICT),
    ForeignKey("order_items", "order_id", "order_headers", "order_id", CASCADE),
    ForeignKey("order_items", "product_id", "product", "product_id", RESTRICT),
)


@dataclass
class DeleteResult:
    source: dict[str, DataFrame]
    effects: DataFrame  # (effect, rows)
    refused: bool


def _effect(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count("*").cast("long").alias("rows")).select(F.lit(name).alias("effect"), "rows")


def delete_rows(source: dict[str, DataFrame], table: str, key: str, ids: DataFrame) -> DeleteResult:
    """Delete the rows of ``table`` whose ``key`` is in ``ids`` (one column named ``key``).

    The restrict check runs first, as one count: if any child row with a
    restrict action names a deleted row, the delete is refused and the
    source is returned unchanged, with the blocking rows counted. Effects
    are named ``<table>_deleted``, ``<child>_cascaded``,
    ``<child>.<column>_nulled`` and ``<child>_blocking``.
    """
    targets = source[table].join(ids.select(key).distinct(), key, "left_semi")
    target_ids = targets.select(key).distinct()
    fks = [fk for fk in FOREIGN_KEYS if fk.parent == table and fk.child in source]

    blocking = []
    for fk in fks:
        if fk.on_delete == RESTRICT:
            hits = source[fk.child].join(
                target_ids.withColumnRenamed(key, fk.column), fk.column, "left_semi"
            )
            blocking.append((fk.child, hits))
    if blocking:
        counts = reduce(
            DataFrame.unionByName,
            [_effect(hits, f"{child}_blocking") for child, hits in blocking],
        )
        if any(r["rows"] > 0 for r in counts.collect()):
            refused = counts.groupBy("effect").agg(F.sum("rows").cast("long").alias("rows"))
            return DeleteResult(dict(source), refused, True)

    out = dict(source)
    effects = [_effect(targets, f"{table}_deleted")]
    out[table] = source[table].join(target_ids, key, "left_anti")
    for fk in fks:
        child = source[fk.child]
        hit_ids = target_ids.withColumnRenamed(key, fk.column)
        if fk.on_delete == CASCADE:
            effects.append(_effect(child.join(hit_ids, fk.column, "left_semi"), f"{fk.child}_cascaded"))
            out[fk.child] = child.join(hit_ids, fk.column, "left_anti")
        elif fk.on_delete == SET_NULL:
            effects.append(
                _effect(child.join(hit_ids, fk.column, "left_semi"), f"{fk.child}.{fk.column}_nulled")
            )
            flag = hit_ids.withColumn("_hit", F.lit(True))
            cols = [
                F.when(F.col("_hit"), F.lit(None).cast(child.schema[c].dataType)).otherwise(F.col(c)).alias(c)
                if c == fk.column
                else F.col(c)
                for c in child.columns
            ]
            out[fk.child] = child.join(flag, fk.column, "left").select(*cols)
    return DeleteResult(out, reduce(DataFrame.unionByName, effects), False)
