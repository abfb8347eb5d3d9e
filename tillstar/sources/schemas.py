"""Fixed schemas of the raw extracts, the source layer and the star.

The source system declares every column's type, nullability, text limit and
value rule; the same declarations drive reading, conforming and checking.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)
# Largest value a decimal(10,2) money column can hold.
MONEY_MAX = "99999999.99"

RAW_TABLES = (
    "regions",
    "category",
    "branch",
    "employee",
    "product",
    "customer_accounts",
    "order_headers",
    "order_items",
)


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


RAW_SCHEMAS: dict[str, T.StructType] = {
    "regions": _struct(("region_id", T.LongType()), ("name", T.StringType())),
    "category": _struct(("category_id", T.LongType()), ("category_name", T.StringType())),
    "branch": _struct(
        ("branch_id", T.LongType()), ("city", T.StringType()), ("region_id", T.LongType())
    ),
    "employee": _struct(
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("branch_id", T.LongType()),
    ),
    "product": _struct(
        ("product_id", T.LongType()),
        ("category_id", T.LongType()),
        ("name", T.StringType()),
        ("price", MONEY),
    ),
    "customer_accounts": _struct(
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("address", T.StringType()),
    ),
    "order_headers": _struct(
        ("order_id", T.LongType()),
        ("customer_id", T.LongType()),
        ("order_timestamp", T.TimestampNTZType()),
        ("branch_id", T.LongType()),
        ("employee_id", T.LongType()),
        ("ingested_at", T.TimestampNTZType()),
    ),
    "order_items": _struct(
        ("order_id", T.LongType()),
        ("line_no", T.IntegerType()),
        ("product_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
    ),
    "product_changes": _struct(
        ("change_id", T.LongType()),
        ("product_id", T.LongType()),
        ("category_id", T.LongType()),
        ("name", T.StringType()),
        ("price", MONEY),
        ("changed_at", T.TimestampNTZType()),
        ("received_at", T.TimestampNTZType()),
    ),
}

# The source system's orders table: the raw header without its extract
# timestamp. ``order_timestamp`` defaults to the load time when a feed omits it.
ORDERS_SCHEMA = _struct(
    ("order_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("order_timestamp", T.TimestampNTZType()),
    ("branch_id", T.LongType()),
    ("employee_id", T.LongType()),
)


@dataclass(frozen=True)
class Reference:
    """A foreign key: ``column`` of the child names ``parent_column`` of ``parent``."""

    column: str
    parent: str
    parent_column: str


@dataclass(frozen=True)
class TableRules:
    """The source system's declared rules for one table."""

    key: tuple[str, ...]
    nullable: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)
    positive: tuple[str, ...] = ()
    references: tuple[Reference, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()


# Declared rules of the source schema. Text limits are in characters: 100 for
# region, category and city names and every e-mail, 30 for phones, 255 for the
# other text columns.
SOURCE_RULES: dict[str, TableRules] = {
    "regions": TableRules(key=("region_id",), max_length={"name": 100}, unique=(("name",),)),
    "category": TableRules(
        key=("category_id",), max_length={"category_name": 100}, unique=(("category_name",),)
    ),
    "branch": TableRules(
        key=("branch_id",),
        max_length={"city": 100},
        references=(Reference("region_id", "regions", "region_id"),),
    ),
    "employee": TableRules(
        key=("employee_id",),
        nullable=("branch_id",),
        max_length={"first_name": 255, "last_name": 255, "email": 100},
        references=(Reference("branch_id", "branch", "branch_id"),),
        unique=(("email",),),
    ),
    "product": TableRules(
        key=("product_id",),
        max_length={"name": 255},
        positive=("price",),
        references=(Reference("category_id", "category", "category_id"),),
        unique=(("name",),),
    ),
    "customer_accounts": TableRules(
        key=("customer_id",),
        nullable=("address",),
        max_length={
            "first_name": 255,
            "last_name": 255,
            "phone": 30,
            "email": 100,
            "address": 255,
        },
        unique=(("email",),),
    ),
    "order_headers": TableRules(
        key=("order_id",),
        nullable=("order_timestamp", "employee_id"),
        references=(
            Reference("branch_id", "branch", "branch_id"),
            Reference("employee_id", "employee", "employee_id"),
            Reference("customer_id", "customer_accounts", "customer_id"),
        ),
    ),
    "order_items": TableRules(
        key=("order_id", "product_id"),
        positive=("quantity", "unit_price"),
        references=(
            Reference("order_id", "order_headers", "order_id"),
            Reference("product_id", "product", "product_id"),
        ),
    ),
}


def not_null_columns(table: str) -> list[str]:
    """Columns of a raw table under the not-null rule."""
    rules = SOURCE_RULES[table]
    return [f.name for f in RAW_SCHEMAS[table].fields if f.name not in rules.nullable]


# Star schema column order and types.
STAR_SCHEMAS: dict[str, T.StructType] = {
    "dim_time": _struct(
        ("date_key", T.IntegerType()),
        ("full_date", T.DateType()),
        ("week", T.ShortType()),
        ("month", T.ShortType()),
        ("year", T.ShortType()),
        ("quarter", T.ShortType()),
    ),
    "dim_product": _struct(
        ("product_key", T.LongType()),
        ("product_id", T.LongType()),
        ("category_id", T.LongType()),
        ("category_name", T.StringType()),
        ("name", T.StringType()),
        ("price", MONEY),
        ("valid_from", T.DateType()),
        ("valid_to", T.DateType()),
        ("is_current", T.BooleanType()),
    ),
    "dim_branch": _struct(
        ("branch_key", T.LongType()),
        ("branch_id", T.LongType()),
        ("city", T.StringType()),
        ("region_id", T.LongType()),
        ("region_name", T.StringType()),
    ),
    "dim_customer": _struct(
        ("customer_key", T.LongType()),
        ("customer_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("phone", T.StringType()),
        ("email", T.StringType()),
        ("address", T.StringType()),
    ),
    "dim_employee": _struct(
        ("employee_key", T.LongType()),
        ("employee_id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
    ),
    "fact_retail": _struct(
        ("fact_key", T.LongType()),
        ("date_key", T.IntegerType()),
        ("product_key", T.LongType()),
        ("branch_key", T.LongType()),
        ("customer_key", T.LongType()),
        ("employee_key", T.LongType()),
        ("order_id", T.LongType()),
        ("quantity", T.IntegerType()),
        ("unit_price", MONEY),
        ("line_total", MONEY),
    ),
}

STAR_TABLES = (
    "dim_time",
    "dim_employee",
    "dim_branch",
    "dim_customer",
    "dim_product",
    "fact_retail",
)

# Surrogate key column of each star table.
STAR_KEYS = {
    "dim_time": "date_key",
    "dim_employee": "employee_key",
    "dim_branch": "branch_key",
    "dim_customer": "customer_key",
    "dim_product": "product_key",
    "fact_retail": "fact_key",
}
