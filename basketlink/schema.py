"""Declared schemas of the input tables and of the match result.

Every entry point conforms its inputs here: required columns must exist (their
absence raises ``MissingColumnsError``), every declared column is cast to its
declared type, and optional columns that are absent are filled with nulls. The
result of every matching pass is projected onto the same 19 columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)

ORDER_LINES = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("delivery_date", T.StringType()),
        T.StructField("store", T.LongType()),
        T.StructField("upc_raw", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("item", T.StringType()),
        T.StructField("is_redelivered", T.StringType()),
        T.StructField("unit_price", MONEY),
        T.StructField("revenue", MONEY),
        T.StructField("fulfilled_type", T.StringType()),
        T.StructField("department", T.StringType()),
        T.StructField("exported_at", T.TimestampType()),
    ]
)
# Columns the matching reads from an order export; the rest are carried when present.
ORDER_LINES_REQUIRED = (
    "order_id",
    "delivery_date",
    "store",
    "upc_raw",
    "qty",
    "item",
    "is_redelivered",
    "unit_price",
    "revenue",
    "fulfilled_type",
)

POS_LINES = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("pos_date", T.DateType()),
        T.StructField("store", T.LongType()),
        T.StructField("upc", T.StringType()),
        T.StructField("qty", MONEY),
        T.StructField("line_sales", MONEY),
        T.StructField("prod_type", T.StringType()),
        T.StructField("account", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)
POS_LINES_REQUIRED = ("txn_id", "pos_date", "store", "upc", "qty", "line_sales", "prod_type", "account")

STORES = T.StructType(
    [
        T.StructField("store", T.LongType()),
        T.StructField("city", T.StringType()),
        T.StructField("division", T.StringType()),
        T.StructField("opened_on", T.DateType()),
    ]
)
STORES_REQUIRED = ("store", "city")

PRODUCTS = T.StructType(
    [
        T.StructField("upc", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("department", T.StringType()),
    ]
)
PRODUCTS_REQUIRED = ("upc", "description")

AUDITED_MATCHES = T.StructType(
    [
        T.StructField("audit_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("is_match", T.BooleanType()),
        T.StructField("audited_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
    ]
)
AUDITED_MATCHES_REQUIRED = ("order_id", "txn_id", "is_match", "source")

REVIEWED_CANDIDATES = T.StructType(
    [
        T.StructField("review_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("is_match", T.BooleanType()),
        T.StructField("reviewed_at", T.TimestampType()),
    ]
)
REVIEWED_CANDIDATES_REQUIRED = ("order_id", "txn_id", "is_match")

TABLES = {
    "order_lines": (ORDER_LINES, ORDER_LINES_REQUIRED),
    "pos_lines": (POS_LINES, POS_LINES_REQUIRED),
    "stores": (STORES, STORES_REQUIRED),
    "products": (PRODUCTS, PRODUCTS_REQUIRED),
    "audited_matches": (AUDITED_MATCHES, AUDITED_MATCHES_REQUIRED),
    "reviewed_candidates": (REVIEWED_CANDIDATES, REVIEWED_CANDIDATES_REQUIRED),
}

# The match result: one row per order and chosen receipt.
MATCH_FIELDS = (
    ("store", "bigint"),
    ("city", "string"),
    ("order_id", "bigint"),
    ("txn_id", "bigint"),
    ("delivery_date", "date"),
    ("pos_date", "date"),
    ("date_diff", "int"),
    ("is_tender", "double"),
    ("order_line_count", "bigint"),
    ("matched_count", "bigint"),
    ("match_ratio", "double"),
    ("pos_line_count", "double"),
    ("substituted_count", "bigint"),
    ("line_ratio", "double"),
    ("order_qty", "double"),
    ("pos_qty", "double"),
    ("qty_diff", "double"),
    ("order_sales", "double"),
    ("pos_sales", "double"),
)
MATCH_COLUMNS = tuple(name for name, _ in MATCH_FIELDS)


class MissingColumnsError(ValueError):
    """An input lacks columns the job needs."""


def _canonical(name: str) -> str:
    return "".join(ch for ch in name.lower() if ch.isalnum())


def _numeric_code_as_text(c: Column, source_type: T.DataType) -> Column:
    # A code read as a number would print in scientific notation as a double;
    # going through an integral decimal keeps every digit.
    if isinstance(source_type, (T.FloatType, T.DoubleType, T.DecimalType)):
        return c.try_cast("decimal(20,0)").cast("string")
    return c.cast("string")


def conform(df: DataFrame, table: str, required: tuple[str, ...] | None = None) -> DataFrame:
    """Select ``table``'s declared columns from ``df`` with declared types.

    Column names are matched ignoring case and punctuation. Missing required
    columns raise ``MissingColumnsError``; other missing columns become nulls.
    Values that do not convert to the declared type become null.
    """
    schema, default_required = TABLES[table]
    required = default_required if required is None else required
    by_key = {_canonical(f.name): f for f in df.schema.fields}
    missing = [name for name in required if _canonical(name) not in by_key]
    if missing:
        raise MissingColumnsError(f"{table} is missing required columns: {', '.join(missing)}")
    cols = []
    for field in schema.fields:
        src = by_key.get(_canonical(field.name))
        if src is None:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
            continue
        c = F.col(f"`{src.name}`")
        if src.dataType == field.dataType:
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.StringType) and isinstance(src.dataType, T.NumericType):
            cols.append(_numeric_code_as_text(c, src.dataType).alias(field.name))
        else:
            cols.append(c.try_cast(field.dataType).alias(field.name))
    return df.select(*cols)
