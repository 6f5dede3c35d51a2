"""Table-level matching jobs: each takes a session and a source folder.

These are the jobs a data team schedules. Every function reads the order
export, the receipt lines and the two dimension tables from ``source`` (see
``basketlink.sources.tables``) and returns a DataFrame. The ``match_orders*``
jobs also write their result as a Parquet table (under ``output`` or a fresh
folder in the session's shared checkpoint folder) and return it as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlink.operators import matching as m
from basketlink.operators.orders import (
    imputed_quantity,
    normalize_order_fields as add_normalized_fields,
    order_totals as totals_per_order,
    prepare_order_lines as prepare_orders,
)
from basketlink.operators.window import as_date, derive_date_window as window_of
from basketlink.options import CORRECTED, DEFAULT, MatchOptions
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START, match_prepared_tables
from basketlink.plans.prepared import prepare_source
from basketlink.sources.sinks import leaves_only_result, temporary_tables, write_result
from basketlink.sources.tables import read_order_lines, read_stores


# ---------------------------------------------------------------------------
# Preparation.


def normalize_order_fields(spark: SparkSession, source: str) -> DataFrame:
    """Every export row with its delivery date parsed and its code in register form."""
    lines = add_normalized_fields(read_order_lines(spark, source))
    return lines.select("order_id", "line_no", "exported_at", "upc_raw", "upc",
                        F.col("delivery_day").alias("delivery_date"))


def impute_zero_quantities(spark: SparkSession, source: str) -> DataFrame:
    """Zero-quantity export rows with the quantity imputed from revenue and price."""
    lines = read_order_lines(spark, source).where(F.col("qty") == 0)
    return lines.select("order_id", "line_no", "exported_at", "revenue", "unit_price",
                        imputed_quantity().alias("imputed_qty"))


def prepare_order_lines(spark: SparkSession, source: str, options: MatchOptions = DEFAULT) -> DataFrame:
    """Matchable order lines with per-order totals and the store's city."""
    return prepare_orders(read_order_lines(spark, source), read_stores(spark, source), options)


def derive_date_window(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> DataFrame:
    """The inclusive sale-date range searched for receipts (one row)."""
    orders = prepare_order_lines(spark, source, options)
    return window_of(orders, as_date(start), as_date(end), options)


def prepare_pos_lines(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> DataFrame:
    """Receipt lines that can match orders, with receipt totals and the tender flag."""
    return prepare_source(spark, source, start, end, options).pos


def order_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per order: kept line count, quantity, revenue and substitution count."""
    orders = prepare_order_lines(spark, source)
    return totals_per_order(orders.drop("order_line_count", "order_qty", "order_sales", "substituted_count"))


def pos_item_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per receipt and product code: kept line count, quantity and sales (default window)."""
    pos = prepare_source(spark, source).pos
    return pos.select("txn_id", "upc", "pos_line_count", "pos_qty", "pos_sales").distinct()


def pos_basket_totals(spark: SparkSession, source: str) -> DataFrame:
    """Per receipt: kept line count, quantity, sales and mean tender flag (default window)."""
    pos = prepare_source(spark, source, options=DEFAULT.with_(pos_grain="basket")).pos
    return pos.groupBy("txn_id").agg(
        F.max("pos_line_count").alias("pos_line_count"),
        F.max("pos_qty").alias("pos_qty"),
        F.max("pos_sales").alias("pos_sales"),
        F.avg("is_tender").cast("double").alias("is_tender"),
    )


# ---------------------------------------------------------------------------
# The passes, one job per stage.


def store_upc_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Every (store, order, receipt) sharing product codes, with pair counts."""
    p = prepare_source(spark, source)
    return m.store_upc_overlap(p.orders, p.pos)


def shortlist_store_candidates(spark: SparkSession, source: str) -> DataFrame:
    """Per order and store, the receipts with the most tender and the most shared pairs."""
    p = prepare_source(spark, source)
    return m.shortlist_store_candidates(m.store_upc_overlap(p.orders, p.pos))


@leaves_only_result
def store_candidate_counts(spark: SparkSession, source: str) -> DataFrame:
    """How many receipts and stores remain on each order's store-pass shortlist."""
    short = shortlist_store_candidates(spark, source)
    return short.groupBy("order_id").agg(
        F.countDistinct("txn_id").alias("candidates"), F.countDistinct("store").alias("stores")
    )


@leaves_only_result
def match_in_store(spark: SparkSession, source: str) -> DataFrame:
    """Pass 1: each order's best receipt in its own store."""
    p = prepare_source(spark, source)
    return m.match_in_store(p.orders, p.pos, p.options)


@leaves_only_result
def unsettled_after_store_pass(spark: SparkSession, source: str) -> DataFrame:
    """Prepared orders the store pass did not settle."""
    p = prepare_source(spark, source)
    store = m.match_in_store(p.orders, p.pos, p.options)
    return m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store)


def city_upc_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Unsettled orders paired with tender receipts of their city sharing codes."""
    p = prepare_source(spark, source)
    store = m.keep(m.match_in_store(p.orders, p.pos, p.options))
    open_orders = m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store)
    return m.city_upc_overlap(p.orders, p.pos, open_orders)


@leaves_only_result
def match_in_city(spark: SparkSession, source: str) -> DataFrame:
    """Pass 2: best tender receipt in the order's city, for orders pass 1 left open."""
    p = prepare_source(spark, source)
    store = m.keep(m.match_in_store(p.orders, p.pos, p.options))
    open_orders = m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store)
    return m.match_in_city(p.orders, p.pos, open_orders)


def _through_merge(spark: SparkSession, source: str):
    p = prepare_source(spark, source)
    store = m.keep(m.match_in_store(p.orders, p.pos, p.options))
    open_orders = m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store)
    city = m.match_in_city(p.orders, p.pos, open_orders)
    return p, m.keep(m.merge_store_city(store, city, p.options))


@leaves_only_result
def merge_store_city(spark: SparkSession, source: str) -> DataFrame:
    """Passes 1 and 2 combined, each order's best kept."""
    return _through_merge(spark, source)[1]


@leaves_only_result
def unsettled_after_merge(spark: SparkSession, source: str) -> DataFrame:
    """Prepared orders still unsettled after the first two passes."""
    p, merged = _through_merge(spark, source)
    return m.unsettled_orders(p.orders, merged, p.options.settle_qty_diff_merged)


@leaves_only_result
def match_by_amount(spark: SparkSession, source: str) -> DataFrame:
    """Pass 3: still-unsettled orders paired with equal-amount tender receipt totals."""
    p, merged = _through_merge(spark, source)
    open_orders = m.unsettled_orders(p.orders, merged, p.options.settle_qty_diff_merged)
    return m.match_by_amount(p.orders, p.pos, open_orders)


# ---------------------------------------------------------------------------
# Whole matchings.


def matches(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> DataFrame:
    """The match result as a lazy DataFrame (not written)."""
    return match_prepared_tables(prepare_source(spark, source, start, end, options)).result


def match_orders(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
    output: str | None = None,
) -> DataFrame:
    """Each order's best receipt or tied receipts, written as a table.

    The four tables are read with declared schemas (a missing required column
    raises). Without both bounds the window is derived from the deliveries.
    """
    with temporary_tables(spark):
        return write_result(matches(spark, source, start, end, options), "match_orders", output)


def match_orders_corrected(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """The matching with the corrected options, written as a table."""
    with temporary_tables(spark):
        return write_result(matches(spark, source, options=CORRECTED), "match_orders_corrected", output)


def match_orders_in_window(
    spark: SparkSession,
    source: str,
    start: dt.date | str = FULL_RANGE_START,
    end: dt.date | str = FULL_RANGE_END,
    output: str | None = None,
) -> DataFrame:
    """The matching over one caller-given sale-date range, written as a table."""
    with temporary_tables(spark):
        return write_result(matches(spark, source, start, end), "match_orders_in_window", output)


@leaves_only_result
def city_pair_fanout(spark: SparkSession, source: str) -> DataFrame:
    """Per city, the line pairs the city pass would form, with the code contributing most."""
    from basketlink.plans.profiles import city_pair_fanout_from

    p = prepare_source(spark, source)
    store = m.keep(m.match_in_store(p.orders, p.pos, p.options))
    open_orders = m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store)
    return city_pair_fanout_from(p.orders, p.pos, open_orders)


def match_orders_from_export(
    spark: SparkSession,
    export_path: str,
    source: str,
    output: str | None = None,
    options: MatchOptions = DEFAULT,
) -> DataFrame:
    """Run the whole matching from an order export file and write the result.

    The export is read with ``read_order_export`` (header checked against the
    required columns); receipts and dimensions come from ``source``.
    """
    from basketlink.plans.core import match_prepared_tables as run
    from basketlink.plans.prepared import prepare
    from basketlink.sources.export_csv import read_order_export
    from basketlink.sources.tables import Tables, read_pos_lines, read_products

    tables = Tables(
        order_lines=read_order_export(spark, export_path),
        pos_lines=read_pos_lines(spark, source),
        stores=read_stores(spark, source),
        products=read_products(spark, source),
    )
    with temporary_tables(spark):
        return write_result(run(prepare(tables, options=options)).result, "match_orders_from_export", output)
