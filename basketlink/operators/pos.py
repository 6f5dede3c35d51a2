"""Receipt-side preparation: select the register lines that can match orders.

``prepare_pos_lines`` keeps sale lines inside the search window, drops fee and
deposit codes, keeps only stores in cities that have an order, and adds the
receipt totals (per product code by default, per whole receipt under the
corrected options) and the platform-tender flag.

All lookups here are against bounded dimension sides (stores, the set of
cities with orders, the set of excluded product codes), which are broadcast
behind a size check, so preparation never shuffles the receipt lines until
the totals are formed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import fits, small_side
from basketlink.functions.scalars import platform_tender
from basketlink.options import DEFAULT, MatchOptions

PREPARED_POS_COLUMNS = (
    "txn_id",
    "line_no",
    "pos_date",
    "store",
    "city",
    "upc",
    "qty",
    "account",
    "is_tender",
    "pos_line_count",
    "pos_qty",
    "pos_sales",
)


def filter_date_window(pos: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Keep sales dated inside the inclusive ``[start, end]`` range.

    The bounds are literals, so the predicate reaches the Parquet scan (and
    prunes date partitions when the table is partitioned by ``pos_date``).
    """
    return pos.where(F.col("pos_date").between(F.lit(start), F.lit(end)))


def sale_line_condition(promo_type: str = DEFAULT.promo_type) -> Column:
    """Positive quantity and sales, not a promotion (a null product type passes)."""
    return (
        (F.col("qty") > 0)
        & (F.col("line_sales") > 0)
        & (F.col("prod_type").isNull() | (F.col("prod_type") != promo_type))
    )


def filter_sale_lines(pos: DataFrame, promo_type: str = DEFAULT.promo_type) -> DataFrame:
    """Keep sales; returns, voids, zero-sales and promotion lines are dropped, not netted."""
    return pos.where(sale_line_condition(promo_type))


def exclude_upcs(pos: DataFrame, upcs: Sequence[str] = DEFAULT.excluded_upcs) -> DataFrame:
    """Drop lines without a code and lines with a listed non-product code."""
    return pos.where(F.col("upc").isNotNull() & ~F.col("upc").isin(*upcs))


def description_rule(
    description: str | Column = "description",
    prefixes: Sequence[str] = DEFAULT.excluded_description_prefixes,
    fragments: Sequence[str] = DEFAULT.excluded_description_fragments,
) -> Column:
    """True when a description marks a deposit, fee or bag (case ignored, spaces kept)."""
    text = F.lower(F.col(description) if isinstance(description, str) else description)
    tests = [text.startswith(p) for p in prefixes] + [text.contains(f) for f in fragments]
    return F.coalesce(reduce(lambda a, b: a | b, tests), F.lit(False))


def excluded_description_codes(products: DataFrame, options: MatchOptions = DEFAULT) -> DataFrame:
    """Distinct codes with at least one excluded description in the product master."""
    rule = description_rule("description", options.excluded_description_prefixes,
                            options.excluded_description_fragments)
    return products.where(rule).select("upc").distinct()


def exclude_by_description(pos: DataFrame, products: DataFrame, options: MatchOptions = DEFAULT) -> DataFrame:
    """Drop lines whose code has an excluded description.

    Written as an anti join against the excluded codes, so a code listed twice
    in the product master never multiplies lines, and a code missing from it
    (or with a null description) passes.
    """
    return pos.join(small_side(excluded_description_codes(products, options)), "upc", "left_anti")


def attach_pos_store(pos: DataFrame, stores: DataFrame, stores_fit: bool | None = None) -> DataFrame:
    """Attach the selling store's city; lines of stores without a city are dropped."""
    cities = stores.where(F.col("city").isNotNull()).select("store", "city")
    small = fits(stores) if stores_fit is None else stores_fit
    return pos.join(F.broadcast(cities) if small else cities, "store", "inner")


def restrict_to_order_cities(
    pos: DataFrame,
    prepared_orders: DataFrame,
    runs: Sequence[str] = (),
    cities_fit: bool | None = None,
) -> DataFrame:
    """Keep lines in cities where some prepared order line is (per run when given).

    The distinct cities are a subset of the store table's cities, so without
    runs their count is bounded by the (checked) store table.
    """
    keys = [*runs, "city"]
    cities = prepared_orders.where(F.col("city").isNotNull()).select(*keys).distinct()
    small = fits(cities) if cities_fit is None else cities_fit
    return pos.join(F.broadcast(cities) if small else cities, keys, "left_semi")


def flag_tender(pos: DataFrame, options: MatchOptions = DEFAULT) -> DataFrame:
    return pos.withColumn("is_tender", platform_tender("account", options.tender_codes, options.account_match))


def totals_keys(options: MatchOptions, runs: Sequence[str] = ()) -> list[str]:
    grain = ["txn_id", "upc"] if options.pos_grain == "item" else ["txn_id"]
    return [*runs, *grain]


def with_pos_totals(pos: DataFrame, options: MatchOptions = DEFAULT, runs: Sequence[str] = ()) -> DataFrame:
    """Attach receipt totals at the configured grain to every kept line, in one pass over the lines."""
    group = Window.partitionBy(*totals_keys(options, runs))
    return pos.withColumns({
        "pos_line_count": F.count(F.lit(1)).over(group),
        "pos_qty": F.sum("qty").over(group).cast("decimal(28,2)"),
        "pos_sales": F.sum("line_sales").over(group).cast("decimal(28,2)"),
    })


def prepare_pos_lines(
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    prepared_orders: DataFrame,
    start: dt.date | None,
    end: dt.date | None,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Receipt lines that can match the prepared orders, with totals and tender flag.

    With ``runs``, ``pos_lines`` already carries the run columns and only the
    lines inside each run's window; ``start`` and ``end`` may then be None.
    """
    runs = list(runs)
    pos = pos_lines
    if start is not None and end is not None:
        pos = filter_date_window(pos, start, end)
    pos = filter_sale_lines(pos, options.promo_type)
    pos = exclude_upcs(pos, options.excluded_upcs)
    pos = pos.select(*runs, "txn_id", "line_no", "pos_date", "store", "upc", "qty", "line_sales", "account")
    stores_fit = fits(stores)
    pos = attach_pos_store(pos, stores, stores_fit)
    pos = restrict_to_order_cities(pos, prepared_orders, runs, cities_fit=None if runs else stores_fit)
    pos = exclude_by_description(pos, products, options)
    pos = flag_tender(pos, options)
    pos = with_pos_totals(pos, options, runs)
    return pos.select(*runs, *PREPARED_POS_COLUMNS)


def first_line() -> Column:
    """The facts of a group's line with the least ``line_no`` (then code), as struct ``h``."""
    return F.min(
        F.struct("line_no", "upc", "pos_date", "city", "pos_line_count", "pos_qty", "pos_sales")
    ).alias("h")


def receipt_headers(prepared_pos: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Per receipt, the facts of its kept line with the least ``line_no`` (then code).

    That line gives the sale date, city and the receipt totals of its group,
    even when it is not a line that paired with the order.
    """
    runs = list(runs)
    return (
        prepared_pos.groupBy(*runs, "txn_id")
        .agg(first_line())
        .select(*runs, "txn_id", "h.pos_date", "h.city", "h.pos_line_count", "h.pos_qty", "h.pos_sales")
    )
