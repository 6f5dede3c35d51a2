"""Order-side preparation: turn the export into matchable lines.

``prepare_order_lines`` chains the steps: keep real, delivered product lines;
parse the delivery date; shorten codes to register form; fill zero quantities
from revenue and price; add per-order totals; and attach the store's city.
Each step is also usable on its own.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from basketlink.functions.joins import small_side
from basketlink.functions.scalars import exact_round, parse_export_date, shorten_upc
from basketlink.options import DEFAULT, MatchOptions

PREPARED_ORDER_COLUMNS = (
    "order_id",
    "line_no",
    "delivery_date",
    "store",
    "upc",
    "qty",
    "revenue",
    "substituted",
    "city",
    "order_line_count",
    "order_qty",
    "order_sales",
    "substituted_count",
)


def normalize_order_fields(lines: DataFrame) -> DataFrame:
    """Add the parsed ``delivery_date`` (as ``delivery_day``) and register-form ``upc``."""
    return lines.withColumn("delivery_day", parse_export_date("delivery_date")).withColumn(
        "upc", shorten_upc("upc_raw")
    )


def filter_order_lines(lines: DataFrame, fee_items: Sequence[str] = DEFAULT.fee_items) -> DataFrame:
    """Keep lines with a quantity, not redelivered, and not a fee item.

    Tests are exact and case-sensitive; a null in any test drops the line. Zero
    and negative quantities pass.
    """
    return lines.where(
        F.col("qty").isNotNull() & (F.col("is_redelivered") == "false") & ~F.col("item").isin(*fee_items)
    )


def flag_substitutions(lines: DataFrame, types: Sequence[str] = DEFAULT.substitution_types) -> DataFrame:
    """``substituted``: 1 for a substitution fulfilment type, 0 otherwise, null if unknown."""
    return lines.withColumn("substituted", F.col("fulfilled_type").isin(*types).cast("int"))


def imputed_quantity(revenue: str = "revenue", unit_price: str = "unit_price") -> Column:
    """Revenue over unit price, exactly rounded half to even at 2 places; null if undefined."""
    return exact_round(revenue, unit_price, 2).cast("decimal(18,2)")


def impute_zero_qty(lines: DataFrame) -> DataFrame:
    """Replace a zero quantity with the imputed one."""
    return lines.withColumn(
        "qty", F.when(F.col("qty") == 0, imputed_quantity()).otherwise(F.col("qty")).cast("decimal(18,2)")
    )


def _totals(window: WindowSpec | None = None) -> dict[str, Column]:
    def over(value: Column) -> Column:
        return value if window is None else value.over(window)

    def sum_or_null(c: str) -> Column:
        # A sum over a group with any null input is null, not the sum of the rest.
        return F.when(over(F.count(c)) == over(F.count(F.lit(1))), over(F.sum(c)))

    return {
        "order_line_count": over(F.count(F.lit(1))),
        "order_qty": sum_or_null("qty").cast("decimal(28,2)"),
        "order_sales": sum_or_null("revenue").cast("decimal(28,2)"),
        "substituted_count": sum_or_null("substituted").cast("bigint"),
    }


def order_totals(lines: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per order: kept line count, quantity, revenue and substitution count.

    A hash aggregate with map-side partial aggregation, so an order with very
    many lines is combined before the shuffle.
    """
    return lines.groupBy(*keys).agg(*[total.alias(name) for name, total in _totals().items()])


def with_order_totals(lines: DataFrame, keys: Sequence[str] = ("order_id",)) -> DataFrame:
    """Attach per-order totals to every line, in one pass over the lines."""
    return lines.withColumns(_totals(Window.partitionBy(*keys)))


def attach_order_city(lines: DataFrame, stores: DataFrame) -> DataFrame:
    """Left lookup of the order store's city; unknown stores get a null city."""
    cities = small_side(stores.select("store", "city"))
    return lines.join(cities, "store", "left")


def prepare_order_lines(
    order_lines: DataFrame,
    stores: DataFrame,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Matchable order lines with per-order totals and the store's city.

    ``runs`` names extra columns of ``order_lines`` that split the input into
    independent matching runs (for example one per delivery day); totals are
    then taken per run and order. Repeated rows stay and count.
    """
    runs = list(runs)
    kept = filter_order_lines(order_lines, options.fee_items)
    kept = normalize_order_fields(kept)
    kept = flag_substitutions(kept, options.substitution_types)
    kept = impute_zero_qty(kept)
    kept = kept.select(
        *runs,
        "order_id",
        "line_no",
        F.col("delivery_day").alias("delivery_date"),
        "store",
        "upc",
        "qty",
        "revenue",
        "substituted",
    )
    kept = with_order_totals(kept, runs + ["order_id"])
    kept = attach_order_city(kept, stores)
    return kept.select(*runs, *PREPARED_ORDER_COLUMNS)


def order_headers(prepared: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Per order, the facts of its line with the least ``line_no``.

    The order's store, city and delivery date come from that line, together with
    the order totals (which every line carries).
    """
    runs = list(runs)
    first = F.min(
        F.struct(
            "line_no",
            "delivery_date",
            "store",
            "city",
            "order_line_count",
            "order_qty",
            "order_sales",
            "substituted_count",
        )
    ).alias("h")
    return prepared.groupBy(*runs, "order_id").agg(first).select(*runs, "order_id", "h.*").drop("line_no")
