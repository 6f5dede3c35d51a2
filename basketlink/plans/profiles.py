"""Feed profiling and data-quality jobs over the raw order export and receipt lines.

These watch the inputs the matching depends on: duplicate loads, late
arrivals, re-exports, hot product codes, tender mix, excluded products and
dimension keys. All are single aggregations (partially combined map-side) or
broadcast lookups against bounded dimension tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import dealt_by, small_side
from basketlink.functions.scalars import parse_export_date, platform_tender, shorten_upc, utc_date, week_start
from basketlink.operators.orders import filter_order_lines, prepare_order_lines
from basketlink.operators.pos import excluded_description_codes
from basketlink.options import DEFAULT
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START
from basketlink.sources.sinks import write_result
from basketlink.sources.tables import load_tables, read_order_lines, read_pos_lines, read_products, read_stores

# Arrival lag, in days after the sale or delivery, beyond which a line counts as late.
LATE_POS_DAYS = 2
LATE_EXPORT_DAYS = 1


def _is_tender(account: str = "account") -> F.Column:
    return platform_tender(account, DEFAULT.tender_codes, DEFAULT.account_match)


def receipt_tender_share(spark: SparkSession, source: str) -> DataFrame:
    """Per receipt, how many lines were paid with the platform's cards."""
    pos = read_pos_lines(spark, source)
    per = pos.groupBy("txn_id").agg(
        F.count(F.lit(1)).alias("line_count"), F.sum(_is_tender()).cast("bigint").alias("tender_lines")
    )
    return per.select(
        "txn_id",
        "line_count",
        "tender_lines",
        (F.col("tender_lines") / F.col("line_count")).cast("double").alias("tender_share"),
        ((F.col("tender_lines") > 0) & (F.col("tender_lines") < F.col("line_count"))).alias("mixed"),
    )


def daily_tender_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Per store and day: delivered revenue against sales rung on platform cards."""
    t = load_tables(spark, source)
    orders = prepare_order_lines(t.order_lines, t.stores)
    revenue = (
        orders.where(F.col("delivery_date").isNotNull())
        .groupBy("store", F.col("delivery_date").alias("day"))
        .agg(F.sum("revenue").alias("order_revenue"))
    )
    tender = (
        t.pos_lines.where(_is_tender() == 1)
        .groupBy("store", F.col("pos_date").alias("day"))
        .agg(F.sum("line_sales").alias("tender_sales"))
    )
    both = revenue.join(tender, ["store", "day"], "full_outer").where(F.col("day").isNotNull())
    money = "decimal(38,2)"
    o = F.coalesce(F.col("order_revenue"), F.lit(0)).cast(money)
    s = F.coalesce(F.col("tender_sales"), F.lit(0)).cast(money)
    return both.select("store", "day", o.alias("order_revenue"), s.alias("tender_sales"), (s - o).cast(money).alias("gap"))


def substitution_rate_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Per store, how often prepared order lines were filled with substitutes."""
    t = load_tables(spark, source)
    orders = prepare_order_lines(t.order_lines, t.stores)
    per = orders.groupBy("store").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("substituted") == 1, True)).alias("substituted_lines"),
        F.count(F.when(F.col("substituted").isNull(), True)).alias("unknown_lines"),
    )
    known = F.col("lines") - F.col("unknown_lines")
    return per.withColumn(
        "substitution_rate", F.when(known != 0, F.col("substituted_lines") / known).cast("double")
    )


def returns_and_voids_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Per store and sale date, the lines matching ignores: returns, zero sales, promotions."""
    pos = read_pos_lines(spark, source)
    is_return = F.col("qty") < 0
    return pos.groupBy("store", "pos_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_return, True)).alias("return_lines"),
        F.coalesce(F.sum(F.when(is_return, F.col("line_sales"))), F.lit(0)).cast("decimal(28,2)").alias("return_sales"),
        F.count(F.when(F.col("line_sales") == 0, True)).alias("zero_sales_lines"),
        F.count(F.when(F.col("prod_type") == DEFAULT.promo_type, True)).alias("promo_lines"),
    )


def excluded_fee_products(spark: SparkSession, source: str) -> DataFrame:
    """Product master rows whose description marks a deposit, fee or bag."""
    products = read_products(spark, source)
    text = F.lower(F.col("description"))
    rule = (
        F.when(text.startswith(DEFAULT.excluded_description_prefixes[0]), F.lit("crv"))
        .when(text.contains(DEFAULT.excluded_description_fragments[0]), F.lit("fee"))
        .when(text.contains(DEFAULT.excluded_description_fragments[1]), F.lit("bag"))
    )
    return products.select("upc", "description", rule.alias("rule")).where(F.col("rule").isNotNull())


def top_upcs_by_store(spark: SparkSession, source: str, top: int = 5) -> DataFrame:
    """Each store's most scanned product codes (ties at the boundary kept), with shares."""
    pos = read_pos_lines(spark, source).where(F.col("upc").isNotNull())
    per = pos.groupBy("store", "upc").agg(F.count(F.lit(1)).alias("lines"))
    totals = per.groupBy("store").agg(F.sum("lines").alias("store_lines"))
    ranked = per.withColumn(
        "upc_rank", F.rank().over(Window.partitionBy("store").orderBy(F.col("lines").desc()))
    ).where(F.col("upc_rank") <= top)
    return ranked.join(totals, "store").select(
        "store",
        "upc",
        "lines",
        F.col("upc_rank").cast("int").alias("upc_rank"),
        (F.col("lines") / F.col("store_lines")).cast("double").alias("share"),
    )


def duplicate_pos_loads(spark: SparkSession, source: str) -> DataFrame:
    """Receipt lines the warehouse loaded more than once."""
    pos = dealt_by(read_pos_lines(spark, source).select("txn_id", "line_no", "store", "pos_date"), "txn_id")
    return (
        pos.groupBy("txn_id", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.max("store").alias("store"), F.max("pos_date").alias("pos_date"))
        .where(F.col("copies") > 1)
        .select("txn_id", "line_no", "store", "pos_date", "copies")
    )


def reexported_orders(spark: SparkSession, source: str) -> DataFrame:
    """Orders exported more than once, within one batch or across batches."""
    lines = read_order_lines(spark, source)
    per_line = lines.groupBy("order_id", "line_no", "exported_at").agg(F.count(F.lit(1)).alias("n"))
    per = per_line.groupBy("order_id").agg(
        F.countDistinct("exported_at").alias("batches"),
        (F.sum("n") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
        F.min("exported_at").alias("first_export"),
        F.max("exported_at").alias("last_export"),
    )
    return per.where((F.col("repeated_rows") > 0) | (F.col("batches") > 1))


def late_pos_loads(spark: SparkSession, source: str, late_days: int = LATE_POS_DAYS) -> DataFrame:
    """Per store and sale date, lines that reached the warehouse over ``late_days`` after the sale."""
    pos = read_pos_lines(spark, source)
    lag = F.datediff(utc_date("loaded_at"), F.col("pos_date"))
    late = pos.withColumn("lag_days", lag).where(F.col("lag_days") > late_days)
    return late.groupBy("store", "pos_date").agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.countDistinct("txn_id").alias("late_receipts"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
    )


def late_order_exports(spark: SparkSession, source: str, late_days: int = LATE_EXPORT_DAYS) -> DataFrame:
    """Orders first exported more than ``late_days`` after delivery."""
    lines = read_order_lines(spark, source)
    per = lines.groupBy("order_id").agg(
        F.min(F.struct("line_no", "exported_at", "delivery_date")).alias("first_line"),
        F.min("exported_at").alias("first_export"),
    )
    out = per.select(
        "order_id",
        parse_export_date(F.col("first_line.delivery_date")).alias("delivery_date"),
        "first_export",
    ).withColumn("lag_days", F.datediff(utc_date("first_export"), F.col("delivery_date")).cast("int"))
    return out.where(F.col("delivery_date").isNotNull() & (F.col("lag_days") > late_days))


def upc_normalization_misses(spark: SparkSession, source: str) -> DataFrame:
    """Order codes that, after shortening, match no product and no receipt line anywhere."""
    t = load_tables(spark, source)
    kept = filter_order_lines(t.order_lines).withColumn("upc", shorten_upc("upc_raw")).where(F.col("upc").isNotNull())
    known_products = t.products.select("upc").distinct()
    sold = t.pos_lines.where(F.col("upc").isNotNull()).select("upc").distinct()
    missing = kept.join(small_side(known_products), "upc", "left_anti").join(sold, "upc", "left_anti")
    return missing.groupBy("upc").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("orders"),
        F.min("upc_raw").alias("upc_raw_example"),
    )


def validate_dimension_keys(spark: SparkSession, source: str) -> DataFrame:
    """Every store number or product code that identifies more than one dimension row."""
    stores = read_stores(spark, source)
    products = read_products(spark, source)
    s = (
        stores.groupBy("store").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        .select(F.lit("stores").alias("table_name"), F.col("store").cast("string").alias("key_value"), "row_count")
    )
    p = (
        products.groupBy("upc").agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)
        .select(F.lit("products").alias("table_name"), F.col("upc").alias("key_value"), "row_count")
    )
    return s.unionByName(p)


def orders_with_unknown_store(spark: SparkSession, source: str) -> DataFrame:
    """Prepared orders whose store has no city, so they can never be searched."""
    t = load_tables(spark, source)
    orders = prepare_order_lines(t.order_lines, t.stores).where(F.col("city").isNull())
    known = small_side(t.stores.select("store").distinct().withColumn("in_stores", F.lit(True)))
    per = orders.groupBy("order_id", "store").agg(F.count(F.lit(1)).alias("line_count"))
    return per.join(known, "store", "left").select(
        "order_id", "store", "line_count", F.coalesce(F.col("in_stores"), F.lit(False)).alias("in_stores")
    )


def quarantine_order_lines(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Export lines that order preparation drops, each with the first reason, written as a table."""
    lines = read_order_lines(spark, source)
    reason = (
        F.when(F.col("qty").isNull(), F.lit("qty_missing"))
        .when(F.col("is_redelivered").isNull() | (F.col("is_redelivered") != "false"), F.lit("redelivered"))
        .when(F.col("item").isNull(), F.lit("item_missing"))
        .when(F.col("item").isin(*DEFAULT.fee_items), F.lit("bag_fee"))
    )
    dropped = lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
    return write_result(dropped, "quarantine_order_lines", output)


def quarantine_pos_lines(
    spark: SparkSession,
    source: str,
    start: dt.date = FULL_RANGE_START,
    end: dt.date = FULL_RANGE_END,
    output: str | None = None,
) -> DataFrame:
    """Receipt lines in the range that receipt preparation drops, with the first reason."""
    t = load_tables(spark, source)
    orders = prepare_order_lines(t.order_lines, t.stores)
    pos = t.pos_lines.where(F.col("pos_date").between(F.lit(start), F.lit(end)))
    cities = small_side(t.stores.where(F.col("city").isNotNull()).select("store", F.col("city").alias("_city")))
    order_cities = small_side(
        orders.where(F.col("city").isNotNull()).select(F.col("city").alias("_city")).distinct()
        .withColumn("_has_order", F.lit(True))
    )
    excluded = small_side(excluded_description_codes(t.products).withColumn("_excluded", F.lit(True)))
    flagged = pos.join(cities, "store", "left").join(order_cities, "_city", "left").join(excluded, "upc", "left")
    reason = (
        F.when(F.col("upc").isNull(), F.lit("code_missing"))
        .when((F.col("qty") <= 0) | (F.col("line_sales") <= 0), F.lit("not_a_sale"))
        .when(F.col("prod_type") == DEFAULT.promo_type, F.lit("promo"))
        .when(F.col("upc").isin(*DEFAULT.excluded_upcs), F.lit("excluded_code"))
        .when(F.col("_has_order").isNull(), F.lit("no_order_city"))
        .when(F.col("_excluded").isNotNull(), F.lit("excluded_description"))
    )
    columns = [f.name for f in t.pos_lines.schema.fields]
    dropped = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*columns, "reason")
    return write_result(dropped, "quarantine_pos_lines", output)


# ---------------------------------------------------------------------------
# Approximate profiles: sketches that stay cheap at full scale.

# Relative standard deviation of the distinct-count sketches; 1% keeps every
# estimate well within a 5% error band.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch (relative rank error 1/accuracy).
QUANTILE_ACCURACY = 10_000


def approx_distinct_upcs_by_store(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct product codes scanned per store (HyperLogLog++)."""
    pos = read_pos_lines(spark, source)
    return pos.groupBy("store").agg(
        F.approx_count_distinct("upc", DISTINCT_RSD).cast("double").alias("est_distinct_upcs")
    )


def approx_basket_size_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Per store, estimated median, 90th and 99th percentile of receipt size in lines."""
    pos = dealt_by(read_pos_lines(spark, source).select("store", "txn_id", "line_no"), "store", "txn_id")
    sizes = pos.groupBy("store", "txn_id").agg(F.countDistinct("line_no").alias("size"))
    q = F.percentile_approx("size", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return sizes.groupBy("store").agg(q.alias("q")).select(
        "store",
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def approx_heavy_upcs(spark: SparkSession, source: str, min_share: float = 0.01) -> DataFrame:
    """Product codes that each make up at least ``min_share`` of all receipt lines.

    A grouped count per code (combined map-side, so a hot code costs no more
    than a rare one) against the total; codes from 95% of the threshold up are
    reported, which contains every heavy code.
    """
    pos = read_pos_lines(spark, source).where(F.col("upc").isNotNull())
    per = pos.groupBy("upc").agg(F.count(F.lit(1)).alias("n"))
    total = per.agg(F.sum("n")).first()[0] or 0
    if total == 0:
        return per.select("upc", F.lit(None).cast("double").alias("est_share")).where(F.lit(False))
    return per.select("upc", (F.col("n") / F.lit(total)).cast("double").alias("est_share")).where(
        F.col("est_share") >= min_share * 0.95
    )


def approx_distinct_accounts_by_store_week(spark: SparkSession, source: str) -> DataFrame:
    """Distinct tender accounts per store and week.

    A store-week holds few accounts, where a sketch's register collisions
    exceed its nominal error, so the count is exact: distinct
    (store, week, account) triples (combined map-side), then counted. That
    costs no more than the sketch and shuffles only the distinct triples.
    """
    pos = read_pos_lines(spark, source)
    triples = pos.select("store", week_start("pos_date").alias("week_start"), "account").distinct()
    return triples.groupBy("store", "week_start").agg(F.count("account").cast("double").alias("est_accounts"))


def sample_orders_for_audit(spark: SparkSession, source: str, fraction: float = 0.02, seed: int = 42) -> DataFrame:
    """A store-stratified random sample of orders for manual receipt audit.

    Each order is drawn independently with probability ``fraction`` from a
    seeded hash of its id, so a rerun with the same seed draws the same orders
    and no shuffle is needed to decide membership.
    """
    t = load_tables(spark, source)
    orders = prepare_order_lines(t.order_lines, t.stores)
    first = orders.groupBy("order_id").agg(F.min(F.struct("line_no", "store")).alias("h"))
    buckets = 1_000_000
    draw = F.pmod(F.xxhash64(F.col("order_id"), F.lit(seed)), F.lit(buckets)) < F.lit(int(fraction * buckets))
    return first.where(draw).select("order_id", F.col("h.store").alias("store"))


def city_pair_fanout_from(orders: DataFrame, pos: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Per city, how many line pairs the city pass forms, and the code contributing most."""
    open_lines = orders.join(unsettled, "order_id", "left_semi").where(
        F.col("city").isNotNull() & F.col("upc").isNotNull()
    )
    o = open_lines.groupBy("city", "upc").agg(F.count(F.lit(1)).alias("m"))
    p = pos.where(F.col("is_tender") == 1).groupBy("city", "upc").agg(F.count(F.lit(1)).alias("n"))
    per_code = o.join(p, ["city", "upc"]).select("city", "upc", (F.col("m") * F.col("n")).alias("pairs"))
    per_city = per_code.groupBy("city").agg(
        F.sum("pairs").alias("pairs"), F.min(F.struct(-F.col("pairs"), F.col("upc"))).alias("top")
    )
    return per_city.where(F.col("pairs") > 0).select(
        "city", "pairs", F.col("top.upc").alias("top_upc"), (-F.col("top.col1")).alias("top_pairs")
    )
