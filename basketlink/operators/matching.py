"""The three matching passes that link delivery orders to register receipts.

Orders and receipts share no identifier, so they are linked by basket content:

1. **Store pass** (``match_in_store``): receipts of the order's own store that
   share product codes with it.
2. **City pass** (``match_in_city``): for orders the store pass did not settle,
   platform-tender receipts anywhere in the order's city sharing codes.
3. **Amount pass** (``match_by_amount``): for orders still unsettled,
   platform-tender receipt totals in the order's store equal to its revenue.

Chains of tie-keeping best-of-group filters (``keep_best``) pick the winners,
and ``select_final_matches`` makes the last choice over passes 3 and the merged
passes 1 and 2.

Scale notes. The code joins are many-to-many on ``(store, upc)`` and
``(city, upc)``, whose hot keys (a produce code in a fifth of all baskets, a
store with a tenth of all rows) would multiply rows. Both sides are therefore
first collapsed to one row per basket and code with a line count, and the join
multiplies the counts; the means of the city pass are weighted the same way, so
results are exact while each hot key contributes one row per order-receipt pair
instead of one per line pair. Beyond ``FEW_RECEIPT_LINES`` the matching does not form
all these pairs either: it counts the shared lines of whole baskets inside tasks
(``operators.closest``), so only each order's closest receipts are shuffled.

Every operator accepts ``runs``: extra key columns that separate independent
matchings computed in one job (for example one matching per delivery day).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import fits
from basketlink.functions.ranking import MAX, MIN, best, keep_best
from basketlink.functions.scalars import exact_round, round_ratio
from basketlink.operators.closest import closest_baskets
from basketlink.operators.orders import order_headers
from basketlink.operators.pos import first_line, receipt_headers
from basketlink.options import DEFAULT, MatchOptions
from basketlink.schema import MATCH_FIELDS
from basketlink.sources.sinks import keep

# Up to so many receipt lines, forming all pairs that share a code costs less than the
# steps of a search that avoids them. Both give the same matches.
FEW_RECEIPT_LINES = 2_000_000


def project(df: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """The 19 result columns (after the run columns, if any) with their types."""
    return df.select(*runs, *[F.col(name).cast(dtype).alias(name) for name, dtype in MATCH_FIELDS])


def line_ratio_key(options: MatchOptions) -> tuple[Column, str]:
    if options.line_ratio == "largest":
        return best(F.abs("line_ratio"), MAX)
    # As decimals, so that 0.67 and 1.33 lie equally far from 1.
    return best(F.abs(F.col("line_ratio").cast("decimal(38,2)") - 1), MIN)


def without_pairs(
    pairs: DataFrame, rejected: DataFrame | None, order: str = "order_id", receipt: str = "txn_id"
) -> DataFrame:
    """``pairs`` except those of an order and a receipt in ``rejected`` (``order_id``, ``txn_id``)."""
    if rejected is None:
        return pairs
    barred = rejected.select(F.col("order_id").alias("barred_order"), F.col("txn_id").alias("barred_receipt"))
    same = (F.col(order) == F.col("barred_order")) & (F.col(receipt) == F.col("barred_receipt"))
    return pairs.join(barred, same, "left_anti")


# ---------------------------------------------------------------------------
# Pass 1: same store, shared product code.


def store_upc_overlap(orders: DataFrame, pos: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Every (store, order, receipt) sharing at least one code in that store.

    ``matched_count`` counts line pairs, so a code on m order lines and n receipt
    lines adds m*n; ``is_tender`` is the mean tender flag over the pairs and
    ``order_sales`` the order's total as a double.
    """
    runs = list(runs)
    key = [*runs, "store", "upc"]
    order_side = orders.where(F.col("upc").isNotNull()).groupBy(*key, "order_id").agg(
        F.count(F.lit(1)).alias("m"), F.max("order_sales").alias("order_sales")
    )
    pos_side = pos.groupBy(*key, "txn_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_tender").alias("t")
    )
    pairs = order_side.join(pos_side, key, "inner")
    return pairs.groupBy(*runs, "store", "order_id", "txn_id").agg(
        F.sum(F.col("m") * F.col("n")).alias("matched_count"),
        (F.sum(F.col("m") * F.col("t")).cast("double") / F.sum(F.col("m") * F.col("n"))).alias("is_tender"),
        F.max("order_sales").cast("double").alias("order_sales"),
    )


def shortlist_store_candidates(overlap: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """Per (store, order): the receipts with the most tender, then the most pairs."""
    return keep_best(
        overlap,
        [*runs, "store", "order_id"],
        [best("is_tender", MAX), best("matched_count", MAX)],
    )


def hundredths(amount: str) -> Column:
    return (F.col(amount) * 100).cast("long")


def from_hundredths(amount: str) -> Column:
    return (F.col(amount).cast("decimal(36,0)") * F.lit("0.01").cast("decimal(2,2)")).cast("decimal(38,2)")


def receipt_line() -> Column:
    """What the search for closest receipts takes of a prepared receipt line."""
    return F.struct(
        "upc", F.col("is_tender").alias("paid"), hundredths("pos_qty").alias("qty"),
        F.col("pos_line_count").alias("lines"), hundredths("pos_sales").alias("sales"),
    )


def with_barred(baskets: DataFrame, rejected: DataFrame | None) -> DataFrame:
    """Orders with the receipts that ``rejected`` pairs them with."""
    if rejected is None:
        return baskets
    barred = rejected.groupBy(F.col("order_id").alias("id")).agg(F.collect_set("txn_id").alias("barred"))
    return baskets.join(barred, "id", "left")


def closest_in_store(
    orders: DataFrame, pos: DataFrame, runs: Sequence[str] = (), rejected: DataFrame | None = None
) -> DataFrame:
    """The best candidates of the store pass with header facts, without forming all pairs.

    Tender comes first, so receipts with a platform-card line are searched alone. All
    receipts are searched for the few orders that share no code with such a line.
    """
    place = [*runs, "store"]
    heads = store_order_facts(orders, runs)
    facts = [c for c in heads.columns if c not in runs]
    order_side = orders.where(F.col("upc").isNotNull()).groupBy(*place, "order_id").agg(
        F.collect_list(F.struct("upc")).alias("lines")
    ).join(heads, [*runs, "order_id"]).select(
        *place, F.col("order_id").alias("id"), hundredths("order_qty").alias("qty"), "lines",
        F.struct(*place, *facts).alias("order"),
    )
    order_side = keep(with_barred(order_side, rejected))

    # Dealt by receipt, so that its lines, its facts and its cards need just one shuffle.
    receipt = [*runs, "txn_id"]
    whole = Window.partitionBy(*receipt)
    facts = [f"h.{c}" for c in ("pos_date", "city", "pos_line_count", "pos_qty", "pos_sales")]
    receipts = keep(
        pos.repartition(*receipt).groupBy(*place, "txn_id")
        .agg(F.collect_list(receipt_line()).alias("lines"), first_line(), F.max("is_tender").alias("by_card"))
        .withColumns({"h": F.min("h").over(whole), "by_card": F.max("by_card").over(whole)})
        .select(*place, F.col("txn_id").alias("id"), hundredths("h.pos_qty").alias("qty"), "lines",
                F.struct("txn_id", *facts).alias("receipt"), "by_card")
    )
    by_card = receipts.where("by_card = 1").drop("by_card")
    found = keep(closest_baskets(order_side, by_card, place, tender_first=True).where("paid > 0"))
    settled = found.select(*[F.col(f"order.{c}").alias(c) for c in place], F.col("order.order_id").alias("id")).distinct()
    without = keep(order_side.join(settled, [*place, "id"], "left_anti"))
    if not without.isEmpty():
        found = found.unionByName(closest_baskets(without, receipts.drop("by_card"), place, tender_first=True))
    return shortlist_store_candidates(
        found.select(
            "order.*", "receipt.*", F.col("matched").alias("matched_count"),
            (F.col("paid").cast("double") / F.col("matched")).alias("is_tender"),
        ),
        runs,
    )


def store_order_facts(orders: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    return order_headers(orders, runs).select(
        *runs, "order_id", "delivery_date", "order_line_count", "order_qty", "order_sales", "substituted_count"
    )


def store_candidate_metrics(
    shortlist: DataFrame, orders: DataFrame, pos: DataFrame, runs: Sequence[str] = ()
) -> DataFrame:
    """Shortlisted candidates with order and receipt header facts and the match metrics."""
    runs = list(runs)
    oh = store_order_facts(orders, runs)
    rh = receipt_headers(pos, runs)
    return candidate_metrics(
        shortlist.drop("order_sales").join(oh, [*runs, "order_id"], "left").join(rh, [*runs, "txn_id"], "left"), runs
    )


def candidate_metrics(candidates: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    """The match metrics of candidates that have their header facts."""
    return candidates.select(
        *runs,
        "store",
        "city",
        "order_id",
        "txn_id",
        "delivery_date",
        "pos_date",
        F.datediff("pos_date", "delivery_date").alias("date_diff"),
        "is_tender",
        "order_line_count",
        "matched_count",
        round_ratio("matched_count", "order_line_count").alias("match_ratio"),
        F.col("pos_line_count").cast("double").alias("pos_line_count"),
        "substituted_count",
        round_ratio("order_line_count", "pos_line_count").alias("line_ratio"),
        F.col("order_qty").cast("double").alias("order_qty"),
        F.col("pos_qty").cast("double").alias("pos_qty"),
        F.abs(F.col("order_qty") - F.col("pos_qty")).cast("double").alias("qty_diff"),
        F.col("order_sales").cast("double").alias("order_sales"),
        F.col("pos_sales").cast("double").alias("pos_sales"),
    )


def best_store_match(candidates: DataFrame, options: MatchOptions = DEFAULT, runs: Sequence[str] = ()) -> DataFrame:
    return keep_best(
        candidates,
        [*runs, "order_id"],
        [
            best("is_tender", MAX),
            best("qty_diff", MIN),
            best("match_ratio", MAX),
            line_ratio_key(options),
            best(F.abs("date_diff"), MIN),
        ],
    )


def match_in_store(
    orders: DataFrame,
    pos: DataFrame,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
    overlap: DataFrame | None = None,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Pass 1: each order's best receipt in its own store.

    ``overlap`` takes all pairs of ``store_upc_overlap``, where a caller has them anyway.
    ``rejected`` pairs of an order and a receipt are left out.
    """
    if overlap is not None or fits(pos, FEW_RECEIPT_LINES):
        overlap = store_upc_overlap(orders, pos, runs) if overlap is None else overlap
        shortlist = shortlist_store_candidates(without_pairs(overlap, rejected), runs)
        cand = store_candidate_metrics(shortlist, orders, pos, runs)
    else:
        cand = candidate_metrics(closest_in_store(orders, pos, runs, rejected), runs)
    return project(best_store_match(cand, options, runs), runs)


# ---------------------------------------------------------------------------
# Settling between passes.


def settled_orders(matches: DataFrame, max_qty_diff: float, runs: Sequence[str] = ()) -> DataFrame:
    """Orders with a platform-tender match whose quantity gap is below ``max_qty_diff``."""
    return (
        matches.where((F.col("is_tender") == 1) & (F.col("qty_diff") < max_qty_diff))
        .select(*runs, "order_id")
        .distinct()
    )


def unsettled_orders(
    orders: DataFrame, matches: DataFrame, max_qty_diff: float, runs: Sequence[str] = ()
) -> DataFrame:
    """Distinct prepared orders without a settling match (a keyed anti join)."""
    keys = [*runs, "order_id"]
    return orders.select(*keys).distinct().join(settled_orders(matches, max_qty_diff, runs), keys, "left_anti")


# ---------------------------------------------------------------------------
# Pass 2: same city, shared product code, platform tender.


def all_in_city(open_lines: DataFrame, tender_lines: DataFrame, key: Sequence[str], runs: Sequence[str]) -> DataFrame:
    """Every pair of an order and a tender receipt sharing a code, with sums over the line pairs."""
    order_side = open_lines.groupBy(*key, "store", "order_id", "delivery_date").agg(
        F.count(F.lit(1)).alias("m"),
        F.max("order_line_count").alias("order_line_count"),
        F.max("order_qty").alias("order_qty"),
        F.max("order_sales").alias("order_sales"),
        F.max("substituted_count").alias("substituted_count"),
    )
    pos_side = tender_lines.groupBy(*key, "txn_id", "pos_date").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("is_tender").alias("t"),
        F.sum("pos_qty").alias("sq"),
        F.sum("pos_line_count").alias("sl"),
        F.sum("pos_sales").alias("ss"),
    )
    mn = F.col("m") * F.col("n")
    return (
        order_side.join(pos_side, list(key), "inner")
        .groupBy(*runs, "store", "order_id", "txn_id", "pos_date", "delivery_date", "city")
        .agg(
            F.sum(mn).alias("matched_count"),
            F.sum(F.col("m") * F.col("t")).alias("sum_tender"),
            F.sum(F.col("m") * F.col("sq")).alias("sum_qty"),
            F.sum(F.col("m") * F.col("sl")).alias("sum_lines"),
            F.sum(F.col("m") * F.col("ss")).alias("sum_sales"),
            F.max("order_line_count").alias("order_line_count"),
            F.max("order_qty").alias("order_qty"),
            F.max("order_sales").alias("order_sales"),
            F.max("substituted_count").alias("substituted_count"),
        )
    )


def closest_in_city(
    open_lines: DataFrame, tender_lines: DataFrame, runs: Sequence[str], rejected: DataFrame | None
) -> DataFrame:
    """Of the pairs of ``all_in_city`` those that can be best in ``best_city_match``, found without the others."""
    place = [*runs, "city"]
    totals = ["order_line_count", "order_qty", "order_sales", "substituted_count"]
    order = [*place, "store", "order_id", "delivery_date"]
    order_side = open_lines.groupBy(*order).agg(
        F.collect_list(F.struct("upc")).alias("lines"), *[F.max(c).alias(c) for c in totals]
    ).select(
        *place, F.col("order_id").alias("id"), hundredths("order_qty").alias("qty"), "lines", F.struct(*order, *totals).alias("order")
    )
    receipt_side = tender_lines.groupBy(*place, "txn_id", "pos_date").agg(F.collect_list(receipt_line()).alias("lines")).select(
        *place, F.col("txn_id").alias("id"), F.lit(None).cast("long").alias("qty"), "lines",
        F.struct("txn_id", "pos_date").alias("receipt"),
    )
    return closest_baskets(keep(with_barred(order_side, rejected)), keep(receipt_side), place).select(
        "order.*", "receipt.*", F.col("matched").alias("matched_count"), F.col("paid").alias("sum_tender"),
        from_hundredths("qty").alias("sum_qty"), F.col("lines").alias("sum_lines"), from_hundredths("sales").alias("sum_sales"),
    )


def city_upc_overlap(
    orders: DataFrame,
    pos: DataFrame,
    unsettled: DataFrame,
    runs: Sequence[str] = (),
    closest_only: bool = False,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Unsettled orders paired with tender receipts of their city sharing codes.

    With ``closest_only`` just the pairs that share the most lines of their order and, of
    these, differ least in quantity. They are found without forming the others.

    One row per (order's store, order, receipt, sale date, line's delivery
    date, city), with pair counts, pair-weighted means of the receipt totals
    and the metrics of the store pass computed from those means.
    """
    runs = list(runs)
    key = [*runs, "city", "upc"]
    open_lines = orders.join(unsettled, [*runs, "order_id"], "left_semi").where(
        F.col("city").isNotNull() & F.col("upc").isNotNull()
    )
    tender_lines = pos.where(F.col("is_tender") == 1)
    if closest_only:
        grouped = closest_in_city(open_lines, tender_lines, runs, rejected)
    else:
        grouped = all_in_city(open_lines, tender_lines, key, runs)
    pairs = F.col("matched_count")

    def mean(c: str) -> Column:
        # Whole hundredths divide exactly rounded, so the mean of equal amounts is that amount.
        return (F.col(c) * 100).cast("double") / (pairs * 100)

    return project(
        without_pairs(grouped, rejected).select(
            *runs,
            "store",
            "city",
            "order_id",
            "txn_id",
            "delivery_date",
            "pos_date",
            F.datediff("pos_date", "delivery_date").alias("date_diff"),
            mean("sum_tender").alias("is_tender"),
            "order_line_count",
            "matched_count",
            round_ratio(pairs, "order_line_count").alias("match_ratio"),
            mean("sum_lines").alias("pos_line_count"),
            "substituted_count",
            round_ratio(F.col("order_line_count") * pairs, "sum_lines").alias("line_ratio"),
            F.col("order_qty").cast("double").alias("order_qty"),
            mean("sum_qty").alias("pos_qty"),
            exact_round(F.abs(F.col("order_qty") * pairs - F.col("sum_qty")), pairs).alias("qty_diff"),
            F.col("order_sales").cast("double").alias("order_sales"),
            mean("sum_sales").alias("pos_sales"),
        ),
        runs,
    )


def best_city_match(candidates: DataFrame, runs: Sequence[str] = ()) -> DataFrame:
    return keep_best(candidates, [*runs, "order_id"], [best("matched_count", MAX), best("qty_diff", MIN)])


def match_in_city(
    orders: DataFrame,
    pos: DataFrame,
    unsettled: DataFrame,
    runs: Sequence[str] = (),
    overlap: DataFrame | None = None,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Pass 2: best tender receipt in the order's city, for orders pass 1 left open."""
    if overlap is None:
        closest_only = not fits(pos, FEW_RECEIPT_LINES)
        overlap = city_upc_overlap(orders, pos, unsettled, runs, closest_only, rejected)
    return best_city_match(overlap, runs)


def merge_store_city(
    store_matches: DataFrame,
    city_matches: DataFrame,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Union of passes 1 and 2, each order's best by overlap, gap, ratio and date."""
    both = store_matches.unionByName(city_matches)
    chosen = keep_best(
        both,
        [*runs, "order_id"],
        [
            best("matched_count", MAX),
            best("qty_diff", MIN),
            line_ratio_key(options),
            best(F.abs("date_diff"), MIN),
        ],
    )
    return chosen.distinct()


# ---------------------------------------------------------------------------
# Pass 3: same store, equal sales amount, platform tender.


def match_by_amount(
    orders: DataFrame, pos: DataFrame, unsettled: DataFrame, runs: Sequence[str] = ()
) -> DataFrame:
    """Still-unsettled orders paired with tender receipt totals of equal amount in their store.

    Amounts are compared as exact decimals. Every join row is returned (no
    ranking); the pass compares no codes, so it sets ``matched_count`` to the
    order's line count and ``pos_sales`` to the order's sales.
    """
    runs = list(runs)
    order_side = (
        orders.join(unsettled, [*runs, "order_id"], "left_semi")
        .select(*runs, "store", "order_id", "order_line_count", "order_sales", "order_qty",
                "delivery_date", "substituted_count")
        .distinct()
    )
    pos_side = (
        pos.where(F.col("is_tender") == 1)
        .select(*runs, "store", "city", "txn_id", "pos_date", "pos_sales", "is_tender", "pos_qty",
                "pos_line_count")
        .distinct()
        .withColumnRenamed("pos_sales", "order_sales")
    )
    joined = order_side.join(pos_side, [*runs, "store", "order_sales"], "inner")
    return project(
        joined.select(
            *runs,
            "store",
            "city",
            "order_id",
            "txn_id",
            "delivery_date",
            "pos_date",
            F.datediff("pos_date", "delivery_date").alias("date_diff"),
            F.col("is_tender").cast("double").alias("is_tender"),
            "order_line_count",
            F.col("order_line_count").alias("matched_count"),
            F.lit(1.0).alias("match_ratio"),
            F.col("pos_line_count").cast("double").alias("pos_line_count"),
            "substituted_count",
            round_ratio("order_line_count", "pos_line_count").alias("line_ratio"),
            F.col("order_qty").cast("double").alias("order_qty"),
            F.col("pos_qty").cast("double").alias("pos_qty"),
            F.abs(F.col("order_qty") - F.col("pos_qty")).cast("double").alias("qty_diff"),
            F.col("order_sales").cast("double").alias("order_sales"),
            F.col("order_sales").cast("double").alias("pos_sales"),
        ),
        runs,
    ).distinct()


# ---------------------------------------------------------------------------
# Final choice.


def sales_gap(options: MatchOptions = DEFAULT) -> Column:
    if options.sales_gap == "signed":
        return F.col("order_sales") - F.col("pos_sales")
    return absolute_sales_gap()


def absolute_sales_gap() -> Column:
    """The gap as a decimal, so that equal gaps between different amounts tie."""
    exact = "decimal(30,12)"
    return F.abs(F.col("order_sales").cast(exact) - F.col("pos_sales").cast(exact))


def select_final_matches(
    amount_matches: DataFrame,
    merged: DataFrame,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
) -> DataFrame:
    """Last choice per order over the amount pass and the merged passes."""
    both = amount_matches.unionByName(merged).distinct()
    return keep_best(
        both,
        [*runs, "order_id"],
        [
            best("is_tender", MAX),
            best(sales_gap(options), MIN),
            best("qty_diff", MIN),
            line_ratio_key(options),
            best(F.abs("date_diff"), MIN),
            best("matched_count", MIN if options.final_overlap == "fewest" else MAX),
        ],
    )


@dataclass(frozen=True)
class MatchStages:
    """Every intermediate of one matching, for reports that look inside it."""

    orders: DataFrame
    pos: DataFrame
    store_overlap: DataFrame
    store_matches: DataFrame
    unsettled_after_store: DataFrame
    city_overlap: DataFrame
    city_matches: DataFrame
    merged: DataFrame
    unsettled_after_merge: DataFrame
    amount_matches: DataFrame
    result: DataFrame
    persisted: tuple[DataFrame, ...] = ()

    def release(self) -> None:
        """Drop any cached copies of the stages once the results are consumed."""
        for df in self.persisted:
            df.unpersist()


def match_prepared(
    orders: DataFrame,
    pos: DataFrame,
    options: MatchOptions = DEFAULT,
    runs: Sequence[str] = (),
    rejected: DataFrame | None = None,
) -> MatchStages:
    """Run the three passes and the final choice on prepared orders and receipts.

    Each pass reads the prepared inputs and the earlier passes, so the stages
    read more than once are materialised once (``keep``). Pairs of ``order_id`` and
    ``txn_id`` in ``rejected`` are never candidates.
    """
    store_overlap = without_pairs(store_upc_overlap(orders, pos, runs), rejected)
    store_matches = keep(match_in_store(orders, pos, options, runs, rejected=rejected))
    open_after_store = unsettled_orders(orders, store_matches, options.settle_qty_diff_store, runs)
    city_overlap = city_upc_overlap(orders, pos, open_after_store, runs, rejected=rejected)
    city_matches = keep(match_in_city(orders, pos, open_after_store, runs, rejected=rejected))
    merged = keep(merge_store_city(store_matches, city_matches, options, runs))
    open_after_merge = unsettled_orders(orders, merged, options.settle_qty_diff_merged, runs)
    amount = without_pairs(match_by_amount(orders, pos, open_after_merge, runs), rejected)
    result = select_final_matches(amount, merged, options, runs)
    return MatchStages(
        orders=orders,
        pos=pos,
        store_overlap=store_overlap,
        store_matches=store_matches,
        unsettled_after_store=open_after_store,
        city_overlap=city_overlap,
        city_matches=city_matches,
        merged=merged,
        unsettled_after_merge=open_after_merge,
        amount_matches=amount,
        result=result,
        persisted=(store_matches, merged),
    )

