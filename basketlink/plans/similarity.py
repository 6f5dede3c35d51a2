"""Order-receipt pairs with highly similar product-code sets.

A blocking step that tolerates codes shifted by substitution: every order
and receipt in the same city, with the sale inside the order's search range,
whose code sets have a Jaccard similarity of at least ``t`` (0.8).

Comparing every order with every receipt of its city would form all pairs of
a city, and a produce code in a fifth of all baskets would put most pairs on
one key. Instead this is an exact *prefix-filtered* set-similarity join:
codes are ordered globally from rarest to commonest, and two sets with
Jaccard at least ``t`` must share a code among the first
``|s| - ceil(t*|s|) + 1`` codes of each. Only those prefix codes are joined,
so common codes rarely take part; with a size filter
(``t*|a| <= |b| <= |a|/t``) the candidates are then verified exactly. The
threshold is a fraction so every bound is computed in integers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import small_side
from basketlink.operators.orders import prepare_order_lines
from basketlink.operators.pos import prepare_pos_lines
from basketlink.options import DEFAULT
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START
from basketlink.sources.sinks import keep, leaves_only_result
from basketlink.sources.tables import load_tables

# Minimum Jaccard similarity, as numerator and denominator.
THRESHOLD = (4, 5)


def _prefix(tokens: DataFrame, set_id: str, num: int, den: int) -> DataFrame:
    """Tokens of each set within its prefix under the global (frequency, code) order."""
    w = Window.partitionBy(set_id).orderBy("freq", "upc")
    size = F.count(F.lit(1)).over(Window.partitionBy(set_id))
    ranked = tokens.withColumn("pos", F.row_number().over(w)).withColumn("size", size)
    need = F.floor((F.col("size") * num + (den - 1)) / den)
    return ranked.where(F.col("pos") <= F.col("size") - need + 1)


def similar_pairs(
    order_codes: DataFrame,
    receipt_codes: DataFrame,
    order_info: DataFrame,
    receipt_info: DataFrame,
    days_before: int = 2,
    days_after: int = 6,
    threshold: tuple[int, int] = THRESHOLD,
) -> DataFrame:
    """Exact similarity join of order and receipt code sets.

    ``order_codes``: (order_id, upc) distinct; ``receipt_codes``: (txn_id, upc)
    distinct; ``order_info``: (order_id, city, delivery_date);
    ``receipt_info``: (txn_id, city, pos_date). Returns ``order_id, txn_id,
    jaccard`` for every pair in one city, with the sale in the order's range,
    whose similarity is at least the threshold.
    """
    num, den = threshold
    freq = (
        order_codes.select("upc").unionAll(receipt_codes.select("upc")).groupBy("upc").agg(F.count(F.lit(1)).alias("freq"))
    )
    freq = small_side(freq)
    o_tok = order_codes.join(freq, "upc").join(order_info.where(F.col("city").isNotNull()), "order_id")
    r_tok = receipt_codes.join(freq, "upc").join(receipt_info.where(F.col("city").isNotNull()), "txn_id")
    o_pre = _prefix(o_tok, "order_id", num, den).select("order_id", "upc", "city", "delivery_date",
                                                         F.col("size").alias("o_size"))
    r_pre = _prefix(r_tok, "txn_id", num, den).select("txn_id", "upc", "city", "pos_date",
                                                       F.col("size").alias("r_size"))
    cand = (
        o_pre.join(r_pre, ["city", "upc"])
        .where(
            F.col("pos_date").between(F.date_sub("delivery_date", days_before), F.date_add("delivery_date", days_after))
            & (F.col("r_size") * den >= F.col("o_size") * num)
            & (F.col("o_size") * den >= F.col("r_size") * num)
        )
        .select("order_id", "txn_id", "o_size", "r_size")
        .distinct()
    )
    shared = (
        cand.join(order_codes, "order_id")
        .join(receipt_codes, ["txn_id", "upc"])
        .groupBy("order_id", "txn_id", "o_size", "r_size")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    union = F.col("o_size") + F.col("r_size") - F.col("shared")
    return shared.where(F.col("shared") * den >= union * num).select(
        "order_id", "txn_id", (F.col("shared") / union).cast("double").alias("jaccard")
    )


def baskets(lines: DataFrame, basket: str, *first_by: str) -> DataFrame:
    """One row per basket with its distinct codes and the facts of its ``first`` line."""
    return keep(lines.groupBy(basket).agg(
        F.collect_set("upc").alias("codes"), F.min(F.struct(*first_by)).alias("first")
    ))


@leaves_only_result
def similar_basket_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Same-city order-receipt pairs whose code sets have Jaccard similarity of at least 0.8."""
    t = load_tables(spark, source)
    order_lines = keep(prepare_order_lines(t.order_lines, t.stores))
    # Read only for codes, dates and cities, so Spark leaves out the receipt totals.
    pos = prepare_pos_lines(t.pos_lines, t.stores, t.products, order_lines, FULL_RANGE_START, FULL_RANGE_END)
    orders = baskets(order_lines, "order_id", "line_no", "delivery_date", "store", "city")
    receipts = baskets(pos, "txn_id", "line_no", "upc", "pos_date", "city")
    return similar_pairs(
        orders.select("order_id", F.explode("codes").alias("upc")),
        receipts.select("txn_id", F.explode("codes").alias("upc")),
        orders.select("order_id", "first.city", "first.delivery_date"),
        receipts.select("txn_id", "first.city", "first.pos_date"),
        DEFAULT.days_before,
        DEFAULT.days_after,
    )
