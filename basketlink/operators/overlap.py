"""Find the receipts that share the most lines with an order, without forming all pairs.

Popular codes stand in many orders and many receipts, so joining on every code forms a
number of pairs that grows with the square of the data. But a receipt that shares only
an order's popular codes cannot share more lines than these codes have. The search
therefore joins on each order's rarest codes first and counts what the receipts found
that way share in all. Further codes are joined only for orders, and only as far, as a
receipt not met yet could still share as many lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlink.sources.sinks import keep

# So many of each order's rarest codes are joined before anything is known of its receipts.
FIRST_CODES = 2


def ranked_codes(orders: DataFrame, receipts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Order codes that some receipt has, numbered per order from the rarest on.

    ``reach`` is the most line pairs that a receipt can form with this code and all more
    popular ones of the order.
    """
    usage = receipts.groupBy(*key).agg(F.count(F.lit(1)).alias("uses"), F.max("n").alias("most"))
    place = [k for k in key if k != "upc"]
    by_rarity = Window.partitionBy(*place, "order").orderBy("uses", "upc")
    onward = by_rarity.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return orders.join(usage, list(key)).select(
        *key, "order", "m", F.row_number().over(by_rarity).alias("rarity"),
        F.sum(F.col("m") * F.col("most")).over(onward).alias("reach"),
    )


def shared_lines(pairs: DataFrame, codes: DataFrame, receipts: DataFrame, key: Sequence[str]) -> DataFrame:
    """Per pair of ``order`` and ``receipt`` all line pairs (``matched``) and those paid by tender (``paid``)."""
    place = [k for k in key if k != "upc"]
    lines = pairs.join(codes.select(*key, "order", "m"), [*place, "order"]).join(receipts, [*key, "receipt"])
    return lines.groupBy(*place, "order", "receipt").agg(
        F.sum(F.col("m") * F.col("n")).alias("matched"), F.sum(F.col("m") * F.col("t")).alias("paid")
    )


def closest_receipts(
    orders: DataFrame,
    receipts: DataFrame,
    key: Sequence[str],
    all_paid_first: bool = False,
    allowed: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """Pairs of ``order`` and ``receipt`` with all their shared lines, among them every order's best.

    ``orders`` has the ``key`` columns (a place and ``upc``), ``order`` and its number
    ``m`` of lines with the code; ``receipts`` has ``receipt``, ``n``, and ``t``, how many
    of the ``n`` lines were paid by tender. No pair is missing that shares as many lines
    as the best of its order. With ``all_paid_first`` the best is sought among pairs
    whose shared lines were all paid by tender, and for orders without such a pair every
    pair is returned. ``allowed`` may drop pairs, which then count as sharing nothing.
    """
    place = [k for k in key if k != "upc"]
    codes = keep(ranked_codes(orders, receipts, key))

    def meeting(some: DataFrame) -> DataFrame:
        pairs = some.select(*key, "order").join(receipts, list(key)).select(*place, "order", "receipt")
        return allowed(pairs.distinct())

    first = keep(shared_lines(meeting(codes.where(F.col("rarity") <= FIRST_CODES)), codes, receipts, key))
    counts = first.where("matched = paid") if all_paid_first else first
    known = counts.groupBy(*place, "order").agg(F.max("matched").alias("known"))
    # Null where nothing is known yet; then every code is needed.
    further = codes.where(F.col("rarity") > FIRST_CODES).join(known, [*place, "order"], "left").where(
        F.col("known").isNull() | (F.col("reach") >= F.col("known"))
    )
    new = meeting(further).join(first, [*place, "order", "receipt"], "left_anti")
    return first.unionByName(shared_lines(new, codes, receipts, key))
