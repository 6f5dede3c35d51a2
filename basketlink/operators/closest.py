"""Find each order's closest receipts by counting shared lines inside tasks.

Popular codes stand in many orders and many receipts, so a join on codes forms a number
of pairs that grows with the square of the data, and all of them would be shuffled to be
counted. Here whole baskets are dealt to cells instead: a block of a place's orders with a
block of its receipts. A cell counts the shared lines of all its pairs in memory, a few
orders at a time, and only its closest pairs leave it. What is shuffled therefore grows
with the baskets and not with their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from basketlink.functions.joins import small_side
from basketlink.functions.workers import ship_package
from basketlink.sources.sinks import keep

# Baskets of one cell at most, about.
ORDERS_IN_CELL = 16_384
RECEIPTS_IN_CELL = 65_536
# So many pairs of baskets, and of lines, are counted at once.
PAIRS_AT_ONCE = 4_000_000

# What a pair's shared lines add up to, beside their number.
SUMS = ("paid", "qty", "lines", "sales")


def _lines(baskets: pa.Table) -> tuple[np.ndarray, pa.StructArray]:
    """Per line its basket's row number, and the lines themselves."""
    lists = baskets.column("lines").combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), sizes), lists.flatten()


def _whole(values: pa.Array) -> np.ndarray:
    return values.fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)


def _gaps(wanted: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Absolute differences; an unknown one is larger than all others."""
    gap = np.abs(wanted - found)
    return np.where(np.isnan(gap), np.inf, gap)


def closest_pairs(orders: pa.Table, receipts: pa.Table, tender_first: bool) -> pa.Table:
    """The closest pairs of one cell; see ``closest_baskets``."""
    order_of, order_lines = _lines(orders)
    receipt_of, receipt_lines = _lines(receipts)
    codes = pa.chunked_array([order_lines.field("upc"), receipt_lines.field("upc")]).combine_chunks().dictionary_encode()
    code = codes.indices.to_numpy()
    wanted, offered = code[: len(order_of)], code[len(order_of):]
    # Receipt lines by code: those with code c start at first[c], and there are uses[c].
    by_code = np.argsort(offered, kind="stable")
    uses = np.bincount(offered, minlength=len(codes.dictionary))
    first = np.cumsum(uses) - uses
    receipt_of = receipt_of[by_code]
    values = {name: _whole(receipt_lines.field(name))[by_code] for name in SUMS}
    order_qty = orders.column("qty").to_numpy().astype(float)
    receipt_qty = receipts.column("qty").to_numpy().astype(float) if tender_first else None
    barred = orders.column("barred").to_pylist() if "barred" in orders.column_names else None
    receipt_ids = receipts.column("id").to_numpy()

    n = receipts.num_rows
    pairs_before = np.concatenate([[0], np.cumsum(uses[wanted])])
    line_start = np.searchsorted(order_of, np.arange(orders.num_rows + 1))
    found = []
    start = 0
    while start < orders.num_rows:
        room = np.searchsorted(pairs_before[line_start], pairs_before[line_start[start]] + PAIRS_AT_ONCE, "right") - 1
        end = int(max(start + 1, min(room, start + PAIRS_AT_ONCE // n, orders.num_rows)))
        lines = slice(line_start[start], line_start[end])
        times = uses[wanted[lines]]
        at = np.repeat(first[wanted[lines]] - np.cumsum(times) + times, times) + np.arange(times.sum())
        pair = np.repeat((order_of[lines] - start) * n, times) + receipt_of[at]
        matched = np.bincount(pair, minlength=(end - start) * n).reshape(-1, n)
        for row, ids in enumerate(barred[start:end] if barred else ()):
            if ids:
                matched[row, np.isin(receipt_ids, ids)] = 0
        near = matched
        if tender_first:
            paid = np.bincount(pair[values["paid"][at] == 1], minlength=matched.size).reshape(-1, n)
            share = paid / np.maximum(matched, 1)
            near = np.where(share == np.where(matched > 0, share, 0).max(axis=1, keepdims=True), matched, 0)
        best = np.flatnonzero((near == near.max(axis=1, keepdims=True)) & (near > 0))
        # All shared lines of the best pairs, pair by pair.
        is_best = np.zeros(matched.size, bool)
        is_best[best] = True
        shared = np.flatnonzero(is_best[pair])
        shared = shared[np.argsort(pair[shared], kind="stable")]
        count = matched.ravel()[best]
        sums = {}
        for name in SUMS:
            sums[name] = np.add.reduceat(values[name][at[shared]], np.cumsum(count) - count) if len(best) else count
        row, receipt = best // n, best % n
        if tender_first:
            gap = _gaps(order_qty[start + row], receipt_qty[receipt])
        else:
            gap = _gaps(order_qty[start + row], sums["qty"] / count)
        least = np.full(end - start, np.inf)
        np.minimum.at(least, row, gap)
        # One hundredth more, because callers round gaps before they compare them.
        chosen = gap <= least[row] + 1.001
        found.append((start + row[chosen], receipt[chosen], count[chosen], *[sums[name][chosen] for name in SUMS]))
        start = end
    row, receipt, matched, *sums = (np.concatenate(c) for c in zip(*found))
    columns = {"order": orders.column("order").take(pa.array(row)), "receipt": receipts.column("receipt").take(pa.array(receipt))}
    return pa.table(columns | {"matched": matched} | dict(zip(SUMS, sums)))


def closest_baskets(orders: DataFrame, receipts: DataFrame, place: Sequence[str], tender_first: bool = False) -> DataFrame:
    """Pairs of ``order`` and ``receipt`` of one place, among them every order's closest.

    Both sides have one row per basket with the ``place`` columns, ``lines`` (an array of
    structs with ``upc``), ``id`` and ``qty`` in hundredths. ``order`` and ``receipt`` are
    structs that are handed on. Receipt lines also have ``paid`` (1 if paid by tender),
    ``qty``, ``lines`` and ``sales``, which are added up over all pairs of lines with equal
    codes, whose number is ``matched``. Orders may name ``barred`` receipts.

    The closest receipts of an order share the most lines, and among these differ least in
    quantity: on average over the shared lines, or with ``tender_first`` in the receipt's
    ``qty``. With ``tender_first`` the share of lines paid by tender comes before both.

    Both sides are read twice, so callers should ``keep`` them.
    """
    ship_package(orders)
    place = list(place)

    def blocks(baskets: DataFrame, size: int, name: str) -> DataFrame:
        return baskets.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / size).cast("int").alias(name))

    cells = small_side(keep(
        blocks(orders, ORDERS_IN_CELL, "order_blocks").join(blocks(receipts, RECEIPTS_IN_CELL, "receipt_blocks"), place)
    ))

    def dealt(baskets: DataFrame, own: str, other: str) -> DataFrame:
        """Each basket in one block of its own side, once for every block of the other."""
        # New names for all columns, as both sides may stem from the same table.
        return baskets.join(cells, place).select(
            *[F.col(c).alias(c) for c in baskets.columns],
            F.pmod(F.xxhash64("id"), F.col(f"{own}s")).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(f"{other}s") - 1)).alias(other),
        )

    key = [*place, "order_block", "receipt_block"]
    left, right = dealt(orders, "order_block", "receipt_block"), dealt(receipts, "receipt_block", "order_block")
    schema = StructType([
        orders.schema["order"], receipts.schema["receipt"], *[StructField(name, LongType()) for name in ("matched", *SUMS)]
    ])

    nothing = to_arrow_schema(schema).empty_table()

    def closest(some_orders: pa.Table, some_receipts: pa.Table) -> pa.Table:
        # A block can be empty, as baskets are dealt by hash.
        if not (some_orders.num_rows and some_receipts.num_rows):
            return nothing
        return closest_pairs(some_orders, some_receipts, tender_first)

    return left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(closest, schema)
