"""One-to-one assignment of orders to receipts, re-matching, and candidate clusters.

The per-order matching lets one receipt win several orders and keeps ties.
``assign_one_to_one`` resolves that into a one-to-one assignment with the
sequential greedy rule: repeatedly take the best remaining candidate, assign
it, and remove every other candidate of its order or its receipt.

The sequential rule is computed in parallel rounds. A candidate that is the
best remaining one of both its order and its receipt ("locally dominant") is
exactly one the greedy rule takes, whatever else is taken before it; each
round therefore assigns all locally dominant candidates at once (two grouped
minima and two joins) and removes their orders and receipts. Because greedy
takes candidates in key order, an assignment's greedy step is its rank in key
order among all assignments, which a distributed sort numbers
(``number_in_order``).

Connected clusters of orders and receipts are found by minimum-label
propagation over the candidate edges, one pair of grouped minima per round,
with the labels checkpointed between rounds.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlink.operators import matching as m
from basketlink.operators.matching import keep
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START, match_prepared_tables
from basketlink.plans.prepared import prepare, prepare_source
from basketlink.schema import MATCH_COLUMNS
from basketlink.sources.tables import Tables, load_tables


def assignment_key() -> F.Column:
    """Total order of candidates, least first: most tender, least absolute sales gap,
    least quantity gap, most matched pairs, least order id, least receipt id, then
    a hash of the whole row so that candidates differing elsewhere stay distinct."""
    return F.struct(
        (-F.col("is_tender")).alias("k1"),
        m.absolute_sales_gap().alias("k2"),
        F.col("qty_diff").alias("k3"),
        (-F.col("matched_count")).alias("k4"),
        F.col("order_id").alias("k5"),
        F.col("txn_id").alias("k6"),
        F.xxhash64(*[F.col(c) for c in MATCH_COLUMNS]).alias("k7"),
    )


def take_in_order(pairs: DataFrame) -> DataFrame | None:
    """Pairs taken one after another in ``key`` order, skipping those whose order or receipt is taken.

    ``pairs`` has ``order_id``, ``txn_id`` and a ``key`` that no two of them share. None
    if there are no pairs.
    """
    edges = keep(pairs)
    taken: DataFrame | None = None
    while True:
        if edges.isEmpty():
            break
        best_order = edges.groupBy("order_id").agg(F.min("key").alias("key"))
        best_receipt = edges.groupBy("txn_id").agg(F.min("key").alias("key"))
        chosen = keep(edges.join(best_order, ["order_id", "key"], "left_semi").join(best_receipt, ["txn_id", "key"], "left_semi"))
        taken = chosen if taken is None else keep(taken.unionByName(chosen))
        edges = keep(
            edges.join(chosen.select("order_id"), "order_id", "left_anti").join(
                chosen.select("txn_id"), "txn_id", "left_anti"
            )
        )
    return taken


def assign_one_to_one(candidates: DataFrame) -> DataFrame:
    """Greedy one-to-one assignment of the candidate rows (19 result columns).

    Returns ``order_id, txn_id, store, qty_diff, assign_step``.
    """
    taken = take_in_order(candidates.select(*MATCH_COLUMNS).distinct().withColumn("key", assignment_key()))
    spark = candidates.sparkSession
    if taken is None:
        return spark.createDataFrame([], "order_id bigint, txn_id bigint, store bigint, qty_diff double, assign_step bigint")
    numbered = number_in_order(taken.select("key", "order_id", "txn_id", "store", "qty_diff"), "key")
    return numbered.select("order_id", "txn_id", "store", "qty_diff", F.col("position").alias("assign_step"))


def number_in_order(df: DataFrame, key: str) -> DataFrame:
    """Add ``position``: 1, 2, ... in ascending ``key`` order, computed without one task.

    The rows are range-partitioned and sorted by ``key``; each row's place in
    its partition comes from ``monotonically_increasing_id`` (partition id in
    the upper 31 bits, record number in the lower 33), and each partition's
    offset is the count of rows in the partitions before it, from a table with
    one row per partition.
    """
    ordered = keep(
        df.orderBy(key)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_id", F.monotonically_increasing_id())
    )
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    in_part = F.col("_id") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (
        ordered.join(F.broadcast(offsets), "_part")
        .withColumn("position", F.col("_offset") + in_part + 1)
        .drop("_part", "_id", "_offset")
    )


def one_to_one_assignment(spark: SparkSession, source: str) -> DataFrame:
    """Ties and shared receipts of the full-range matching resolved one to one."""
    result = match_prepared_tables(prepare_source(spark, source, FULL_RANGE_START, FULL_RANGE_END)).result
    return assign_one_to_one(result)


def exclusive_rematch(spark: SparkSession, source: str) -> DataFrame:
    """Re-match orders that lost a shared receipt against receipts not yet taken.

    Round 1 assigns one to one from the full-range matching. Each later round
    matches the unassigned orders' lines against the unassigned receipts' lines
    and assigns from that result, until a round assigns nothing.
    """
    tables = load_tables(spark, source)
    assigned: DataFrame | None = None
    for round_no in count(1):
        if assigned is None:
            orders, receipts = tables.order_lines, tables.pos_lines
        else:
            orders = tables.order_lines.join(assigned.select("order_id"), "order_id", "left_anti")
            receipts = tables.pos_lines.join(assigned.select("txn_id"), "txn_id", "left_anti")
        round_tables = Tables(orders, receipts, tables.stores, tables.products)
        result = match_prepared_tables(prepare(round_tables, FULL_RANGE_START, FULL_RANGE_END)).result
        new = keep(assign_one_to_one(result).select("order_id", "txn_id", F.lit(round_no).alias("round_no")))
        if new.isEmpty():
            break
        assigned = new if assigned is None else keep(assigned.unionByName(new))
    if assigned is None:
        return spark.createDataFrame([], "order_id bigint, txn_id bigint, round_no int")
    return assigned.select("order_id", "txn_id", F.col("round_no").cast("int").alias("round_no"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every order of a bipartite (order_id, txn_id) edge list with the least
    order id of its connected cluster. Returns ``order_id, component_id``."""
    edges = keep(edges.select("order_id", "txn_id").distinct())
    labels = keep(edges.groupBy("order_id").agg(F.col("order_id").alias("label")))
    while True:
        receipt_label = edges.join(labels, "order_id").groupBy("txn_id").agg(F.min("label").alias("label"))
        new_labels = keep(
            edges.join(receipt_label, "txn_id").groupBy("order_id").agg(F.min("label").alias("label"))
        )
        changed = new_labels.join(labels.withColumnRenamed("label", "old"), "order_id").where(
            F.col("label") != F.col("old")
        )
        labels = new_labels
        if changed.isEmpty():
            break
    return labels.withColumnRenamed("label", "component_id")


def connecting_pairs(orders: DataFrame, receipts: DataFrame, key: list[str]) -> DataFrame:
    """Some of the pairs of an order and a receipt with equal ``key`` that connect the same baskets as all.

    Every order is paired with the key's least receipt and every receipt with its least
    order, so the pairs are as many as the baskets.
    """
    first_receipt = receipts.groupBy(*key).agg(F.min("txn_id").alias("txn_id"))
    first_order = orders.groupBy(*key).agg(F.min("order_id").alias("order_id"))
    return (
        orders.select(*key, "order_id").join(first_receipt, key).select("order_id", "txn_id")
        .unionByName(receipts.select(*key, "txn_id").join(first_order, key).select("order_id", "txn_id"))
        .distinct()
    )


def candidate_components(spark: SparkSession, source: str) -> DataFrame:
    """Orders grouped into clusters connected by any candidate pair of the three passes."""
    p = prepare_source(spark, source)
    store = keep(m.match_in_store(p.orders, p.pos, p.options))
    open_store = keep(m.unsettled_orders(p.orders, store, p.options.settle_qty_diff_store))
    city = m.match_in_city(p.orders, p.pos, open_store)
    merged = keep(m.merge_store_city(store, city, p.options))
    open_merged = m.unsettled_orders(p.orders, merged, p.options.settle_qty_diff_merged)
    tender = p.pos.where(F.col("is_tender") == 1)
    amounts = tender.withColumnRenamed("pos_sales", "order_sales")
    edges = keep(
        connecting_pairs(p.orders, p.pos, ["store", "upc"])
        .unionByName(connecting_pairs(p.orders.join(open_store, "order_id", "left_semi"), tender, ["city", "upc"]))
        .unionByName(connecting_pairs(p.orders.join(open_merged, "order_id", "left_semi"), amounts, ["store", "order_sales"]))
        .distinct()
    )
    labels = connected_components(edges)
    sizes = edges.join(labels, "order_id").groupBy("component_id").agg(
        F.countDistinct("order_id").alias("component_orders"), F.countDistinct("txn_id").alias("component_receipts")
    )
    return labels.join(sizes, "component_id").select("order_id", "component_id", "component_orders", "component_receipts")
