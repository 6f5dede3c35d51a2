"""Learn which register code stands for an exported code that the registers don't know."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketlink.plans.assignment import assign_one_to_one
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START, match_prepared_tables
from basketlink.plans.prepared import prepare_source
from basketlink.plans.profiles import upc_normalization_misses
from basketlink.sources.sinks import keep

MIN_SUPPORT = 2


def crosswalk_from(pairs: DataFrame, orders: DataFrame, receipts: DataFrame, unknown: DataFrame) -> DataFrame:
    """Per code in ``unknown`` (``upc``) the receipt code that stands in for it in most matched baskets.

    ``pairs`` are orders with their receipts; ``orders`` and ``receipts`` their lines. A
    receipt code supports an unknown one in each pair whose order has only the latter.
    Ties are kept; codes supported by half the pairs or fewer, or by one, are left out.
    """
    order_codes = keep(pairs.join(orders.where("upc is not null").select("order_id", "upc").distinct(), "order_id"))
    asked = keep(order_codes.join(unknown.select("upc"), "upc", "left_semi").withColumnRenamed("upc", "order_upc"))
    counts = asked.groupBy("order_upc").agg(F.count(F.lit(1)).alias("pair_count"))
    rung = receipts.where("upc is not null").select("txn_id", F.col("upc").alias("pos_upc")).distinct()
    ordered = order_codes.select("order_id", F.col("upc").alias("pos_upc"))
    support = (
        asked.join(rung, "txn_id").join(ordered, ["order_id", "pos_upc"], "left_anti")
        .groupBy("order_upc", "pos_upc").agg(F.count(F.lit(1)).alias("support"))
    )
    most = F.max("support").over(Window.partitionBy("order_upc"))
    return support.withColumn("most", most).where("support = most").join(counts, "order_upc").where(
        (F.col("support") >= MIN_SUPPORT) & (2 * F.col("support") > F.col("pair_count"))
    ).select("order_upc", "pos_upc", "support", "pair_count")


def learn_product_code_crosswalk(spark: SparkSession, source: str) -> DataFrame:
    """Register codes for the exported codes that no product and no receipt has."""
    p = prepare_source(spark, source, FULL_RANGE_START, FULL_RANGE_END)
    pairs = assign_one_to_one(match_prepared_tables(p).result).select("order_id", "txn_id")
    return crosswalk_from(pairs, p.orders, p.pos, upc_normalization_misses(spark, source))
