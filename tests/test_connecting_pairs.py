"""A few pairs per product code connect the same orders and receipts as all pairs."""

from pyspark.sql import functions as F

from basketlink.plans.assignment import connected_components, connecting_pairs


def test_connecting_pairs_join_the_same_clusters(spark):
    """Made-up codes: as many pairs as baskets, and the clusters of all pairs."""
    orders = spark.range(60).select(F.col("id").alias("order_id"), (F.col("id") % 7).alias("upc"))
    receipts = spark.range(80).select(F.col("id").alias("txn_id"), (F.col("id") % 5 + F.col("id") % 2 * 3).alias("upc"))
    every = orders.join(receipts, "upc").select("order_id", "txn_id")
    few = connecting_pairs(orders, receipts, ["upc"])
    assert few.count() <= 140 < every.count()
    assert few.select("txn_id").distinct().count() == every.select("txn_id").distinct().count()
    assert sorted(connected_components(few).collect()) == sorted(connected_components(every).collect())
