"""Ties between amounts and ratios that binary fractions would break."""

from basketlink.functions.ranking import MIN, best, keep_best
from basketlink.operators.matching import absolute_sales_gap, city_upc_overlap, line_ratio_key
from basketlink.options import CORRECTED


def test_equal_distances_from_one_tie(spark):
    rows = spark.createDataFrame([(1, 0.67), (1, 1.33), (1, 0.5)], "order_id long, line_ratio double")
    kept = keep_best(rows, ["order_id"], [line_ratio_key(CORRECTED)])
    assert sorted(r.line_ratio for r in kept.collect()) == [0.67, 1.33]


def test_equal_sales_gaps_tie(spark):
    rows = spark.createDataFrame(
        [(1, 100.1, 99.9), (1, 0.3, 0.1), (1, 5.0, 4.0)], "order_id long, order_sales double, pos_sales double"
    )
    kept = keep_best(rows, ["order_id"], [best(absolute_sales_gap(), MIN)])
    assert sorted(r.order_sales for r in kept.collect()) == [0.3, 100.1]


def test_mean_of_equal_receipt_amounts_is_that_amount(spark):
    orders = spark.sql(
        """SELECT 7L store, 'Ames' city, 1L order_id, concat('u', id) upc, date'2025-03-01' delivery_date, 9L order_line_count,
           CAST(9 AS decimal(20,2)) order_qty, CAST(120 AS decimal(20,2)) order_sales, 0L substituted_count FROM range(9)"""
    )
    receipts = spark.sql(
        """SELECT 8L store, 'Ames' city, 5L txn_id, concat('u', id) upc, date'2025-03-01' pos_date, 1 is_tender, 9L pos_line_count,
           CAST(9 AS decimal(20,2)) pos_qty, CAST(121.79 AS decimal(20,2)) pos_sales FROM range(9)"""
    )
    unsettled = orders.select("order_id").distinct()
    assert [r.pos_sales for r in city_upc_overlap(orders, receipts, unsettled).collect()] == [121.79]
