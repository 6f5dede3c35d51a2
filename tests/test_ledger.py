"""The order ledger and what is derived from it, on hand-made baskets."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from basketlink.plans import  crosswalk
from basketlink.schema import TABLES
from basketlink.sources.sinks import keep, temporary_tables
from basketlink.sources.tables import Tables

DAY = dt.date(2025, 3, 10)
NOON = dt.datetime(2025, 3, 11, 12)


def order(order_id, codes, store=1, day=DAY, exported=NOON, **changes):
    for line_no, code in enumerate(codes, 1):
        yield {"order_id": order_id, "line_no": line_no, "delivery_date": str(day), "store": store, "upc_raw": code,
               "qty": Decimal(1), "item": "thing", "is_redelivered": "false", "unit_price": Decimal(3), "revenue": Decimal(3),
               "fulfilled_type": "Item", "exported_at": exported} | changes


def receipt(txn_id, codes, store=1, day=DAY, account="53910001", loaded=NOON, **changes):
    for line_no, code in enumerate(codes, 1):
        yield {"txn_id": txn_id, "line_no": line_no, "pos_date": day, "store": store, "upc": code, "qty": Decimal(1),
               "line_sales": Decimal(2), "prod_type": "Std", "account": account, "loaded_at": loaded} | changes


@pytest.fixture(scope="module")
def tables(spark):
    def build(orders, receipts):
        stores = [{"store": 1, "city": "Ashford"}, {"store": 2, "city": None}, {"store": 3, "city": "Ashford"}]
        products = [{"upc": "fee", "description": "PARK FEE LOT"}]
        rows = {"order_lines": orders, "pos_lines": receipts, "stores": stores, "products": products}
        frames = {}
        for name, some in rows.items():
            schema = TABLES[name][0]
            frames[name] = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in some], schema)
        return Tables(**frames)

    return build


@pytest.fixture(scope="module")
def verdicts(spark):
    def build(*rows):
        return spark.createDataFrame([(*r, NOON) for r in rows], "order_id long, txn_id long, is_match boolean, given_at timestamp")

    return build


def statuses(found):
    return {r.order_id: (r.txn_id, r.status) for r in found.collect()}


def test_temporary_tables_go(spark):
    with temporary_tables(spark):
        kept = keep(spark.range(3))
        file = kept.inputFiles()[0].removeprefix("file://")
        assert kept.count() == 3 and os.path.exists(file)
    assert not os.path.exists(file)


def test_kept_stages_are_tables(spark):
    kept = keep(spark.range(3))
    assert kept.inputFiles() and kept.count() == 3


def test_crosswalk_keeps_ties_and_majorities(spark):
    def frame(rows, names):
        return spark.createDataFrame(rows, names)

    pairs = frame([(i, i + 10) for i in range(5)], "order_id long, txn_id long")
    orders = [(i, "odd") for i in range(3)] + [(0, "odd"), (0, "milk"), (3, "rare"), (4, "half"), (3, "half"), (2, "half"), (1, "half")]
    receipts = [(10, "new"), (10, "milk"), (11, "new"), (11, "also"), (12, "also"), (12, "new2"), (10, "also"), (12, "new"),
                (13, "z"), (14, "z"), (11, None)]
    unknown = frame([("odd",), ("rare",), ("half",)], "upc string")
    found = crosswalk.crosswalk_from(
        pairs, frame(orders, "order_id long, upc string"), frame(receipts, "txn_id long, upc string"), unknown)
    assert {tuple(r) for r in found.collect()} == {("odd", "new", 3, 3), ("odd", "also", 3, 3)}
