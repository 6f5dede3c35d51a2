"""The search for closest receipts finds the same matches as forming all pairs, with fewer rows."""

import datetime as dt
import random

import pytest

from basketlink.operators import matching
from basketlink.operators.overlap import FIRST_CODES, closest_receipts, ranked_codes
from basketlink.plans.core import FULL_RANGE_END, FULL_RANGE_START
from basketlink.plans.prepared import prepare_source
from basketlink.sources.sinks import keep

DAY = dt.date(2025, 3, 1)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_same_matches_as_all_pairs(spark, data_dir, monkeypatch, folder):
    p = prepare_source(spark, str(data_dir / folder), FULL_RANGE_START, FULL_RANGE_END)
    results = []
    for limit in (10**9, 0):
        monkeypatch.setattr(matching, "FEW_RECEIPT_LINES", limit)
        stages = matching.match_prepared(p.orders, p.pos, p.options)
        results.append([sorted(map(str, df.collect())) for df in (stages.store_matches, stages.merged, stages.result)])
    assert results[0] == results[1] and results[0][2]


def baskets(spark, seed):
    """Invented baskets of few rare and many popular codes."""
    rng = random.Random(seed)
    codes = [f"c{i}" for i in range(40)]
    weights = [1 / (i + 1) for i in range(40)]
    orders = {(f"s{o % 2}", code, o, rng.choice([1, 1, 2])) for o in range(60) for code in set(rng.choices(codes, weights, k=6))}
    receipts = {}
    for r in range(200):
        paid = rng.choice([0, 0, 1, None])
        for code in set(rng.choices(codes, weights, k=rng.randrange(1, 8))):
            n = rng.choice([1, 1, 1, 3])
            receipts[f"s{r % 2}", code, r] = (n, n * paid if paid is not None else rng.choice([0, n]))
    order_rows = list({(s, c, o): (s, c, o, m) for s, c, o, m in orders}.values())
    receipt_rows = [(*k, *v) for k, v in receipts.items()]
    return order_rows, receipt_rows


@pytest.mark.parametrize("all_paid_first", [False, True])
def test_no_best_pair_is_missing(spark, all_paid_first):
    order_rows, receipt_rows = baskets(spark, 5)
    orders = spark.createDataFrame(order_rows, "store string, upc string, order long, m long")
    receipts = spark.createDataFrame(receipt_rows, "store string, upc string, receipt long, n long, t long")
    shared = {}
    for s, code, o, m in order_rows:
        for s2, code2, r, n, t in receipt_rows:
            if (s, code) == (s2, code2):
                matched, paid = shared.get((o, r), (0, 0))
                shared[o, r] = (matched + m * n, paid + m * t)
    found = {(x.order, x.receipt): (x.matched, x.paid)
             for x in closest_receipts(orders, receipts, ["store", "upc"], all_paid_first).collect()}
    assert found.items() <= shared.items() and len(found) < len(shared)

    def worth(pair):
        matched, paid = shared[pair]
        return (paid / matched, matched) if all_paid_first else matched

    for order in {o for o, _ in shared}:
        best = max(worth(p) for p in shared if p[0] == order)
        assert {p for p in shared if p[0] == order and worth(p) == best} <= found.keys()


def test_first_codes_form_few_pairs(spark, data_dir):
    p = prepare_source(spark, str(data_dir / "sf0.1"), FULL_RANGE_START, FULL_RANGE_END)
    every = p.pos.selectExpr("store", "upc", "txn_id receipt", "1 n", "is_tender t").distinct()
    paid = every.where("t = 1")
    orders = p.orders.where("upc is not null").selectExpr("store", "upc", "order_id order", "1 m").distinct()
    first = ranked_codes(orders, paid, ["store", "upc"]).where(f"rarity <= {FIRST_CODES}")
    assert 20 * first.join(paid, ["store", "upc"]).count() < orders.join(every, ["store", "upc"]).count()


def test_receipts_are_shuffled_once(spark, data_dir, monkeypatch):
    p = prepare_source(spark, str(data_dir / "sf0.001"))
    kept = []

    def noted(df):
        kept.append(df)
        return keep(df)

    monkeypatch.setattr(matching, "keep", noted)
    matching.closest_in_store(p.orders, p.pos)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in kept if "receipt" in df.columns and "id" in df.columns]
    assert [plan.count("Exchange hashpartitioning") for plan in plans] == [1]
