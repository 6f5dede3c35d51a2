"""The prefix-filtered similarity join against an all-pairs comparison."""

import datetime as dt
import random

from basketlink.plans.similarity import similar_pairs


def test_similarity_join_equals_all_pairs(spark):
    rng = random.Random(5)
    hot = ["4587", "4011"]
    codes = [f"{i:05d}" for i in range(40)]
    orders, receipts = {}, {}
    for o in range(80):
        base = set(rng.sample(codes, rng.randint(1, 6))) | ({hot[0]} if rng.random() < 0.6 else set())
        orders[o] = (rng.choice(["A", "B", None]), dt.date(2025, 3, 1) + dt.timedelta(rng.randrange(5)), base)
        # A receipt that copies the order with a substitution or an extra code.
        changed = set(base)
        if rng.random() < 0.5 and changed:
            changed.discard(sorted(changed)[0])
            changed.add(rng.choice(codes))
        if rng.random() < 0.3:
            changed.add(hot[1])
        receipts[1000 + o] = (orders[o][0] or "A", orders[o][1] + dt.timedelta(rng.randrange(-3, 8)), changed)
    for t in range(2000, 2060):
        receipts[t] = (rng.choice(["A", "B"]), dt.date(2025, 3, 1) + dt.timedelta(rng.randrange(8)),
                       set(rng.sample(codes + hot, rng.randint(1, 5))))
    oc = spark.createDataFrame([(o, u) for o, (_, _, s) in orders.items() for u in s], "order_id bigint, upc string")
    rc = spark.createDataFrame([(t, u) for t, (_, _, s) in receipts.items() for u in s], "txn_id bigint, upc string")
    oi = spark.createDataFrame([(o, c, d) for o, (c, d, _) in orders.items()], "order_id bigint, city string, delivery_date date")
    ri = spark.createDataFrame([(t, c, d) for t, (c, d, _) in receipts.items()], "txn_id bigint, city string, pos_date date")
    got = {(r.order_id, r.txn_id): r.jaccard for r in similar_pairs(oc, rc, oi, ri).collect()}
    expected = {}
    for o, (c, d, a) in orders.items():
        for t, (c2, p, b) in receipts.items():
            if c is None or c != c2 or not (d - dt.timedelta(2) <= p <= d + dt.timedelta(6)):
                continue
            j = len(a & b) / len(a | b)
            if j >= 0.8:
                expected[(o, t)] = j
    assert expected and got == expected
