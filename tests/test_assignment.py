"""One-to-one assignment and candidate clusters against sequential reference versions."""

import random

from basketlink.plans.assignment import assign_one_to_one, connected_components
from basketlink.schema import MATCH_FIELDS

DDL = ", ".join(f"{n} {t}" for n, t in MATCH_FIELDS)


def candidate_rows(n_orders=60, n_receipts=40, edges=200, seed=3):
    rng = random.Random(seed)
    rows = set()
    while len(rows) < edges:
        o, t = rng.randrange(n_orders), 1000 + rng.randrange(n_receipts)
        tender = rng.choice([0.0, 0.5, 1.0])
        sales = rng.choice([5.0, 7.5, 10.0])
        pos_sales = rng.choice([5.0, 7.5, 10.0])
        qty = rng.choice([0.0, 1.0, 2.0])
        mc = rng.choice([1, 2, 3])
        rows.add((o % 7, "A", o, t, None, None, 0, tender, 3, mc, 1.0, 2.0, 0, 1.0, 3.0, 3.0, qty, sales, pos_sales))
    return list(rows)


def greedy(rows):
    cols = [n for n, _ in MATCH_FIELDS]
    recs = [dict(zip(cols, r)) for r in rows]
    recs.sort(key=lambda r: (-r["is_tender"], abs(r["order_sales"] - r["pos_sales"]), r["qty_diff"],
                             -r["matched_count"], r["order_id"], r["txn_id"]))
    used_o, used_t, out = set(), set(), []
    for r in recs:
        if r["order_id"] in used_o or r["txn_id"] in used_t:
            continue
        used_o.add(r["order_id"])
        used_t.add(r["txn_id"])
        out.append((r["order_id"], r["txn_id"], r["store"], r["qty_diff"], len(out) + 1))
    return sorted(out)


def test_parallel_rounds_equal_sequential_greedy(spark):
    for seed in (1, 2, 3):
        rows = candidate_rows(seed=seed)
        got = assign_one_to_one(spark.createDataFrame(rows, DDL)).collect()
        assert sorted(tuple(r) for r in got) == greedy(rows)


def test_empty_candidates(spark):
    assert assign_one_to_one(spark.createDataFrame([], DDL)).count() == 0


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for o, t in edges:
        parent[find(("o", o))] = find(("t", t))
    groups = {}
    for o, _ in edges:
        groups.setdefault(find(("o", o)), set()).add(o)
    return {o: min(g) for g in groups.values() for o in g}


def test_components_equal_union_find(spark):
    rng = random.Random(11)
    edges = list({(rng.randrange(300), rng.randrange(200)) for _ in range(400)})
    df = spark.createDataFrame(edges, "order_id bigint, txn_id bigint")
    got = {r.order_id: r.component_id for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_number_in_order_is_consecutive_across_partitions(spark):
    from basketlink.plans.assignment import number_in_order

    rng = random.Random(9)
    keys = rng.sample(range(1_000_000), 20_000)
    df = spark.createDataFrame([(k,) for k in keys], "k long").repartition(16)
    got = {r.k: r.position for r in number_in_order(df, "k").collect()}
    assert got == {k: i + 1 for i, k in enumerate(sorted(keys))}
