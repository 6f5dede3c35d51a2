"""Closest receipts are found cell by cell, and the other pairs are never rows of a table."""

import random

import pytest

from basketlink.operators import closest


def invented(seed, orders=40, receipts=90):
    """Made-up baskets: lists of codes, with a quantity, and for receipts a tender flag per line."""
    rng = random.Random(seed)

    def codes():
        return [f"c{min(int(rng.expovariate(0.2)), 20)}" for _ in range(rng.randrange(1, 7))]

    return (
        {o: (f"s{o % 2}", codes(), rng.choice([None, 100, 200, 300])) for o in range(orders)},
        {r: (f"s{r % 2}", [(c, rng.choice([0, 1, 1])) for c in codes()], rng.choice([100, 200, 300])) for r in range(receipts)},
    )


@pytest.mark.parametrize("tender_first", [False, True])
@pytest.mark.parametrize("block", [7, 10_000])
def test_closest_pairs_of_all_blocks(spark, monkeypatch, tender_first, block):
    monkeypatch.setattr(closest, "ORDERS_IN_CELL", block)
    monkeypatch.setattr(closest, "RECEIPTS_IN_CELL", 3 * block)
    orders, receipts = invented(3)
    barred = {o: [r for r in receipts if (o + r) % 10 == 0] for o in orders if o % 4}
    left = spark.createDataFrame(
        [(s, o, q, [(c,) for c in codes], (o,), barred.get(o)) for o, (s, codes, q) in orders.items()],
        "store string, id long, qty long, lines array<struct<upc string>>, order struct<order_id long>, barred array<long>",
    )
    right = spark.createDataFrame(
        [(s, r, q, [(c, t, q, 1, 5) for c, t in lines], (r,)) for r, (s, lines, q) in receipts.items()],
        "store string, id long, qty long, lines array<struct<upc string, paid int, qty long, lines long, sales long>>, "
        "receipt struct<txn_id long>",
    )
    rows = closest.closest_baskets(left, right, ["store"], tender_first).select("order.*", "receipt.*", "matched", "paid", "qty", "sales")
    found = {(x.order_id, x.txn_id): x for x in rows.collect()}
    pairs = 0
    for o, (store, codes, wanted) in orders.items():
        shared = {}
        for r, (place, lines, qty) in receipts.items():
            flags = [t for code in codes for c, t in lines if c == code]
            if place == store and flags and r not in barred.get(o, []):
                rank = (sum(flags) / len(flags), len(flags)) if tender_first else (len(flags),)
                shared[r] = (*rank, -abs(qty - wanted) if wanted else 0), len(flags), sum(flags)
        pairs += len(shared)
        best = max(shared.values(), default=((),))[0]
        assert {r for r, (rank, *_) in shared.items() if rank == best} <= {r for p, r in found if p == o}
        for p, r in found:
            if p == o:
                assert tuple(found[p, r])[2:4] == shared[r][1:]
                assert found[p, r].qty == receipts[r][2] * shared[r][1] and found[p, r].sales == 5 * shared[r][1]
    assert len(found) < pairs / 2
