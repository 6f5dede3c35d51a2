import random

from basketlink.functions.ranking import MAX, MIN, best, keep_best


def stepwise(rows, keys):
    """Chained tie-keeping filters, as a reviewer would apply them by hand."""
    out = []
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    for _, g in groups.items():
        cur = g
        for idx, direction in keys:
            present = [r for r in cur if r[idx] is not None]
            if not present:
                cur = []
                break
            target = max(r[idx] for r in present) if direction == MAX else min(r[idx] for r in present)
            cur = [r for r in present if r[idx] == target]
        out.extend(cur)
    return sorted(out, key=repr)


def test_keep_best_equals_stepwise_filters_with_nulls_and_ties(spark):
    rng = random.Random(7)
    values = [None, 0, 1, 2]
    rows = [(rng.randrange(40), i, rng.choice(values), rng.choice(values), rng.choice(values)) for i in range(3000)]
    df = spark.createDataFrame(rows, "g int, id int, a int, b int, c int")
    got = keep_best(df, ["g"], [best("a", MAX), best("b", MIN), best("c", MAX)])
    got_rows = sorted([tuple(r) for r in got.collect()], key=repr)
    assert got_rows == stepwise(rows, [(2, MAX), (3, MIN), (4, MAX)])


def test_null_best_row_is_not_replaced_by_runner_up(spark):
    df = spark.createDataFrame([(1, 1, None), (1, 1, 5), (1, 0, 9)], "g int, a int, b int")
    got = keep_best(df, ["g"], [best("a", MAX), best("b", MIN)]).collect()
    assert [tuple(r) for r in got] == [(1, 1, 5)]
    df = spark.createDataFrame([(1, None, 1), (1, 0, 9)], "g int, a int, b int")
    assert keep_best(df, ["g"], [best("a", MAX), best("b", MIN)]).count() == 1
    df = spark.createDataFrame([(2, 1, None), (2, 0, 9)], "g int, a int, b int")
    assert keep_best(df, ["g"], [best("a", MAX), best("b", MIN)]).count() == 0
