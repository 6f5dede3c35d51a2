"""Hard negatives against a full comparison, and the curve that orders their blocks."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from basketlink.llm import hard_negatives
from basketlink.llm.hilbert import hilbert_keys


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_curve_visits_every_place_by_single_steps(dimensions, bits):
    points = np.array([*itertools.product(range(1 << bits), repeat=dimensions)])
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == [*range(len(points))]
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def full_comparison(rows, positives, negatives, percent):
    found = set()
    for anchor, label, weights in rows:
        if anchor % 10:
            continue
        scores = sorted((-sum(a * b for a, b in zip(weights, w)), i, other)
                        for i, other, w in rows if i != anchor and len(w) == len(weights))
        for top, positive, _ in [x for x in scores if x[2] == label][:positives]:
            within = [(s, i) for s, i, other in scores if other != label and -percent * top <= -100 * s <= -100 * top]
            found |= {(anchor, positive, k + 1, i, -top, -s) for k, (s, i) in enumerate(within[:negatives])}
    return found


@pytest.mark.parametrize("spread", [0, 1])
def test_negatives_equal_full_comparison(spark, monkeypatch, spread):
    # Small blocks, so that zone maps have something to leave out.
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 8)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 4)
    monkeypatch.setattr(hard_negatives, "MAPS", 16)
    rng = random.Random(spread)
    centres = [[rng.randrange(-40, 90) for _ in range(6)] for _ in range(12)]
    rows = [(i, rng.choice([0, 0, 0, 1, 2]), [x + spread * rng.randrange(-3, 4) for x in rng.choice(centres)]) for i in range(300)]
    rows += [(400, 1, [5, 5]), (401, 1, [6, 5]), (402, 2, [5, 6]), (410, 7, [1, 2, 3]), (420, 9, [])]
    odd = [(None, 1, [1] * 6), (500, None, [1] * 6), (510, 1, None), (520, 1, [1, None, 1, 1, 1, 1]), rows[0], rows[0]]
    table = spark.createDataFrame([*rows, *odd], "id long, label int, weights array<int>").withColumn("place", F.lit("x"))
    found = hard_negatives.mine_hard_negatives(table, F.col("id") % 10 == 0, 3, 4, 70).collect()
    assert {tuple(r) for r in found} == full_comparison(rows, 3, 4, 70)
    assert len(found) == len({tuple(r) for r in found}) > 0


def test_blocks_out_of_reach_are_not_read():
    lows, highs = np.array([[0, 0], [8, 8], [90, 90]]), np.array([[1, 1], [9, 9], [99, 99]])
    low, high = hard_negatives.intervals(np.array([[1, 1], [-1, 2]]), lows, highs)
    assert low.tolist() == [[0, 16, 180], [-1, 7, 81]] and high.tolist() == [[2, 18, 198], [2, 10, 108]]
    windows = hard_negatives.Windows(np.array([7]), [{"anchor_id": 7, "positive_id": 1, "positive_score": 20}], 80)
    assert windows.blocks(low[:1], high[:1], np.array([5, 5, 5]), 5).tolist() == [[False, True, False]]


def test_empty_table(spark):
    table = spark.createDataFrame([], "id long, label int, weights array<int>")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
