"""Spelling variants against a comparison of all words."""

import random

import pytest
from pyspark.sql import functions as F

from basketlink.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def all_pairs(words):
    near = {w: [x for x in words if one_edit(w, x)] for w in words}
    best = {w: min(near[w], key=lambda x: (-words[x], x), default=None) for w in words}
    form = {w: b if b and words[b] >= 2 * words[w] else None for w, b in best.items()}
    for word in words:
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, words[word], len(near[word]), words.get(form[word])


@pytest.mark.parametrize(("cell", "leaf"), [(20_000, 32), (25, 3)])
def test_variants_equal_all_pairs(spark, monkeypatch, cell, leaf):
    # Small cells, so that words are found across their borders.
    monkeypatch.setattr(spelling, "CELL_WORDS", cell)
    monkeypatch.setattr(spelling, "LEAF_WORDS", leaf)
    rng = random.Random(cell)
    words = {}
    for _ in range(250):
        base = "".join(rng.choices("aabbcdéñ", k=rng.randrange(4, 9)))
        for _ in range(4):
            place = rng.randrange(len(base) + 1)
            changed = base[:place] + rng.choice(["", "a", "é"]) + base[place + rng.randrange(2) :]
            words[changed] = words.get(changed, 0) + rng.choice([1, 3, 9, 40])
    rows = [(w, n - 1) for w, n in words.items()] + [(w, 1) for w in words] + [(None, 9)]
    table = spark.createDataFrame(rows, "word string, n long").withColumn("near", F.lit(1))
    found = [tuple(r) for r in spelling.spelling_variants(table).collect()]
    compared = {w: n for w, n in words.items() if len(w) >= 5 and n >= 3}
    assert sorted(found, key=str) == sorted(all_pairs(compared), key=str)
    assert any(root not in (word, form) for word, form, root, *_ in found)


def test_words_of_whole_texts(documents):
    rows = [(1, "Éa, ÉA éa x-Y\nDon't"), (2, None), (3, ""), (4, "don " * 50_000), (4, "1234 ?")]
    found = {r.word: r.n for r in spelling.word_counts(documents(rows)).collect()}
    assert found == {"Éa": 2, "éa": 1, "x": 1, "y": 1, "don": 50_001, "t": 1}
    assert spelling.spelling_variants(spelling.word_counts(documents([]))).count() == 0
