"""Operators that compare or combine rows, against brute-force versions."""

import hashlib
import random
from base64 import b32encode
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from basketlink.llm import line_dedup, mixing, near_duplicates, topk, warc


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_near_duplicates_equal_all_pairs(documents, size, percent):
    rng = random.Random(size)
    vocabulary = [f"w{i}" for i in range(60)]
    rows = [(900, None), (901, ""), (902, "A b"), (903, "a  B"), (904, "a")]
    for group in range(25):
        base = rng.choices(vocabulary, k=rng.choice([4, 7, 12, 20, 45, 150]))
        for copy in range(rng.randrange(1, 7)):
            words = list(base)
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            rows.append((len(rows), " ".join(words)))
    rng.shuffle(rows)
    sets = {i: near_duplicates.shingle_set(t or "", size) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= percent * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    found = near_duplicates.near_duplicate_components(documents(rows), size, percent).collect()
    assert {r.doc_id: r.component_id for r in found} == component
    assert {r.doc_id: r.n_shingles for r in found} == {i: len(s) for i, s in sets.items()}
    assert len(set(component.values())) < len(component)


def test_sketches_differ_in_no_more_cells_than_sets_in_shingles():
    rng = random.Random(5)
    words = [f"w{i}".encode() for i in range(700)]
    for length in (1, 30, 700):
        other = [w if rng.random() < 0.9 else b"new" for w in words[:length]]
        one, other = (near_duplicates.shingle_hashes(w, 2) for w in (words[:length], other))
        apart = near_duplicates.sketch_of(one) ^ near_duplicates.sketch_of(other)
        assert sum(int(cells).bit_count() for cells in apart.view("uint64")) <= len({*one} ^ {*other})


def test_repeated_ids_link_by_their_greatest_text(documents):
    words = [f"w{i}" for i in range(40)]
    text, near = " ".join(words), " ".join([*words[:-1], "x"])
    rows = [(1, text), (2, near), (2, "a b c d e"), (2, near), (3, "z")]
    found = near_duplicates.near_duplicate_components(documents(rows)).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (2, 1), (3, 3)]


def test_shared_lines_stay_in_the_last_document(documents):
    shared = "This line stands in many documents."
    rows = [(1, f"one\n {shared.upper()}\nend"), (2, shared), (3, f"{shared}\n{shared}"), (4, None), (5, "short\nshort"),
            (6, "This line stands in two documents only."), (7, "This line stands in two documents only."), (None, shared)]
    found = {r.doc_id: (r.kept_text, r.n_lines, r.n_dropped) for r in line_dedup.drop_shared_lines(documents(rows)).collect()}
    assert found[1] == ("one\nend", 3, 1) and found[2] == ("", 1, 1) and found[None] == ("", 1, 1)
    assert found[3] == (f"{shared}\n{shared}", 2, 0) and found[4] == ("", 1, 0)
    assert found[6][2] == found[7][2] == 0
    assert line_dedup.drop_shared_lines(documents([])).count() == 0


def test_mixing_reaches_target_shares(documents):
    rows = [(i, "x" * 100, None, "big" if i % 10 else "small") for i in range(6000)] + [(9000, None, None, "empty")]
    mixed = mixing.mix_sources(documents(rows), {"big": 1.0, "small": 3.0})
    counts = Counter(r.source for r in mixed.collect())
    assert abs(counts["small"] / 6000 - 0.75) < 0.05 and abs(counts["big"] / 6000 - 0.25) < 0.03
    assert counts["empty"] == 1 and mixed.columns == ["doc_id", "text", "lang", "source"]
    assert mixing.mix_sources(documents([])).count() == 0


def test_poisson_counts_follow_the_distribution(spark):
    drawn = spark.range(20000).select(mixing.poisson_count(F.lit(2.5), (F.col("id") + 0.5) / 20000).alias("n"))
    counts = Counter(r.n for r in drawn.collect())
    assert abs(counts[0] / 20000 - 0.0821) < 0.001 and abs(counts[2] / 20000 - 0.2565) < 0.001


def test_top_k_equals_full_comparison(spark):
    rng = random.Random(3)
    rows = {i: [rng.choice([0, 0, 1, -2, 5]) for _ in range(6)] for i in range(300)}
    table = spark.createDataFrame([*rows.items(), (7, rows[7])], "id long, weights array<int>")
    found = defaultdict(list)
    for r in topk.top_k(table, table.where("id % 50 = 0"), k=5).orderBy("rank").collect():
        found[r.query_id].append((-r.score, r.id))
    for q in range(0, 300, 50):
        scores = sorted((-sum(a * b for a, b in zip(rows[q], w)), i) for i, w in rows.items() if i != q)
        assert found[q] == scores[:5]


def test_archives_return_their_payloads(spark):
    long_page = "<p>é</p>" * 30000
    pages = [(5, "u5", "<b>x</b>"), (2, "u2", "<b>x</b>"), (2, "u2", "<b>x</b>"), (3, None, None), (4, "u4", ""), (6, "u6", long_page)]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    chunks = warc.read_archives(warc.write_archives(warc.captures(table)))
    rows = warc.payload_index(chunks).collect()
    kinds = sorted((r.page_id, r.record_type, r.refers_to) for r in rows)
    assert [k[:2] for k in kinds] == [
        (2, "response"), (2, "revisit"), (3, "response"), (4, "revisit"), (5, "revisit"), (6, "response")]
    assert all(r.intact and r.refers_to in (None, 2, 3) for r in rows)
    html = {i: (h or "").encode() for i, _, h in pages}
    for r in rows:
        assert r.payload_digest == b32encode(hashlib.sha1(html[r.page_id]).digest()).decode()
        assert r.payload_bytes == len(html[r.page_id])


def test_long_payloads_travel_in_chunks(tmp_path, spark):
    table = spark.createDataFrame([(1, "u", "ab" * 5000)], "page_id long, url string, html string")
    path = warc.write_archives(warc.captures(table)).first().path
    chunks = list(warc.chunks_in(path, chunk_bytes=3000))
    assert [c["bytes_so_far"] for c in chunks] == [3000, 6000, 9000, 10000]
    assert b"".join(c["chunk"] for c in chunks) == b"ab" * 5000
    assert chunks[0]["digest_so_far"] == b32encode(hashlib.sha1(b"ab" * 1500).digest()).decode()
