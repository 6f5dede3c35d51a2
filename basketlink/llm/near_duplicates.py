"""Exact similarity join of documents by the Jaccard similarity of their shingles.

The universe of shingles is partitioned by hash. Two sets that are similar enough
differ in few shingles; cut into more segments than that, they must agree on at
least one segment (the pigeonhole principle). So each set is indexed by hashes of
its segments, and only sets that share one are compared. How many segments a set is
cut into depends on its size band. Sets so small that one difference decides are
kept whole and indexed with every one-deletion neighbour instead.

Where many documents share a segment, they are not all paired. First each is
compared with the least of them. Then only those that this left outside the
segment's main component are compared with the others. A pair never compared lies
in one component already, so components are exact.

Texts are read only for pairs whose sketches are close enough. A sketch holds the
parity of the number of shingles in each of its cells. One shingle more or less
changes one parity, so two sketches never differ in more cells than the sets do in
shingles, and no similar pair is lost.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from math import lgamma, log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import small_side
from basketlink.llm.components import connected_components
from basketlink.llm.files import saved
from basketlink.llm.text import words_of
from basketlink.llm.workers import ship_package
from basketlink.sources.sinks import temporary_tables, write_result

_MIX = np.uint64(0x9E3779B97F4A7C15)
_MIX2 = np.uint64(0xC2B2AE3D27D4EB4F)

# Size bands grow by this factor: wider bands need more segments, narrower ones more bands.
BAND_GROWTH = 1.5
# A comparison with an unrelated document costs as much as so many index rows.
COMPARISON_COST = 20
# How likely an unrelated document shares one shingle more, given the others of a segment.
SHARED_SHINGLE = 0.6
# The most words whose hashes a worker remembers.
WORDS_HELD = 100_000
# A sketch has 64 cells in each of so many numbers.
SKETCH = [f"cells_{i}" for i in range(8)]


class WordHashes(dict):
    """64-bit hash per word, remembered within bounds."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > WORDS_HELD:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word)
        return value


_hashes = WordHashes()


def mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * _MIX2
    return values ^ (values >> np.uint64(29))


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """Distinct hashes of the ``size``-word shingles; fewer words make a single one."""
    hashed = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    windows = max(1, len(words) - size + 1) if words else 0
    shingles = np.full(windows, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(words))):
        shingles = shingles * _MIX + hashed[k : k + windows]
    return np.unique(mixed(shingles))


def shingle_set(text: str, size: int) -> frozenset:
    """The shingles themselves."""
    words = words_of(text)
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(zip(*(words[k:] for k in range(size))))


@lru_cache
def bands() -> list[int]:
    """The least set size of each band."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] + 1, int(starts[-1] * BAND_GROWTH)))
    return starts


@lru_cache(maxsize=1000)
def allocation(band: int, percent: int) -> tuple[int, int]:
    """Segments of the sets in a band, and how many of them may be left out; 0 segments
    stand for the whole set with its one-deletion neighbours.

    ``band`` is that of a pair's smaller set, whose size limits the differences. With
    s more segments than needed, s + 1 are sure to agree, so each set may leave out
    its s weakest. That spares it segments that are empty and say nothing.
    """
    low, high = bands()[band], bands()[band + 1] - 1
    differences = high * (100 - percent) // percent
    if differences == 0:
        return 1, 0
    spare = 0
    while spare <= differences:
        segments = differences + 1 + spare
        filled = segments - spare - 1
        ways = lgamma(segments + 1) - lgamma(filled + 1) - lgamma(segments - filled + 1)
        # The chance that a set of the least size fills so few segments.
        if filled == 0 or ways + low * log(filled / segments) < log(1e-7):
            break
        spare += 1
    mean = low / (differences + 1 + spare)
    by_segment = (differences + 1) * (1 + COMPARISON_COST * SHARED_SHINGLE**mean)
    by_deletion = 1 + high + COMPARISON_COST * SHARED_SHINGLE ** (low - 1)
    return (0, 0) if differences == 1 and by_deletion < by_segment else (differences + 1 + spare, spare)


def index_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """The segment hashes under which a set is indexed.

    A set looks for partners in its own band and, as the larger of a pair, in the
    bands below that reach ``percent`` of its size.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.int64)
    keys = []
    least = -(-size * percent // 100)
    for band in range(bisect_right(bands(), least) - 1, bisect_right(bands(), size)):
        segments, spare = allocation(band, percent)
        salt = np.uint64(band + 1) * _MIX
        if segments == 0:
            whole = shingles.sum(dtype=np.uint64)
            keys.append(mixed(np.append(whole - shingles, whole) + salt))
            continue
        owner = ((shingles >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)).astype(np.int64)
        sums = np.zeros(segments, np.uint64)
        np.add.at(sums, owner, shingles)
        hashed = mixed(sums + salt + np.arange(segments, dtype=np.uint64) * _MIX2)
        if spare:
            # The order depends on the segments alone, so equal ones rank alike in every set.
            weakest = np.lexsort((hashed, np.bincount(owner, minlength=segments)))[:spare]
            hashed = np.delete(hashed, weakest)
        keys.append(hashed)
    return np.unique(np.concatenate(keys)).view(np.int64)


def sketch_of(shingles: np.ndarray) -> np.ndarray:
    """Whether each cell holds an odd number of the shingles, as packed bits."""
    cells = 64 * len(SKETCH)
    held = np.bincount((shingles % np.uint64(cells)).astype(np.int64), minlength=cells)
    return np.packbits(held & 1).view(np.int64)


def may_be_similar(one: str, other: str, percent: int) -> Column:
    """False only where the sketches prove two sets less similar than ``percent``.

    ``one`` and ``other`` are the prefixes of their columns. Sets without a sketch pass.
    """
    cells = (F.bit_count(F.col(one + c).bitwiseXOR(F.col(other + c))) for c in SKETCH)
    apart = reduce(Column.__add__, cells)
    both = F.col(f"{one}n_shingles") + F.col(f"{other}n_shingles")
    return F.coalesce(apart * (100 + percent) <= both * (100 - percent), F.lit(True))


def prefixed(rows: DataFrame, prefix: str) -> DataFrame:
    return rows.select(*[F.col(c).alias(prefix + c) for c in rows.columns])


def profiles(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles``, ``digest`` of its words, index ``keys`` and its sketch.

    Of equal texts within one task only the first carries keys.
    """

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met = set()
        for batch in batches:
            sizes, digests, keys, sketches = [], [], [], []
            for text in batch.column(1):
                words = words_of(text.as_py() or "")
                digest = xxhash.xxh3_128_digest(b" ".join(words)) if words else None
                shingles = shingle_hashes(words, size)
                sizes.append(len(shingles))
                digests.append(digest)
                keys.append(index_keys(shingles[:0] if digest in met else shingles, percent))
                sketches.append(sketch_of(shingles))
                met.add(digest)
            ends = np.cumsum([0] + [len(k) for k in keys], dtype=np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))
            cells = np.array(sketches, np.int64).reshape(-1, len(SKETCH)).T
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), lists, *map(pa.array, cells)],
                ["doc_id", "n_shingles", "digest", "keys", *SKETCH],
            )

    found = docs.select("doc_id", "text").mapInArrow(
        profile, "doc_id long, n_shingles long, digest binary, keys array<long>, " + ", ".join(f"{c} long" for c in SKETCH)
    )
    return saved(found, "profiles")


def verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose texts are similar enough, decided on the shingles themselves."""
    pairs = saved(pairs, "close-pairs")
    involved = small_side(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.join(involved, "doc_id", "left_semi").groupBy("doc_id").agg(F.max("text").alias("text"))

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sets = lru_cache(maxsize=16)(lambda text: shingle_set(text, size))
        for batch in batches:
            alike = []
            for one, other in zip(batch.column(2), batch.column(3)):
                one, other = shingle_set(one.as_py(), size), sets(other.as_py())
                shared = len(one & other)
                alike.append(100 * shared >= percent * (len(one) + len(other) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    # The second join leaves the pairs sorted by ``b``, which many of them may share.
    one = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    other = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(compare, "a long, b long")


def near_duplicate_components(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per document ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``percent`` hundredths; a component is named by its smallest
    ``doc_id``. A text with fewer words is one shingle. Null texts and texts without
    words link with nothing. Rows with a null id are left out. Rows that repeat an id
    are one document, whose text is the greatest of theirs.
    """
    ship_package(docs)
    usable = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    known = profiles(usable, shingle_words, percent)

    # Equal texts link to the smallest id among them.
    first = known.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"))
    copies = known.join(first, "digest").where("doc_id != first").select("doc_id", "first")

    # Documents that share a segment with another, and the least document of each segment.
    entries = known.select("doc_id", F.explode("keys").alias("key"))
    group = Window.partitionBy("key")
    least, greatest = F.min("doc_id").over(group), F.max("doc_id").over(group)
    members = saved(
        entries.withColumn("least", least).withColumn("greatest", greatest).where("least != greatest")
        .select("key", "doc_id", "least").distinct(),
        "segment-members",
    )
    # Rows that repeat an id have no sketch, since their texts may differ.
    alone = F.count("*") == 1
    sketches = known.groupBy("doc_id").agg(
        F.max("n_shingles").alias("n_shingles"), *[F.when(alone, F.max(c)).alias(c) for c in SKETCH]
    )

    to_least = members.where("doc_id != least").select(F.col("doc_id").alias("a"), F.col("least").alias("b")).distinct()
    close_to_least = (
        to_least.join(prefixed(sketches, "a_"), F.col("a") == F.col("a_doc_id"))
        .join(prefixed(sketches, "b_"), F.col("b") == F.col("b_doc_id"))
        .where(may_be_similar("a_", "b_", percent)).select("a", "b")
    )
    links = saved(verified(close_to_least, usable, shingle_words, percent).union(copies), "similar-to-least")
    so_far = connected_components(links)

    # What stands outside a segment's largest component is compared with all the others.
    placed = members.join(so_far, F.col("doc_id") == F.col("node"), "left").select(
        "key", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    placed = saved(placed, "placed-members")
    # Long copies share hundreds of segments; of those with the same members, one is enough.
    marks = [F.bit_xor(F.xxhash64("doc_id", F.lit(i))).alias(f"mark_{i}") for i in range(2)]
    counts = placed.groupBy("key", "component").agg(F.count("*").alias("count"), *marks)
    main = counts.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"), F.count("*").alias("components"),
        F.sum("count").alias("members"), *[F.bit_xor(f"mark_{i}").alias(f"mark_{i}") for i in range(2)],
    )
    split = main.where("components > 1").groupBy("main", "members", "mark_0", "mark_1").agg(F.min("key").alias("key"))
    split = split.select("key", "main")
    divided = saved(placed.join(split, "key").join(sketches, "doc_id"), "divided-segments")
    outside = prefixed(divided.where("component != main").drop("main"), "other_")
    among = (F.col("key") == F.col("other_key")) & (F.col("component") != F.col("other_component"))
    open_pairs = (
        divided.join(outside, among & may_be_similar("", "other_", percent))
        .select(F.greatest("doc_id", "other_doc_id").alias("a"), F.least("doc_id", "other_doc_id").alias("b")).distinct()
        .join(to_least, ["a", "b"], "left_anti")
    )
    more = verified(open_pairs, usable, shingle_words, percent)
    components = connected_components(links.union(more))
    sizes = known.groupBy("doc_id").agg(F.max("n_shingles").alias("n_shingles"))
    return sizes.join(components, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each component, that with the smallest id.

    Rows with a null id are kept. Rows that repeat an id stay or go together.
    """
    # The search leaves nothing but the ids to drop, as its tables are as large as the texts.
    with temporary_tables(docs.sparkSession):
        found = near_duplicate_components(docs, shingle_words, percent)
        surplus = write_result(found.where("doc_id != component_id").select("doc_id"), "surplus-documents")
    return docs.join(small_side(surplus), "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in docs.columns])
