"""Remove lines that many documents share.

Most lines of a corpus occur once, so they should not travel. A first pass notes
each line's hash in two Bloom filters: one for hashes seen once, one for those seen
again. Only lines that the second filter suspects are then shuffled, where exact
counting confirms them and chooses the document that keeps its copy.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.columns import restored, set_aside
from basketlink.llm.files import saved
from basketlink.llm.text import struct
from basketlink.llm.workers import ship_package

MIN_CHARS = 20
MIN_DOCUMENTS = 3

# Filter bits per line and the most that a filter may take. A fuller filter suspects
# more lines, which costs shuffling and changes no result.
BITS_PER_LINE = 16
LARGEST_FILTER = 64 << 20
PROBES = 3
SLICE = 1 << 16


def line_key(line: bytes) -> bytes | None:
    """128-bit hash of the line without outer white space and with a-z for A-Z.

    None for keys of fewer than ``MIN_CHARS`` characters.
    """
    key = line.strip().lower()
    if len(key) < MIN_CHARS or (len(key) < 4 * MIN_CHARS and len(key.decode(errors="replace")) < MIN_CHARS):
        return None
    return xxhash.xxh3_128_digest(key)


def keys_of(text: str | None) -> set[bytes]:
    """The distinct line keys of a text."""
    keys = set(map(line_key, (text or "").encode().split(b"\n")))
    keys.discard(None)
    return keys


class Seen:
    """The two filters, as packed bits."""

    def __init__(self, size: int):
        self.size = size
        self.once = np.zeros(size, np.uint8)
        self.again = np.zeros(size, np.uint8)

    @staticmethod
    def probes(keys: list[bytes], size: int) -> np.ndarray:
        """The bits of each key, one row per probe."""
        halves = np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2)
        steps = np.arange(PROBES, dtype=np.uint64)[:, None]
        return ((halves[:, 0] + steps * (halves[:, 1] | np.uint64(1))) % np.uint64(8 * size)).astype(np.int64)

    @staticmethod
    def holds(bits: np.ndarray, probes: np.ndarray) -> np.ndarray:
        return (bits[probes >> 3] >> (probes & 7) & 1).all(axis=0)

    @staticmethod
    def put(bits: np.ndarray, probes: np.ndarray) -> None:
        np.bitwise_or.at(bits, probes.ravel() >> 3, (1 << (probes.ravel() & 7)).astype(np.uint8))

    def add(self, keys: list[bytes]) -> None:
        """Note keys, one for each document that holds them."""
        if not keys:
            return
        distinct, counts = np.unique(np.array(keys, "V16"), return_counts=True)
        probes = self.probes([k.tobytes() for k in distinct], self.size)
        self.put(self.again, probes[:, (counts > 1) | self.holds(self.once, probes)])
        self.put(self.once, probes)


def merge_slices(slices: pd.DataFrame) -> pd.DataFrame:
    """One slice of the second filter from all tasks' slices of both.

    A hash that two tasks saw once each has its bits in both of their first filters.
    """
    once, again = np.zeros(SLICE, np.uint8), np.zeros(SLICE, np.uint8)
    for first, second in zip(slices["once"], slices["again"]):
        first = np.frombuffer(zlib.decompress(first), np.uint8)
        again |= np.frombuffer(zlib.decompress(second), np.uint8) | (once & first)
        once |= first
    return pd.DataFrame({"slice": slices["slice"].iloc[:1], "again": [zlib.compress(again.tobytes(), 1)]})


def repeated_filter(docs: DataFrame, text: str) -> np.ndarray:
    """A Bloom filter of the line keys that at least two documents hold."""
    breaks = F.length(text) - F.length(F.translate(text, "\n", ""))
    lines = docs.agg(F.sum(breaks + 1)).first()[0] or 0
    slices = -(-min(LARGEST_FILTER, lines * BITS_PER_LINE // 8 + 1) // SLICE)

    def note(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Seen(slices * SLICE)
        for batch in batches:
            seen.add([k for t in batch.column(0) for k in keys_of(t.as_py())])
        for k in range(slices):
            part = slice(k * SLICE, (k + 1) * SLICE)
            if seen.once[part].any():
                bits = [[zlib.compress(b[part].tobytes(), 1)] for b in (seen.once, seen.again)]
                yield pa.RecordBatch.from_arrays([pa.array([k]), *map(pa.array, bits)], ["slice", "once", "again"])

    noted = docs.select(text).mapInArrow(note, "slice long, once binary, again binary")
    again = np.zeros(slices * SLICE, np.uint8)
    for row in noted.groupBy("slice").applyInPandas(merge_slices, "slice long, again binary").toLocalIterator():
        again[row.slice * SLICE : (row.slice + 1) * SLICE] = np.frombuffer(zlib.decompress(row.again), np.uint8)
    return again


def suspected_lines(docs: DataFrame, id_column: str, text: str) -> DataFrame:
    """Line keys (``_key``) that may occur in several documents, once per row that holds them.

    They are saved, so that the filter leaves the executors at once.
    """
    repeated = docs.sparkSession.sparkContext.broadcast(repeated_filter(docs, text))

    def suspect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = [sorted(keys_of(t.as_py())) for t in batch.column(1)]
            keys = [k for ks in held for k in ks]
            if keys:
                owners = np.repeat(np.arange(len(held)), [len(ks) for ks in held])
                found = Seen.holds(repeated.value, Seen.probes(keys, len(repeated.value)))
                some = pa.array(np.flatnonzero(found))
                ids = batch.column(0).take(pa.array(owners[found]))
                yield pa.RecordBatch.from_arrays([ids, pa.array(keys, pa.binary()).take(some)], ["_id", "_key"])

    kind = docs.schema[id_column].dataType.simpleString()
    suspects = docs.select(F.col(f"`{id_column}`"), F.col(f"`{text}`")).mapInArrow(suspect, f"_id {kind}, _key binary")
    found = saved(suspects, "suspected-lines")
    repeated.destroy()
    return found


_RESULTS = ("kept_text", "n_lines", "n_dropped")


def drop_shared_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, id_column: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Add ``kept_text``, ``n_lines`` (before) and ``n_dropped``.

    Lines whose key is found under at least ``min_documents`` ids stay only in the
    document with the largest id that holds it; all its copies within that document
    stay. Null and empty texts are one empty line. Rows that repeat an id are treated
    alike. Rows with a null id do not count towards ``min_documents`` and lose lines to
    any document with an id. Columns of the result columns' names are replaced.
    """
    ship_package(docs)
    suspects = suspected_lines(docs, id_column, text)
    shared = (
        suspects.groupBy("_key").agg(F.count_distinct("_id").alias("_documents"), F.max("_id").alias("_keeper"))
        .where(F.col("_documents") >= min_documents)
    )
    losses = (
        suspects.join(shared, "_key").where(~F.col("_id").eqNullSafe(F.col("_keeper")))
        .groupBy("_id").agg(F.collect_set("_key").alias("_lost"))
    )

    @F.arrow_udf("kept_text string, n_lines long, n_dropped long")
    def without(texts: pa.Array, lost: pa.Array) -> pa.Array:
        kept, lines, dropped = [], [], []
        for text, keys in zip(texts.to_pylist(), lost):
            text = text or ""
            count = text.count("\n") + 1
            gone = set(keys.as_py() or ())
            if gone:
                rest = [x for x in text.encode().split(b"\n") if line_key(x) not in gone]
                text = b"\n".join(rest).decode()
            kept.append(text)
            lines.append(count)
            dropped.append(count - len(rest) if gone else 0)
        return struct(kept_text=pa.array(kept, pa.string()), n_lines=pa.array(lines), n_dropped=pa.array(dropped))

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in _RESULTS]
    joined = docs.join(losses, F.col(f"`{id_column}`").eqNullSafe(F.col("_id")), "left")
    return joined.select(*rest, without.asNondeterministic()(F.col(f"`{text}`"), "_lost").alias("_kept")).select(
        *rest, "_kept.*"
    )


def dedup_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that other documents keep; same columns.

    ``n_chars``, where present, is brought in line with the new text; all other columns
    stay as they are, whatever their names. Null texts become empty, rows that repeat an
    id are treated alike, and an empty table stays empty.
    """
    kept = drop_shared_lines(set_aside(docs, doc_id="doc_id", text="text"), min_documents)
    known = {"doc_id": F.col("doc_id"), "text": F.col("kept_text")}
    if "n_chars" in docs.columns:
        known["n_chars"] = F.length("kept_text").cast("long")
    return restored(kept, docs.columns, known)
