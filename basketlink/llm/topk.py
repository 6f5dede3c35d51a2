"""Exact top-k search by inner product, one term after another.

Vectors are kept as postings: for each term (dimension) the rows that have a
weight there. A query adds its own weight times each posting's to a dense array of
scores, one term at a time, until every stored row has its full score. The best k
of a block are selected by partitioning, then the blocks' selections are merged.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlink.llm.workers import ship_package

BLOCK_ROWS = 8192
QUERY_ROWS = 1024


def pack(rows: DataFrame, block_rows: int) -> DataFrame:
    """Rows (``id``, ``weights``) as blocks: ``block``, ``ids`` and ``matrix`` in binary."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, block_rows):
                some = batch.slice(low, block_rows)
                weights = some.column(1)
                widths = np.diff(weights.offsets.to_numpy())
                for width in np.unique(widths):
                    same = np.flatnonzero(widths == width)
                    matrix = weights.take(pa.array(same)).flatten().to_numpy().astype("<i4")
                    ids = some.column(0).take(pa.array(same)).to_numpy().astype("<i8")
                    yield pa.RecordBatch.from_pylist(
                        [{"width": int(width), "ids": ids.tobytes(), "matrix": matrix.tobytes()}],
                        pa.schema([("width", pa.int32()), ("ids", pa.binary()), ("matrix", pa.binary())]),
                    )

    return rows.mapInArrow(packed, "width int, ids binary, matrix binary")


def block_scores(queries: np.ndarray, stored: np.ndarray) -> np.ndarray:
    """Inner products of all ``queries`` with all ``stored`` rows, term by term."""
    scores = np.zeros((len(queries), len(stored)), np.int64)
    for term in range(stored.shape[1]):
        rows = np.flatnonzero(stored[:, term])
        weights = stored[rows, term].astype(np.int64)
        asking = np.flatnonzero(queries[:, term])
        if len(rows) == len(stored):
            for q in asking:
                scores[q] += queries[q, term] * weights
        else:
            for q in asking:
                scores[q, rows] += queries[q, term] * weights
    return scores


def best_of(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> np.ndarray:
    """Places of the ``k`` best scores, ties to smaller ids, without the query's own id."""
    places = np.flatnonzero(ids != own)
    if len(places) > k:
        held = scores[places]
        least = held[np.argpartition(-held, k - 1)[:k]].min()
        places = places[held >= least]
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def top_k(rows: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query.

    Both tables hold ``id`` (long) and ``weights`` (array of int). Returns
    ``query_id``, ``rank``, ``id`` and ``score``; fewer than ``k`` rows where there
    are fewer. Equal scores go to the smaller id. Rows with the query's own id are
    no candidates; repeated rows count once. Vectors of different lengths never meet,
    and rows with a null id or null weights must be removed before.

    Queries and rows meet as blocks. Every block of rows is read by one task per
    block of queries, so no task holds more than one block of each.
    """
    ship_package(rows)
    stored = pack(rows.dropDuplicates(["id"]), BLOCK_ROWS)
    asking = pack(queries.dropDuplicates(["id"]), QUERY_ROWS)
    # Query blocks are numbered, and each block of rows is sent to every number.
    asking = asking.withColumn("part", F.row_number().over(Window.partitionBy("width").orderBy("ids")))
    parts = asking.groupBy("width").agg(F.max("part").alias("parts"))
    stored = stored.join(parts, "width").withColumn("part", F.explode(F.sequence(F.lit(1), "parts"))).drop("parts")
    pairs = stored.join(
        asking.select("width", "part", F.col("ids").alias("query_ids"), F.col("matrix").alias("query_matrix")),
        ["width", "part"],
    )

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, matrix, query_ids, query_matrix, width = (batch.column(c)[i].as_py() for c in range(5))
                ids, query_ids = np.frombuffer(ids, "<i8"), np.frombuffer(query_ids, "<i8")
                matrix = np.frombuffer(matrix, "<i4").reshape(len(ids), width)
                query_matrix = np.frombuffer(query_matrix, "<i4").reshape(len(query_ids), width)
                for low in range(0, len(query_ids), 64):
                    some = query_ids[low : low + 64]
                    scores = block_scores(query_matrix[low : low + 64], matrix)
                    best = [best_of(s, ids, q, k) for s, q in zip(scores, some)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.repeat(some, [len(b) for b in best])),
                            pa.array(ids[np.concatenate(best)]),
                            pa.array(np.concatenate([s[b] for s, b in zip(scores, best)])),
                        ],
                        ["query_id", "id", "score"],
                    )

    # The join gathers all that meet a block of queries; each pair is work for a task of its own.
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = pairs.select("ids", "matrix", "query_ids", "query_matrix", "width").repartition(tasks)
    chosen = spread.mapInArrow(
        scored, "query_id long, id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
