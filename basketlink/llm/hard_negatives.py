"""Hard negatives: rows of another label that score almost as high as a positive.

Candidates are sorted along a Hilbert curve and stored as Parquet blocks of near
vectors, each with a zone map, the least and greatest weight per dimension. From a
zone map follows an interval that holds the inner products of an anchor with the
whole block. Only blocks whose interval reaches into what an anchor looks for are
read for it: first those that may hold its best positives, then those that may hold
scores in the windows below these positives.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlink.functions.joins import small_side
from basketlink.llm.files import saved
from basketlink.llm.hilbert import hilbert_keys
from basketlink.llm.topk import best_of
from basketlink.llm.workers import ship_package

BLOCK_ROWS = 1024
ANCHOR_ROWS = 256
# Zone maps that are compared with a block of anchors at once.
MAPS = 1024

# The curve runs through the dimensions that vary most, each cut into 2 ** KEY_BITS steps.
KEY_DIMENSIONS = 9
KEY_BITS = 7

_BLOCK = "width int, label long, block long, ids binary, matrix binary, low binary, high binary"


def curve_place(rows: DataFrame) -> Column:
    """Where the row's ``weights`` lie on a Hilbert curve through the most varied dimensions."""
    spread = (
        rows.select(F.posexplode("weights").alias("dimension", "weight")).groupBy("dimension")
        .agg(F.min("weight").alias("low"), F.max("weight").alias("high"), F.var_pop("weight").alias("variance"))
        .orderBy(F.desc("variance"), "dimension").limit(KEY_DIMENSIONS).collect()
    )
    if not spread:
        return F.lit(0).cast("long")

    @F.arrow_udf("long")
    def place(steps: pa.Array) -> pa.Array:
        return pa.array(hilbert_keys(steps.flatten().to_numpy().reshape(len(steps), -1), KEY_BITS))

    steps = [
        F.floor((F.coalesce(F.get("weights", F.lit(d.dimension)), F.lit(d.low)).cast("long") - d.low)
                * (1 << KEY_BITS) / (d.high - d.low + 1)).cast("int")
        for d in spread
    ]
    return place(F.array(*steps))


def blocks_of(rows: DataFrame, block_rows: int, name: str) -> DataFrame:
    """``rows`` in curve order as saved blocks of one label and width, named by their first id."""

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, labels = (batch.column(c).to_numpy() for c in (0, 1))
            weights = batch.column(2)
            widths = np.diff(weights.offsets.to_numpy())
            cuts = np.flatnonzero((np.diff(labels) != 0) | (np.diff(widths) != 0)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(ids)]):
                for low in range(start, end, block_rows):
                    some = slice(low, min(low + block_rows, end))
                    matrix = weights[some].flatten().to_numpy().astype("<i4").reshape(-1, widths[low])
                    yield pa.RecordBatch.from_pylist([{
                        "width": int(widths[low]), "label": int(labels[low]), "block": int(ids[low]),
                        "ids": ids[some].astype("<i8").tobytes(), "matrix": matrix.tobytes(),
                        "low": matrix.min(axis=0).tobytes(), "high": matrix.max(axis=0).tobytes(),
                    }], pa.schema([("width", pa.int32()), ("label", pa.int64()), ("block", pa.int64()),
                                   *[(c, pa.binary()) for c in ("ids", "matrix", "low", "high")]]))

    ordered = rows.orderBy("label", F.size("weights"), "place", "id").select("id", "label", "weights")
    return saved(ordered.mapInArrow(packed, _BLOCK), name)


def zone_maps(blocks: DataFrame) -> DataFrame:
    """The blocks' zone maps, many to a row. Reads no vectors."""

    def gathered(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for width in batch.column(0).unique().to_pylist():
                same = batch.filter(pa.compute.equal(batch.column(0), width))
                for low in range(0, same.num_rows, MAPS):
                    labels, names, sizes, lows, highs = (same.column(c)[low : low + MAPS].to_pylist() for c in range(1, 6))
                    yield pa.RecordBatch.from_pylist([{
                        "width": width, "labels": labels, "blocks": names, "sizes": sizes,
                        "lows": b"".join(lows), "highs": b"".join(highs),
                    }], pa.schema([("width", pa.int32()), *[(c, pa.list_(pa.int64())) for c in ("labels", "blocks", "sizes")],
                                   ("lows", pa.binary()), ("highs", pa.binary())]))

    sizes = (F.octet_length("ids") / 8).cast("long")
    return blocks.select("width", "label", "block", sizes.alias("size"), "low", "high").mapInArrow(
        gathered, "width int, labels array<long>, blocks array<long>, sizes array<long>, lows binary, highs binary"
    )


def matrix_of(packed: bytes, width: int) -> np.ndarray:
    return np.frombuffer(packed, "<i4").reshape(-1, width)


def products(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products of all anchors with all rows."""
    largest = [float(np.abs(x.astype(np.int64)).max(initial=0)) for x in (anchors, rows)]
    # Doubles hold these sums exactly and multiply faster.
    kind = np.float64 if largest[0] * largest[1] * anchors.shape[1] < 2**53 else np.int64
    return (anchors.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def intervals(anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of each anchor's inner products with any row of each block."""
    above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
    return products(above, lows) + products(below, highs), products(above, highs) + products(below, lows)


def sure_score(least: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
    """Per anchor a score that at least ``rows`` rows reach, given each block's least score.

    ``sizes`` counts each block's rows and may be zero where they do not count.
    """
    order = np.argsort(-least, axis=1)
    reached = np.cumsum(np.take_along_axis(np.broadcast_to(sizes, least.shape), order, 1), axis=1) >= rows
    sure = np.take_along_axis(least, order, 1)[np.arange(len(least)), reached.argmax(axis=1)]
    return np.where(reached.any(axis=1), sure, np.iinfo(np.int64).min)


class Windows:
    """The scores that a block's anchors look for below each of their positives."""

    def __init__(self, ids: np.ndarray, found: list[dict], least_percent: int):
        self.least_percent = least_percent
        place = {int(i): k for k, i in enumerate(ids)}
        self.anchor = np.array([place[w["anchor_id"]] for w in found], np.int64)
        self.positive = [w["positive_id"] for w in found]
        self.top = np.array([w["positive_score"] for w in found], np.int64)

    def holds(self, window: int | slice, scores: np.ndarray) -> np.ndarray:
        top = self.top[window] if isinstance(window, int) else self.top[window, None]
        return (100 * scores >= self.least_percent * top) & (scores <= top)

    def blocks(self, low: np.ndarray, high: np.ndarray, sizes: np.ndarray, rows: int) -> np.ndarray:
        """Which blocks each window must read, to find its ``rows`` highest scores."""
        low, high = low[self.anchor], high[self.anchor]
        within = self.holds(slice(None), low) & self.holds(slice(None), high)
        sure = sure_score(low, np.where(within, sizes, 0), rows)
        reaches = (100 * high >= self.least_percent * self.top[:, None]) & (low <= self.top[:, None])
        return reaches & (high >= sure[:, None]) & (sizes > 0)


def blocks_to_read(asking: DataFrame, maps: DataFrame, positives: int, negatives: int, least_percent: int) -> DataFrame:
    """Pairs ``asking``, ``block`` with the places of the ``anchors`` that must read the block.

    ``asking`` holds blocks of anchors. Where it has ``windows``, blocks of other labels
    are chosen for them, else blocks of the same label for the best positives.
    """
    windowed = "windows" in asking.columns

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(lambda i: batch.slice(i, 1).to_pylist()[0], range(batch.num_rows)):
                width = row["width"]
                anchors, lows, highs = (matrix_of(row[c], width) for c in ("matrix", "lows", "highs"))
                same = np.array(row["labels"]) == row["label"]
                low, high = intervals(anchors, lows, highs)
                if windowed:
                    windows = Windows(np.frombuffer(row["ids"], "<i8"), row["windows"], least_percent)
                    chosen = windows.blocks(low, high, np.where(same, 0, row["sizes"]), negatives)
                    wanted = np.zeros(low.shape, bool)
                    np.logical_or.at(wanted, windows.anchor, chosen)
                else:
                    # An anchor is a row of its own label, too.
                    sure = sure_score(low, np.where(same, row["sizes"], 0), positives + 1)
                    wanted = same & (high >= sure[:, None])
                yield pa.RecordBatch.from_pylist(
                    [{"asking": row["asking"], "block": row["blocks"][b], "anchors": np.flatnonzero(wanted[:, b]).tolist()}
                     for b in np.flatnonzero(wanted.any(axis=0))],
                    pa.schema([("asking", pa.int64()), ("block", pa.int64()), ("anchors", pa.list_(pa.int32()))]),
                )

    # Anchors are few, so their blocks' names travel to the zone maps and not the other way round.
    names = small_side(asking.select("width", "asking"))
    pairs = maps.join(names, "width").join(asking.drop("width"), "asking")
    return saved(pairs.mapInArrow(choose, "asking long, block long, anchors array<int>"), "blocks-to-read")


def read_blocks(chosen: DataFrame, asking: DataFrame, blocks: DataFrame, rows: int, least_percent: int) -> DataFrame:
    """The ``rows`` best scores that each block has for each anchor, or for each of its windows."""
    windowed = "windows" in asking.columns

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in map(lambda i: batch.slice(i, 1).to_pylist()[0], range(batch.num_rows)):
                asked = np.frombuffer(row["ids"], "<i8")
                ids = np.frombuffer(row["block_ids"], "<i8")
                anchors = np.array(row["anchors"])
                scores = products(matrix_of(row["matrix"], row["width"])[anchors], matrix_of(row["block_matrix"], row["width"]))
                found = []
                if windowed:
                    windows = Windows(asked, row["windows"], least_percent)
                    place = {a: k for k, a in enumerate(anchors.tolist())}
                    for w, anchor in enumerate(windows.anchor.tolist()):
                        if anchor in place:
                            held = np.flatnonzero(windows.holds(w, scores[place[anchor]]))
                            some = scores[place[anchor], held]
                            best = best_of(some, ids[held], -1, rows) if len(held) else []
                            found += [(asked[anchor], windows.positive[w], windows.top[w], ids[held[b]], some[b]) for b in best]
                else:
                    for anchor, own in zip(anchors, scores):
                        found += [(asked[anchor], None, None, ids[b], own[b]) for b in best_of(own, ids, asked[anchor], rows)]
                columns = [*zip(*found)] if found else [[]] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["asking"]] * len(found), pa.int64()), *[pa.array(c, pa.int64()) for c in columns]],
                    ["asking", "anchor_id", "positive_id", "positive_score", "id", "score"],
                )

    stored = blocks.select("block", F.col("ids").alias("block_ids"), F.col("matrix").alias("block_matrix"))
    # Few and small rows can mean much work, so they are dealt out before the vectors join them.
    tasks = int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = chosen.repartition(tasks, "block").join(asking, "asking").join(stored, "block")
    return pairs.mapInArrow(
        scored, "asking long, anchor_id long, positive_id long, positive_score long, id long, score long"
    )


def best_scores(found: DataFrame, by: list[str], rows: int) -> DataFrame:
    order = Window.partitionBy(*by).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= rows)


def mine_hard_negatives(
    rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """The hardest negatives for each anchor and each of its best positives.

    ``rows`` has ``id`` (long), ``label`` (integer) and ``weights`` (array of int);
    ``anchors`` says which of them ask. An anchor's positives are the ``positives`` other
    rows of its label with the highest inner products. Its negatives for one of them are
    the ``negatives`` highest-scoring rows of other labels that reach ``least_percent``
    of the positive's score and do not exceed it. Equal scores go to the smaller id.
    Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``
    and ``negative_score``.

    Rows with a null in any of the three columns or an empty vector take no part. Of rows that repeat an id
    the least counts. Vectors of different lengths never meet. An empty table, and
    anchors without a positive or a negative, give no rows. Further columns of ``rows``
    do not matter.
    """
    ship_package(rows)
    sound = rows.where("id is not null and label is not null and size(weights) > 0").where(
        F.forall("weights", lambda x: x.isNotNull())
    )
    asks = F.coalesce(anchors, F.lit(False)).alias("asks")
    given = sound.select("id", F.col("label").cast("long").alias("label"), "weights", asks)
    single = given.groupBy("id").agg(F.min(F.struct("label", "weights", "asks")).alias("row")).select("id", "row.*")
    kept = saved(single, "vectors")
    placed = kept.withColumn("place", curve_place(kept))
    blocks = blocks_of(placed, BLOCK_ROWS, "vector-blocks")
    asking = blocks_of(placed.where("asks"), ANCHOR_ROWS, "anchor-blocks").drop("low", "high")
    asking = asking.withColumnRenamed("block", "asking")
    maps = zone_maps(blocks)

    near = blocks_to_read(asking, maps, positives, negatives, least_percent)
    alike = best_scores(read_blocks(near, asking, blocks, positives, least_percent), ["anchor_id"], positives)
    # Few per anchor, so few per block of anchors.
    window = F.struct("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = saved(alike.groupBy("asking").agg(F.collect_list(window).alias("windows")), "windows")

    looking = asking.join(windows, "asking")
    below = blocks_to_read(looking, maps, positives, negatives, least_percent)
    unlike = read_blocks(below, looking, blocks, negatives, least_percent)
    return best_scores(unlike, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
