"""Group spelling variants: words one edit apart, each led to its commonest form.

One inserted, deleted or replaced letter changes a word's letter counts by one or two
in all. So words are points, their letter counts the coordinates, and k-d trees find
the few words near enough, one tree for the words of each length. Their letters in
order then decide. The upper levels of the trees cut the vocabulary into cells that
tasks search apart; the lower levels are built within each task.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.llm.files import saved
from basketlink.llm.workers import ship_package

# Letters of Western European languages. A-Z are lower-cased before.
RUN = re.compile("[a-z\xc0-\xff]+")
MIN_CHARS = 5
MIN_COUNT = 3
# A form must be so many times as common as its variant.
DOMINANCE = 2

# Letters share this many counts; sharing never moves words further apart.
COUNTS = 32
# The upper levels are cut by a sample of so many words, into cells of about so many.
SAMPLE_WORDS = 100_000
CELL_WORDS = 20_000
LEAF_WORDS = 32
# A task gives its counts away when it holds so many distinct words.
HELD_WORDS = 300_000


def word_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each ``word`` occurs in all texts, as ``n``.

    Words are runs of letters with a-z for A-Z. Null texts have none.
    """
    ship_package(docs)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()

        def given() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"]
            )

        for batch in batches:
            for value in batch.column(0):
                held.update(RUN.findall((value.as_py() or "").encode().lower().decode()))
                if len(held) > HELD_WORDS:
                    yield given()
                    held.clear()
        yield given()

    counted = docs.select(F.col(f"`{text}`")).mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def letters_of(words: list[str], length: int) -> np.ndarray:
    """The code points of words of one length, one row each."""
    return np.array(words, f"<U{length}").view(np.uint32).reshape(len(words), length)


def letter_counts(letters: np.ndarray) -> np.ndarray:
    counts = np.zeros((len(letters), COUNTS), np.int16)
    for column in letters.T:
        counts[np.arange(len(letters)), column % COUNTS] += 1
    return counts


def cut(points: np.ndarray) -> tuple[int, int] | None:
    """The dimension and value at which to halve ``points``: up to it, and beyond. None for equal points."""
    low, high = points.min(axis=0), points.max(axis=0)
    if (low == high).all():
        return None
    dimension = int(np.argmax(points.var(axis=0)))
    return dimension, int(min(np.median(points[:, dimension]), high[dimension] - 1))


class Cells:
    """The upper levels of one length's tree, which name the cell of every point."""

    def __init__(self, points: np.ndarray, words_per_point: float, name: str):
        self.name = name
        self.split = cut(points) if len(points) * words_per_point > CELL_WORDS and len(points) > 1 else None
        if self.split:
            dimension, value = self.split
            below = points[:, dimension] <= value
            self.parts = [Cells(points[side], words_per_point, name + end) for side, end in ((below, "0"), (~below, "1"))]

    def within(self, points: np.ndarray, radius: int) -> Iterator[tuple[str, np.ndarray]]:
        """Each cell with the places of the points at most ``radius`` away from it."""
        yield from self._within(points, np.arange(len(points)), np.zeros(points.shape, np.int16), radius)

    def _within(
        self, points: np.ndarray, places: np.ndarray, gaps: np.ndarray, radius: int
    ) -> Iterator[tuple[str, np.ndarray]]:
        if not self.split:
            yield self.name, places
            return
        dimension, value = self.split
        at = points[places, dimension]
        for part, gap in zip(self.parts, (at - value, value + 1 - at)):
            wider = gaps.copy()
            wider[:, dimension] = np.maximum(wider[:, dimension], gap)
            near = wider.sum(axis=1) <= radius
            if near.any():
                yield from part._within(points, places[near], wider[near], radius)


def leaves_near(points: np.ndarray, asking: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of few ``points`` each, with those of ``asking`` within ``radius`` of the box around them."""
    open_boxes = [(np.arange(len(points)), np.arange(len(asking)))]
    while open_boxes:
        inside, near = open_boxes.pop()
        some, low, high = points[inside], points[inside].min(axis=0), points[inside].max(axis=0)
        ask = asking[near]
        near = near[(np.maximum(low - ask, 0) + np.maximum(ask - high, 0)).sum(axis=1) <= radius]
        if not len(near):
            continue
        split = cut(some) if len(inside) > LEAF_WORDS else None
        if split is None:
            yield inside, near
        else:
            below = some[:, split[0]] <= split[1]
            open_boxes += [(inside[below], near), (inside[~below], near)]


def one_edit_apart(shorter: np.ndarray, longer: np.ndarray) -> np.ndarray:
    """Which words of ``shorter`` (rows) and ``longer`` (columns) differ by exactly one edit.

    The lengths are equal, or differ by one.
    """
    length = shorter.shape[1]
    same = shorter[:, None] == longer[None, :, :length]
    if longer.shape[1] == length:
        return same.sum(axis=2) == length - 1
    # All letters before the added one stay in place, and all after it move up by one.
    moved = shorter[:, None] == longer[None, :, 1:]
    before = np.logical_and.accumulate(same, axis=2).sum(axis=2)
    after = np.logical_and.accumulate(moved[:, :, ::-1], axis=2).sum(axis=2)
    return before + after >= length


def cells_of_lengths(words: DataFrame) -> dict[int, Cells]:
    """The upper levels of all trees, cut by a sample of the words."""
    totals = {r.length: r["count"] for r in words.groupBy("length").count().collect()}
    sample: dict[int, list[str]] = {length: [] for length in totals}
    every = F.lit(-(-max(1, sum(totals.values())) // SAMPLE_WORDS))
    for row in words.select("word", "length").where(F.pmod(F.xxhash64("word"), every) == 0).collect():
        sample[row.length].append(row.word)
    return {
        length: Cells(letter_counts(letters_of(some, length)), totals[length] / max(1, len(some)), f"{length}:")
        for length, some in sample.items()
    }


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``near`` that are one edit apart, with ``near_n``; both directions.

    ``words`` has distinct ``word``, its ``length`` and ``n``.
    """
    cells = cells_of_lengths(words)

    def placed(asking: bool):
        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lengths = batch.column(1).to_numpy()
                for length in np.unique(lengths):
                    same = batch.filter(pa.array(lengths == length))
                    points = letter_counts(letters_of(same.column(0).to_pylist(), length))
                    # Words ask in the tree of their own length and in that of the next.
                    trees = [(length, 2), (length + 1, 1)] if asking else [(length, 0)]
                    for tree, radius in trees:
                        for name, places in cells[tree].within(points, radius) if tree in cells else ():
                            some = same.take(pa.array(places))
                            yield pa.RecordBatch.from_arrays(
                                [pa.array([name] * len(places)), *some.columns], ["cell", "word", "length", "n"]
                            )

        return saved(
            words.select("word", "length", "n").mapInArrow(place, "cell string, word string, length int, n long"),
            "asking-words" if asking else "placed-words",
        )

    # Equal letter counts cannot be cut apart, so large cells are dealt out by hash.
    def dealt(rows: DataFrame, part: str, other: str) -> DataFrame:
        return rows.join(parts, "cell").withColumn(part, F.pmod(F.xxhash64("word"), part)).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1))
        )

    stored, asking = placed(False), placed(True)
    parts = stored.groupBy("cell").agg(F.ceil(F.count("*") / (2 * CELL_WORDS)).alias("part")).join(
        asking.groupBy("cell").agg(F.ceil(F.count("*") / (4 * CELL_WORDS)).alias("asking_part")), "cell"
    )
    keys = ["cell", "part", "asking_part"]

    def search(stored: pa.Table, asking: pa.Table) -> pa.Table:
        pairs = []
        if stored.num_rows and asking.num_rows:
            length = stored["length"][0].as_py()
            names, counts = np.array(stored["word"].to_pylist(), object), stored["n"].to_numpy()
            letters = letters_of(names.tolist(), length)
            points = letter_counts(letters)
            for shorter, radius in ((length, 2), (length - 1, 1)):
                some = asking.filter(pa.compute.equal(asking["length"], shorter))
                if not some.num_rows:
                    continue
                own_names, own_counts = np.array(some["word"].to_pylist(), object), some["n"].to_numpy()
                own_letters = letters_of(own_names.tolist(), shorter)
                for inside, near in leaves_near(points, letter_counts(own_letters), radius):
                    for low in range(0, len(near), 4096):
                        one, other = np.nonzero(one_edit_apart(own_letters[near[low : low + 4096]], letters[inside]))
                        one, other = near[low : low + 4096][one], inside[other]
                        pairs.append((own_names[one], names[other], counts[other]))
                        if shorter < length:
                            pairs.append((names[other], own_names[one], own_counts[one]))
        found = [np.concatenate(column) for column in zip(*pairs)] if pairs else [[]] * 3
        return pa.table({"word": pa.array(found[0], pa.string()), "near": pa.array(found[1], pa.string()),
                         "near_n": pa.array(found[2], pa.int64())})

    grouped = dealt(stored, "part", "asking_part").groupBy(*keys)
    return grouped.cogroup(dealt(asking, "asking_part", "part").groupBy(*keys)).applyInArrow(
        search, "word string, near string, near_n long"
    )


def roots_of(forms: DataFrame) -> DataFrame:
    """Per ``word`` the last word reached by following ``form``; a word without a form is its own root.

    Every round doubles the steps that are taken, each saved to the shared folder.
    """
    now = saved(forms.select("word", F.coalesce("form", "word").alias("root")), "roots")
    while True:
        onward = now.where("word != root").select(F.col("word").alias("root"), F.col("root").alias("further"))
        if onward.isEmpty():
            return now
        moved = now.join(onward, "root", "left")
        following = saved(moved.select("word", F.coalesce("further", "root").alias("root"), "further"), "roots")
        now = following.select("word", "root")
        if following.where("further is not null").isEmpty():
            return now


def spelling_variants(
    words: DataFrame, min_chars: int = MIN_CHARS, min_count: int = MIN_COUNT, dominance: int = DOMINANCE
) -> DataFrame:
    """Per word its commonest near word, where that is much commoner, and the word at the end of such steps.

    ``words`` has ``word`` and ``n``, its number of occurrences. Words of at least
    ``min_chars`` characters and ``min_count`` occurrences are compared. Returns ``word``,
    ``form`` (the near word with the greatest ``n``, ties to the least word, if it occurs
    ``dominance`` times as often; else null), ``root``, ``n``, ``n_near`` and ``form_n``.
    Null words are left out, rows that repeat a word add up, and an empty table gives an
    empty one. Further columns do not matter.
    """
    ship_package(words)
    length = F.length("word")
    counted = words.where(length >= min_chars).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
    usable = saved(counted.where(F.col("n") >= min_count).select("word", length.alias("length"), "n"), "words")
    first = F.min(F.struct((-F.col("near_n")).alias("rarity"), "near")).alias("first")
    best = near_words(usable).groupBy("word").agg(F.count("*").alias("n_near"), first).select(
        "word", "n_near", "first.near", (-F.col("first.rarity")).alias("near_n")
    )
    common = F.col("near_n") >= dominance * F.col("n")
    forms = saved(
        usable.join(best, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("near")).alias("form"), F.when(common, F.col("near_n")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(roots_of(forms), "word").select("word", "form", "root", "n", "n_near", "form_n")
