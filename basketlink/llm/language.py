"""Language identification with string kernels.

Two texts are alike to the degree that they share character n-grams of one to
four characters; how often an n-gram occurs plays no part. Training compares texts
with a few landmark texts only (the Nyström method) and fits one kernel ridge
regression per language against the rest. Scoring multiplies whole batches of
documents with the fitted matrix.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketlink.llm.text import struct
from basketlink.llm.workers import ship_package

# N-grams are hashed into so many slots.
SLOTS = 1 << 15
ORDERS = 4
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")


def presence(text: str) -> np.ndarray:
    """Which n-gram slots occur in ``text``, as one boolean per slot."""
    found = np.zeros(SLOTS, bool)
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    grams = np.zeros(len(codes), np.uint32)
    for order in range(ORDERS):
        if len(codes) <= order:
            break
        grams = grams[: len(codes) - order] * np.uint32(0x01000193) + codes[order:] + np.uint32(order + 1)
        found[(grams * np.uint32(0x9E3779B1)) >> np.uint32(17)] = True
    return found


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` (slots by languages) turn a text's presence vector, divided by the
    root of its size, into one score per language."""

    languages: list[str]
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Scores between 0 and 1, one row per text and one column per language."""
        features = np.stack([presence(t) for t in texts]).astype(np.float32)
        sizes = np.sqrt(np.maximum(features.sum(axis=1, keepdims=True), 1))
        return np.clip(features @ self.weights / sizes, 0, 1)


def fit(features: np.ndarray, labels: list[str], landmarks: int = 200, ridge: float = 0.01) -> LanguageModel:
    """Fit one-versus-rest kernel ridge regression through Nyström landmarks.

    ``features`` holds presence vectors; the first ``landmarks`` texts of each
    language in turn serve as landmarks.
    """
    names = sorted(set(labels))
    wanted = np.array([[label == n for n in names] for label in labels], np.float64)
    unit = features.astype(np.float64) / np.sqrt(np.maximum(features.sum(axis=1, keepdims=True), 1))
    turn = pd.Series(labels).groupby(labels).cumcount().to_numpy()
    marks = unit[np.argsort(turn, kind="stable")[:landmarks]]
    values, vectors = np.linalg.eigh(marks @ marks.T)
    sound = values > 1e-6 * max(values[-1], 1e-12)
    # Maps kernel values against the landmarks to coordinates of the kernel's feature space.
    to_space = vectors[:, sound] / np.sqrt(values[sound])
    space = unit @ marks.T @ to_space
    inner = space.T @ space + ridge * len(labels) / 100 * np.eye(space.shape[1])
    per_language = np.linalg.solve(inner, space.T @ wanted)
    return LanguageModel(names, (marks.T @ to_space @ per_language).astype(np.float32))


def sample_per_language(docs: DataFrame, per_language: int) -> DataFrame:
    """Up to ``per_language`` documents of each language, chosen by a hash of their id.

    Languages are ranked on ids alone; texts are read for the chosen ones.
    """
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (
        docs.select("doc_id", "lang").withColumn("place", F.row_number().over(order))
        .where(F.col("place") <= per_language).select("doc_id").distinct()
    )
    return docs.join(chosen, "doc_id", "left_semi")


def train(docs: DataFrame, per_language: int = 300, landmarks: int = 200) -> LanguageModel | None:
    """Learn from the labelled rows of ``docs`` (``doc_id``, ``text``, ``lang``).

    At most ``per_language`` documents of each language are used; their presence
    vectors, 4 KB each, are all that reaches Spark's driver. Rows without id, text or
    label are left out. None if nothing is left.
    """

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [np.packbits(presence(t.as_py())).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], ["lang", "bits"])

    ship_package(docs)
    usable = docs.where("doc_id is not null and text is not null and lang is not null")
    sample = sample_per_language(usable.select("doc_id", "text", "lang"), per_language)
    rows = sample.select("lang", "text").mapInArrow(packed, "lang string, bits binary").collect()
    if not rows:
        return None
    rows.sort()
    features = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(features, [r.lang for r in rows], landmarks)


def identify_languages(
    docs: DataFrame, model: LanguageModel | None, text: str = "text", language: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add the most likely language of each whole text and its score (0 to 1).

    Texts that are null or hold no letter, and all texts without a model, get
    ``und`` and score 0. Equal scores go to the language first in the alphabet.
    Columns of the result columns' names are replaced.
    """

    ship_package(docs)
    @F.arrow_udf("language string, score double")
    def identified(texts: pa.Array) -> pa.Array:
        names, scores = [UNKNOWN] * len(texts), [0.0] * len(texts)
        known = [i for i, t in enumerate(texts) if model and t.is_valid and _LETTER.search(t.as_py())]
        for low in range(0, len(known), 256):
            some = known[low : low + 256]
            found = model.scores([texts[i].as_py() for i in some])
            for i, best, top in zip(some, found.argmax(axis=1), found.max(axis=1)):
                names[i], scores[i] = model.languages[best], float(top)
        return struct(language=pa.array(names), score=pa.array(scores))

    rest = [F.col(f"`{c}`") for c in docs.columns if c not in (language, score)]
    found = docs.select(*rest, identified.asNondeterministic()(F.col(f"`{text}`")).alias("_found"))
    return found.select(*rest, F.col("_found.language").alias(language), F.col("_found.score").alias(score))
