"""Mix document sources to target weights by Poisson replication.

Each document is repeated a random number of times. The number follows a Poisson
distribution whose mean is the rate at which its source must be repeated (or
thinned) to reach its target share, and is found by inverting the distribution at
a number that is hashed from the document and a seed. The copies are then
shuffled across the whole corpus. Everything runs in Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketlink.functions.joins import small_side
from basketlink.llm.columns import restored, set_aside
from basketlink.llm.files import saved

# Means beyond this are drawn as a sum of parts, so that no probability vanishes.
LARGEST_MEAN = 500.0


def repetition_rates(docs: DataFrame, weights: Mapping[str, float], others: float) -> DataFrame:
    """Per ``rated_source``, the mean number of copies of each of its documents as ``rate``.

    The mix keeps the corpus's size in characters. ``weights`` gives sources their
    relative weights, ``others`` is the weight of each source not named there.
    """
    named = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else None
    weight = F.coalesce(named[F.col("rated_source")], F.lit(float(others))) if weights else F.lit(float(others))
    sizes = docs.groupBy(F.col("source").alias("rated_source")).agg(F.sum(F.length("text")).alias("size"))
    # Finding the sizes reads all texts, so it is done once.
    sizes = saved(sizes.where("size > 0").withColumn("weight", weight), "source-sizes")
    total = sizes.agg(F.sum("size").alias("size"), F.sum("weight").alias("weight")).first()
    share = F.col("weight") / F.lit(total.weight or 1.0)
    return sizes.select("rated_source", (share * F.lit(total.size or 0) / F.col("size")).alias("rate"))


def poisson_count(mean: Column, uniform: Column) -> Column:
    """The count at which a Poisson distribution with ``mean`` first exceeds ``uniform``."""
    # Far enough into the tail that no double below 1 lies beyond.
    last = F.ceil(mean + 9 * F.sqrt(mean) + 40).cast("int")
    none = F.exp(-mean)
    start = F.struct(none.alias("chance"), none.alias("reached"), F.lit(0).alias("count"))

    def step(state: Column, k: Column) -> Column:
        chance = state["chance"] * mean / k
        return F.struct(
            chance.alias("chance"),
            (state["reached"] + chance).alias("reached"),
            (state["count"] + (state["reached"] <= uniform).cast("int")).alias("count"),
        )

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda state: state["count"])


def mix_sources(
    docs: DataFrame, weights: Mapping[str, float] | None = None, others: float = 1.0, seed: int = 17,
    source: str = "source",
) -> DataFrame:
    """Documents repeated to their source's target share and shuffled globally.

    ``docs`` needs ``doc_id``, ``text`` and the ``source`` column; the result has the
    same columns, and a document's copies are equal rows. Without ``weights`` all
    sources get the same share. A null source is a source of its own. Documents of a
    source without any text have no size to weigh and are kept once. Equal rows draw
    the same number of copies. Columns of any other name are passed on as they are, and
    an empty table stays empty.
    """
    rows = set_aside(docs, doc_id="doc_id", text="text", source=source)
    rates = small_side(repetition_rates(rows, weights or {}, others))
    # A number in [0, 1) from 53 bits of the document's hash.
    drawn = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    uniform = F.shiftrightunsigned(F.xxhash64("drawn", "part"), 11) / F.lit(float(1 << 53))
    parts = F.greatest(F.lit(1), F.ceil(F.col("rate") / LARGEST_MEAN)).cast("int")
    rated = rows.join(rates, F.col("source").eqNullSafe(F.col("rated_source")), "left").withColumn("drawn", drawn)
    whole = rated.withColumn("parts", F.when(F.col("rate").isNull(), 1).otherwise(parts))
    split = whole.withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    count = F.when(F.col("rate").isNull(), 1).otherwise(poisson_count(F.col("rate") / F.col("parts"), uniform))
    copies = split.withColumn("count", count).withColumn("copy", F.explode(F.sequence(F.lit(0), "count")))
    place = F.xxhash64(F.lit(seed + 1), "drawn", "part", "copy")
    known = {"doc_id": F.col("doc_id"), "text": F.col("text"), source: F.col("source")}
    return restored(copies.where("copy > 0").orderBy(place), docs.columns, known)
