"""Helpers that keep broadcasts and the groups of one task behind a size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# So many rows, about, are grouped by one task where nearly every row is a group of its own.
ROWS_IN_TASK = 1_000_000

# Largest dimension side that is shipped whole to every executor. A store table
# or a set of excluded codes is far below it; anything larger is left to the
# planner, which shuffles both sides (or broadcasts at run time through AQE
# when the measured size is small).
BROADCAST_ROW_LIMIT = 200_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1``."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when its row count is proven to be at most ``max_rows``.

    Beyond the bound the frame is returned unchanged, so the join falls back to a
    shuffled sort-merge or hash join instead of shipping an unbounded side.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def dealt_by(df: DataFrame, *keys: str) -> DataFrame:
    """``df`` dealt by ``keys`` to as many tasks as its size asks for.

    Grouping by these keys then needs no further shuffle, and the memory it takes in one
    task does not grow with the table. Counts the rows first.
    """
    least = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(least, df.count() // ROWS_IN_TASK + 1), *keys)
