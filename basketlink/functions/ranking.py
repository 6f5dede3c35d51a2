"""Tie-keeping "best of group" selection.

Matching picks winners with a chain of filters: keep the rows with the greatest
value of one key, then among those the greatest (or least) of the next, and so
on, keeping every tie. A chain like that equals one lexicographic ``rank() = 1``
over all keys with nulls ordered last, followed by dropping survivors that have
a null in any key. Dropping nulls *before* ranking would be wrong, because it
promotes a runner-up to winner in a group whose best row has a null key.

``rank() == 1`` is planned by Spark as a ``WindowGroupLimit``, which keeps only
the locally tied-best rows of each group on the map side before the shuffle, so
a group with very many candidates is thinned before it reaches one task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketlink.functions.scalars import col_of

MAX = "max"
MIN = "min"


def best(expr: str | Column, direction: str) -> tuple[Column, str]:
    """One ranking key: an expression and ``"max"`` or ``"min"``."""
    if direction not in (MAX, MIN):
        raise ValueError(f"direction must be 'max' or 'min', not {direction!r}")
    return col_of(expr), direction


def keep_best(
    df: DataFrame,
    by: Sequence[str],
    criteria: Sequence[tuple[Column, str]],
    rank_column: str = "_best_rank",
) -> DataFrame:
    """Rows of each ``by`` group that are best by ``criteria``, ties kept.

    ``criteria`` is a sequence of ``(expression, "max" | "min")`` in priority
    order. Survivors with a null in any key are dropped, so a group whose best
    row is incomplete yields nothing.
    """
    if not criteria:
        return df
    order = [c.desc_nulls_last() if d == MAX else c.asc_nulls_last() for c, d in criteria]
    window = Window.partitionBy(*[F.col(b) for b in by]).orderBy(*order)
    complete = reduce(lambda a, b: a & b, [c.isNotNull() for c, _ in criteria])
    return (
        df.withColumn(rank_column, F.rank().over(window))
        .where(F.col(rank_column) == 1)
        .drop(rank_column)
        .where(complete)
    )
