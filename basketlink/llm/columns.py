"""Keep a caller's columns apart from those that an operator adds while it works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OTHERS = "others"


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and all."""
    return F.col(f"`{name.replace('`', '``')}`")


def set_aside(docs: DataFrame, **used: str) -> DataFrame:
    """The ``used`` columns under the names they are given here, and all others packed into ``others``."""
    rest = [quoted(c) for c in docs.columns if c not in used.values()]
    packed = F.struct(*rest) if rest else F.struct(F.lit(0).alias("none"))
    return docs.select(*[quoted(c).alias(name) for name, c in used.items()], packed.alias(OTHERS))


def restored(rows: DataFrame, columns: list[str], known: Mapping[str, Column]) -> DataFrame:
    """The caller's ``columns`` again: those in ``known`` as given there, all others from where they were packed."""
    return rows.select(*[(known[c] if c in known else F.col(OTHERS).getField(c)).alias(c) for c in columns])
