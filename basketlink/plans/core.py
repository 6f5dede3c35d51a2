"""The public matching entry point over DataFrames.

``run_matching`` prepares both sides, decides the search window, and runs the
three passes and the final choice. It returns every stage, so reports can look
inside the matching without recomputing it differently.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from basketlink.operators.matching import MatchStages, match_prepared
from basketlink.options import DEFAULT, MatchOptions
from basketlink.plans.prepared import Prepared, prepare
from basketlink.schema import conform
from basketlink.sources.tables import Tables, load_tables

# Bounds that cover every delivery of the reconciled quarter with two days
# before and six after; jobs that search "the whole range" use them.
FULL_RANGE_START = dt.date(2025, 2, 1)
FULL_RANGE_END = dt.date(2025, 5, 10)


@dataclass(frozen=True)
class Matching:
    stages: MatchStages
    start: dt.date | None
    end: dt.date | None
    options: MatchOptions

    @property
    def result(self) -> DataFrame:
        return self.stages.result


def run_matching(
    order_lines: DataFrame,
    pos_lines: DataFrame,
    stores: DataFrame,
    products: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> Matching:
    """Match delivery orders to register receipts.

    The inputs are conformed to their declared schemas first (a missing
    required column raises). If either bound is missing, the window is derived
    from the prepared deliveries. The result lists, per order, the receipt or
    tied receipts chosen; unmatched orders are absent.
    """
    tables = Tables(
        order_lines=conform(order_lines, "order_lines"),
        pos_lines=conform(pos_lines, "pos_lines"),
        stores=conform(stores, "stores"),
        products=conform(products, "products"),
    )
    return match_prepared_tables(prepare(tables, start, end, options))


def match_prepared_tables(p: Prepared) -> Matching:
    """Run the passes on already prepared inputs."""
    stages = match_prepared(p.orders, p.pos, p.options)
    return Matching(stages, p.start, p.end, p.options)


def match_tables(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> Matching:
    """``run_matching`` over the four tables of a source folder."""
    return match_prepared_tables(prepare(load_tables(spark, source), start, end, options))
