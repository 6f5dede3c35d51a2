"""Prepared inputs of one matching, shared by the table-level jobs."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketlink.operators.matching import keep
from basketlink.operators.orders import prepare_order_lines
from basketlink.operators.pos import prepare_pos_lines
from basketlink.operators.window import as_date, resolve_window
from basketlink.options import DEFAULT, MatchOptions
from basketlink.sources.tables import Tables, load_tables


@dataclass(frozen=True)
class Prepared:
    tables: Tables
    orders: DataFrame
    pos: DataFrame
    start: dt.date | None
    end: dt.date | None
    options: MatchOptions


def prepare(
    tables: Tables,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> Prepared:
    """Prepared orders and receipts, materialised once, plus the resolved window."""
    orders = keep(prepare_order_lines(tables.order_lines, tables.stores, options))
    lo, hi = resolve_window(orders, as_date(start), as_date(end), options)
    pos_lines = tables.pos_lines if lo is not None and hi is not None else tables.pos_lines.where(F.lit(False))
    pos = keep(prepare_pos_lines(pos_lines, tables.stores, tables.products, orders, lo, hi, options))
    return Prepared(tables, orders, pos, lo, hi, options)


def prepare_source(
    spark: SparkSession,
    source: str,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    options: MatchOptions = DEFAULT,
) -> Prepared:
    return prepare(load_tables(spark, source), start, end, options)
