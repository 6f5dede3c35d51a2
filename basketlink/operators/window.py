"""The sale-date range of receipts to search."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlink.options import DEFAULT, MatchOptions


def derive_date_window(
    prepared_orders: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    options: MatchOptions = DEFAULT,
) -> DataFrame:
    """One row ``(start_date, end_date)``: the inclusive range of sale dates to search.

    Given both bounds, they are used as they are. If either is missing, both are
    replaced: from ``days_before`` before the earliest prepared delivery date to
    ``days_after`` after the earliest (or, with ``window_end="max"``, the latest)
    one. A single given bound is discarded. Null dates are ignored; without any
    date both bounds are null.
    """
    spark = prepared_orders.sparkSession
    if start is not None and end is not None:
        return spark.createDataFrame([(start, end)], "start_date date, end_date date")
    anchor_end = F.min("delivery_date") if options.window_end == "min" else F.max("delivery_date")
    return prepared_orders.agg(
        F.date_sub(F.min("delivery_date"), options.days_before).alias("start_date"),
        F.date_add(anchor_end, options.days_after).alias("end_date"),
    )


def resolve_window(
    prepared_orders: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    options: MatchOptions = DEFAULT,
) -> tuple[dt.date | None, dt.date | None]:
    """The window as two Python dates, to be used as literal scan predicates.

    Only the single row of bounds reaches the driver.
    """
    if start is not None and end is not None:
        return start, end
    row = derive_date_window(prepared_orders, None, None, options).first()
    return row["start_date"], row["end_date"]


def as_date(value: dt.date | str | None) -> dt.date | None:
    """Accept a date, ISO text ``YYYY-MM-DD`` or ``YYYYMMDD`` text."""
    if value is None or isinstance(value, dt.date):
        return value
    text = str(value).strip()
    if len(text) == 8 and text.isdigit():
        return dt.date(int(text[:4]), int(text[4:6]), int(text[6:]))
    return dt.date.fromisoformat(text[:10])
