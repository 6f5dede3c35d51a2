"""The search window: given bounds, derived bounds, and a lone bound that is ignored."""

import datetime as dt

from basketlink.operators.window import as_date, resolve_window
from basketlink.options import CORRECTED, DEFAULT


def orders(spark):
    rows = [(dt.date(2025, 3, 3),), (dt.date(2025, 3, 10),), (None,)]
    return spark.createDataFrame(rows, "delivery_date date")


def test_both_bounds_are_used_as_given(spark):
    lo, hi = dt.date(2025, 1, 1), dt.date(2025, 1, 31)
    assert resolve_window(orders(spark), lo, hi) == (lo, hi)


def test_derived_window_from_earliest_or_latest_delivery(spark):
    assert resolve_window(orders(spark), options=DEFAULT) == (dt.date(2025, 3, 1), dt.date(2025, 3, 9))
    assert resolve_window(orders(spark), options=CORRECTED) == (dt.date(2025, 3, 1), dt.date(2025, 3, 16))


def test_a_single_bound_is_discarded(spark):
    derived = resolve_window(orders(spark))
    assert resolve_window(orders(spark), start=dt.date(2024, 1, 1)) == derived
    assert resolve_window(orders(spark), end=dt.date(2026, 1, 1)) == derived


def test_no_dates_give_no_window(spark):
    empty = spark.createDataFrame([(None,)], "delivery_date date")
    assert resolve_window(empty) == (None, None)


def test_bound_texts():
    assert as_date("2025-02-01") == dt.date(2025, 2, 1)
    assert as_date("20250201") == dt.date(2025, 2, 1)
    assert as_date(None) is None
