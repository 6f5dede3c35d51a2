import datetime as dt
from fractions import Fraction

from pyspark.sql import functions as F

from basketlink.functions.scalars import (
    exact_round,
    parse_export_date,
    platform_tender,
    round_ratio,
    shorten_upc,
    utc_date,
    week_start,
)


def half_even(a: int, b: int) -> float:
    f = Fraction(a, b) * 100
    q = f.numerator // f.denominator
    r = f - q
    if r > Fraction(1, 2) or (r == Fraction(1, 2) and q % 2 == 1):
        q += 1
    return q / 100


def test_round_ratio_matches_exact_fractions(spark):
    rows = [(a, b) for a in range(0, 121) for b in range(1, 121)]
    df = spark.createDataFrame(rows, "a long, b long")
    got = {(r.a, r.b): r.v for r in df.select("a", "b", round_ratio("a", "b").alias("v")).collect()}
    assert all(got[(a, b)] == half_even(a, b) for a, b in rows)


def test_exact_round_of_decimals_and_zero(spark):
    df = spark.createDataFrame(
        [("1.50", "0.50"), ("0.10", "0.00"), ("1.00", "8.00"), ("3.00", "8.00"), (None, "1.00")],
        "a string, b string",
    ).select(exact_round(F.col("a").cast("decimal(18,2)"), F.col("b").cast("decimal(18,2)")).alias("q"))
    assert [None if r.q is None else float(r.q) for r in df.collect()] == [3.0, None, 0.12, 0.38, None]


def test_export_dates_and_codes(spark):
    texts = ["2025-02-03", "2025/02/03 10:00:00", "NA", None, "2025-02-30", "03/02/2025",
             "2024/02/29", "2025/02/29", "2025-13-01", "2025-00-10", "2025-02-03T09:00:00",
             " 2025-02-03", "20250203", "2025-2-3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.d for r in df.select(parse_export_date("s").alias("d")).collect()]
    assert got == [dt.date(2025, 2, 3), dt.date(2025, 2, 3), None, None, None, None,
                   dt.date(2024, 2, 29), None, None, None, dt.date(2025, 2, 3),
                   None, None, None]
    codes = ["012345678905", "4011", "123456789 ", None, "12345678"]
    df = spark.createDataFrame([(c,) for c in codes], "s string")
    got = [r.u for r in df.select(shorten_upc("s").alias("u")).collect()]
    assert got == ["01234567890", "4011", "123456789", None, "12345678"]


def test_tender_flag_prefix_and_suffix(spark):
    df = spark.createDataFrame([("53910000",), ("5553",), ("539",), (None,), ("12345391",)], "a string")
    rows = df.select(platform_tender("a").alias("p"), platform_tender("a", account_match="suffix").alias("s")).collect()
    assert [r.p for r in rows] == [1, 1, 0, 0, 0]
    assert [r.s for r in rows] == [0, 1, 0, 0, 1]


def test_week_start_and_utc_date(spark):
    df = spark.createDataFrame([(dt.date(2025, 2, 3),), (dt.date(2025, 2, 9),), (dt.date(2025, 2, 10),)], "d date")
    assert [r.w for r in df.select(week_start("d").alias("w")).collect()] == [
        dt.date(2025, 2, 3),
        dt.date(2025, 2, 3),
        dt.date(2025, 2, 10),
    ]
    ts = spark.sql("SELECT TIMESTAMP'2025-02-03 23:30:00 UTC' AS t")
    assert ts.select(utc_date("t").alias("d")).first().d == dt.date(2025, 2, 3)
