"""The matching stages against their plain-SQL reference formulations (DuckDB)."""

import collections
import datetime
import decimal
import math
from pathlib import Path

import duckdb
import pytest

from basketlink.plans import matching, profiles

SQL = Path(__file__).resolve().parents[1] / "basketlink" / "plans" / "sql"
TABLES = ("order_lines", "pos_lines", "stores", "products", "audited_matches")


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def reference_rows(source: Path, name: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source}/{t}.parquet')")
    res = con.execute((SQL / f"{name}.sql").read_text())
    cols = [d[0] for d in res.description]
    return cols, collections.Counter(tuple(norm(x) for x in r) for r in res.fetchall())


@pytest.mark.parametrize(
    "name",
    ["receipt_tender_share", "duplicate_pos_loads", "returns_and_voids_by_store", "excluded_fee_products",
     "validate_dimension_keys", "reexported_orders", "late_pos_loads", "quarantine_order_lines",
     "substitution_rate_by_store", "top_upcs_by_store"],
)
@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_profile_equals_reference(spark, data_dir, sample, name):
    source = data_dir / sample
    cols, expected = reference_rows(source, name)
    df = getattr(profiles, name)(spark, str(source))
    assert df.columns == cols
    got = collections.Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())
    assert got == expected
