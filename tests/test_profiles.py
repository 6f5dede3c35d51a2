"""Sketch-based and sampled profiles against exact counts computed directly."""

import duckdb
import pytest

from basketlink.functions import joins
from basketlink.plans import profiles


@pytest.fixture(scope="module")
def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("order_lines", "pos_lines", "stores", "products"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/sf0.01/{t}.parquet')")
    return con


def test_distinct_codes_within_five_percent(spark, data_dir, duck):
    exact = dict(duck.execute("SELECT store, count(DISTINCT upc) FROM pos_lines GROUP BY store").fetchall())
    got = {r.store: r.est_distinct_upcs for r in profiles.approx_distinct_upcs_by_store(spark, str(data_dir / "sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[s] - exact[s]) <= 0.05 * exact[s] for s in exact)


def test_distinct_accounts_within_five_percent(spark, data_dir, duck):
    exact = {
        (s, w): n
        for s, w, n in duck.execute(
            "SELECT store, CAST(date_trunc('week', pos_date) AS DATE), count(DISTINCT account) FROM pos_lines GROUP BY 1, 2"
        ).fetchall()
    }
    got = {(r.store, r.week_start): r.est_accounts
           for r in profiles.approx_distinct_accounts_by_store_week(spark, str(data_dir / "sf0.01")).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_basket_size_quantiles_within_ten_percent(spark, data_dir, duck):
    sizes = duck.execute(
        "SELECT store, count(DISTINCT line_no) FROM pos_lines GROUP BY store, txn_id"
    ).fetchall()
    per = {}
    for s, n in sizes:
        per.setdefault(s, []).append(n)

    def quantile(values, q):
        values = sorted(values)
        for v in values:
            if sum(1 for x in values if x <= v) >= q * len(values):
                return v

    got = {r.store: r for r in profiles.approx_basket_size_quantiles(spark, str(data_dir / "sf0.01")).collect()}
    for s, values in per.items():
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = quantile(values, q)
            assert abs(got[s][col] - exact) <= 0.1 * exact


def test_heavy_codes_bounds(spark, data_dir, duck):
    shares = dict(duck.execute(
        "SELECT upc, count(*) / sum(count(*)) OVER () FROM pos_lines WHERE upc IS NOT NULL GROUP BY upc"
    ).fetchall())
    got = {r.upc: r.est_share for r in profiles.approx_heavy_upcs(spark, str(data_dir / "sf0.01")).collect()}
    assert {u for u, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[u] >= 0.009 for u in got)
    assert all(abs(got[u] - shares[u]) <= 0.1 * shares[u] for u in got)


def test_audit_sample_is_repeatable_and_bounded(spark, data_dir):
    source = str(data_dir / "sf0.1")
    a = profiles.sample_orders_for_audit(spark, source, seed=7).collect()
    b = profiles.sample_orders_for_audit(spark, source, seed=7).collect()
    assert sorted(a) == sorted(b)
    assert len({r.order_id for r in a}) == len(a)
    population = profiles.prepare_order_lines(
        profiles.read_order_lines(spark, source), profiles.read_stores(spark, source)
    ).select("order_id").distinct().count()
    assert 0.015 * population <= len(a) <= 0.025 * population


def test_late_exports_match_direct_count(spark, data_dir, duck):
    expected = duck.execute("""
        WITH first AS (
            SELECT order_id, arg_min(delivery_date, (line_no, exported_at)) AS d, min(exported_at) AS fe
            FROM order_lines GROUP BY order_id)
        SELECT order_id FROM first
        WHERE TRY_CAST(replace(substr(d, 1, 10), '/', '-') AS DATE) IS NOT NULL
          AND regexp_matches(d, '^(\\d{4}-\\d{2}-\\d{2}|\\d{4}/\\d{2}/\\d{2})')
          AND CAST(timezone('UTC', fe) AS DATE) - TRY_CAST(replace(substr(d, 1, 10), '/', '-') AS DATE) > 1
    """).fetchall()
    got = profiles.late_order_exports(spark, str(data_dir / "sf0.01")).select("order_id").collect()
    assert sorted(r[0] for r in expected) == sorted(r.order_id for r in got)


@pytest.mark.parametrize("profile", [profiles.duplicate_pos_loads, profiles.approx_basket_size_quantiles])
def test_more_rows_are_grouped_by_more_tasks(spark, monkeypatch, profile):
    lines = spark.range(2000).selectExpr(
        "id div 4 as txn_id", "id % 4 as line_no", "id div 4 % 5 as store", "date'2025-03-01' as pos_date")
    monkeypatch.setattr(profiles, "read_pos_lines", lambda *_: lines.unionAll(lines.where("txn_id = 7")))
    monkeypatch.setattr(joins, "ROWS_IN_TASK", 100)
    found = profile(spark, "")
    assert ", 21), REPARTITION_BY_NUM" in found._jdf.queryExecution().executedPlan().toString()
    rows = found.collect()
    assert len(rows) == (4 if profile is profiles.duplicate_pos_loads else 5)
    assert all(r.copies == 2 if "copies" in r else r.p50 == 4 for r in rows)
