"""Approximate queries checked against exact counts on the tables."""

import math

import duckdb

from clickpulse.plans import event_reports as er
from clickpulse.streaming import jobs as sj
from tests.conftest import tables


def test_approx_distinct_users_within_bounds(spark):
    folder = tables("sf0.01")
    exact = dict(
        duckdb.sql(
            f"SELECT brand, count(DISTINCT user_id) FROM '{folder}/shop_events.parquet' "
            "WHERE brand IS NOT NULL AND user_id IS NOT NULL GROUP BY brand"
        ).fetchall()
    )
    got = {r.brand: r.users_estimate for r in er.approx_distinct_users_per_brand(spark, folder).collect()}
    assert set(got) == set(exact)
    for brand, n in exact.items():
        if n <= 100:
            assert got[brand] == n
        assert abs(got[brand] - n) <= 0.05 * n


def test_price_quantiles_rank_within_one_percent(spark):
    folder = tables("sf0.01")
    prices = {}
    rows = duckdb.sql(
        f"SELECT split_part(category_code, '.', 1), price FROM '{folder}/shop_events.parquet' "
        "WHERE event_type = 'purchase' AND price IS NOT NULL AND NOT isnan(price) AND category_code IS NOT NULL "
        "AND regexp_matches(category_code, '[^\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{1680}\\x{2000}-\\x{2006}\\x{2008}-\\x{200A}\\x{2028}\\x{2029}\\x{205F}\\x{3000}]')"
    ).fetchall()
    for c, p in rows:
        prices.setdefault(c, []).append(p)
    got = {r.category: r for r in er.approx_price_quantiles_per_category(spark, folder).collect()}
    assert set(got) == set(prices)
    for c, values in prices.items():
        values.sort()
        n = len(values)
        assert got[c].purchases == n
        for q, v in ((0.5, got[c].p50), (0.9, got[c].p90)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= max(1, math.ceil(0.01 * n))


def test_heavy_hitters_meet_the_bounds(spark):
    folder = tables("sf0.01")
    con = duckdb.connect()
    views = dict(
        con.execute(
            f"""SELECT TRY_CAST(json_extract_string(value, '$.product_id') AS BIGINT) AS p, count(*)
                FROM '{folder}/event_messages.parquet'
                WHERE json_valid(value) AND json_type(value) = 'OBJECT'
                  AND json_extract_string(value, '$.event_type') = 'view'
                  AND regexp_full_match(json_extract_string(value, '$.product_id'), '-?[0-9]+')
                GROUP BY p"""
        ).fetchall()
    )
    total = sum(views.values())
    got = {r.product_id: r.views_estimate for r in sj.heavy_hitter_products(spark, folder).collect()}
    assert {p for p, n in views.items() if n >= 0.01 * total} <= set(got)
    assert all(views[p] >= 0.005 * total for p in got)
    assert all(abs(got[p] - views[p]) <= 0.001 * total for p in got)
