"""Approximate jobs against exact brute force on the same rows."""

import math

import duckdb
import pytest
from table_checks import data_dir

from tidemark.plans import access_logs, orders, topics


def _duck(folder, sql):
    con = duckdb.connect()
    for t in ("access_logs", "course_orders", "topic_messages"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_users_within_five_percent(spark, scale):
    folder = data_dir(scale)
    got = {(r.url, r.hour_start.replace(tzinfo=None)): r.users
           for r in access_logs.url_distinct_users_approx(spark, folder).collect()}
    exact = _duck(folder, r"""
        SELECT url, timezone('UTC', time_bucket(INTERVAL 1 HOUR, create_time)), count(DISTINCT user_id)
        FROM access_logs WHERE create_time IS NOT NULL AND user_id <> ''
          AND regexp_matches(url, '[^\x{20}\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]')
        GROUP BY 1, 2""")
    assert len(got) == len(exact)
    for url, hour, n in exact:
        assert abs(got[(url, hour)] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_ranks_within_one_percent(spark, scale):
    folder = data_dir(scale)
    got = {r.title: (r.p50, r.p90) for r in orders.order_money_quantiles(spark, folder).collect()}
    rows = _duck(folder, "SELECT title, list(money ORDER BY money) FROM "
                         "(SELECT DISTINCT trade_no, title, money FROM course_orders) GROUP BY title")
    for title, values in rows:
        n = len(values)
        for q, est in zip((0.5, 0.9), got[title]):
            lo = max(0, math.floor(q * n - 0.01 * n) - 1)
            hi = min(n - 1, math.ceil(q * n + 0.01 * n))
            assert values[lo] <= est <= values[hi], (title, q, est)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, scale):
    folder = data_dir(scale)
    got = {r.token: r.est_count for r in topics.tag_heavy_hitters(spark, folder).collect()}
    counts = {r.token: r["count"] for r in topics.tag_count(spark, folder).collect()}
    n = sum(counts.values())
    for token, c in counts.items():
        if c >= 0.01 * n:
            assert token in got
        if c < 0.005 * n:
            assert token not in got
    for token, est in got.items():
        assert abs(est - counts[token]) <= 0.001 * n
