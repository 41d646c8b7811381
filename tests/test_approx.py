"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

import larder.queries as queries
from larder.operators.sessions import extract_events
from larder.sources.tables import Tables


def test_approx_distinct_within_five_percent_and_exact_when_small(spark, small):
    approx = {r["event_date"]: r for r in queries.approx_daily_unique_sessions(spark, small).collect()}
    exact = {r["event_date"]: r for r in queries.daily_unique_sessions(spark, small).collect()}
    assert approx.keys() == exact.keys()
    for d, e in exact.items():
        for a_col, e_col in (("approx_sessions", "sessions"), ("approx_users", "users")):
            a, n = approx[d][a_col], e[e_col]
            if n < 100:
                assert a == n
            else:
                assert abs(a - n) <= 0.05 * n


def test_approx_quantiles_rank_within_one_percent(spark, small):
    sessions = queries.session_summary(spark, small).where(F.col("session_id").isNotNull())
    by_date = {}
    for r in sessions.select("session_date", "session_length_sec").collect():
        by_date.setdefault(r[0], []).append(r[1])
    for r in queries.approx_session_length_quantiles(spark, small).collect():
        lengths = sorted(by_date[r["session_date"]])
        n = len(lengths)
        assert r["sessions"] == n
        for p, col in ((0.5, "p50_length_sec"), (0.9, "p90_length_sec")):
            target = math.ceil(p * n)
            lo = sum(1 for x in lengths if x < r[col]) + 1
            hi = sum(1 for x in lengths if x <= r[col])
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_heavy_hitters_bounds(spark, small):
    ev = extract_events(Tables(spark, small).website_activity)
    views = ev.where((F.col("event_type") == "view_recipe") & F.col("recipe_id").isNotNull())
    counts = {r[0]: r[1] for r in views.groupBy("recipe_id").count().collect()}
    n = sum(counts.values())
    got = {r["recipe_id"]: r["est_views"] for r in queries.approx_top_viewed_recipes(spark, small).collect()}
    assert {k for k, c in counts.items() if c >= 0.002 * n} <= set(got)
    assert all(counts[k] >= 0.001 * n and abs(v - counts[k]) <= 0.0005 * n for k, v in got.items())


def test_approx_distinct_is_exact_for_small_sets(spark):
    import datetime as dt
    from larder.plans.web import approx_daily_unique_sessions
    # Made-up events: day k has k distinct sessions and users, each seen twice.
    rows = []
    for k in range(1, 100):
        day = dt.datetime(2024, 1, 1) + dt.timedelta(days=k)
        for i in range(k):
            for _ in range(2):
                rows.append((len(rows), f"s-{k}-{i}", k * 1000 + i, day, None))
    df = spark.createDataFrame(rows, "event_id long, session_id string, user_id long, "
                                     "event_timestamp timestamp_ntz, event_details string")
    got = approx_daily_unique_sessions(df).collect()
    assert len(got) == 99
    assert all(r["approx_sessions"] == r["event_date"].toordinal() - dt.date(2024, 1, 1).toordinal()
               and r["approx_users"] == r["approx_sessions"] for r in got)
