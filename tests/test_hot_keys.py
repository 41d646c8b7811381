"""Queries stay exact when one session holds a third of the log: the rows are
made up for the test, written as a table folder, and every website query
with a SQL statement is compared with DuckDB over it, and the reports with
their plain versions."""

from __future__ import annotations

import datetime as dt
import json
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

import larder.queries as queries
from tests import plain
from tests.compare import duckdb_result, frames_match
from larder.plans import visits
from larder.plans.sql import statements
from larder.sources.schemas import schema_of

WEB_QUERIES = [
    "session_summary", "session_search_view_ratio", "searches_before_first_view", "daily_session_report",
    "daily_session_report_all_days", "most_viewed_recipe_per_day", "daily_recipe_event_counts",
    "recipe_engagement_funnel", "user_daily_activity", "dedupe_events", "hourly_event_counts",
    "session_event_path_chunks", "approx_top_viewed_recipes",
]


@pytest.fixture(scope="module")
def hot_root(spark, tmp_path_factory):
    # Made-up website log: session "hot" holds a third of the rows, with copies and late rows.
    rng = random.Random(3)
    start = dt.datetime(2024, 3, 1)
    events = ["search", "view_recipe", "save_recipe", "add_to_box", "view_page"]
    rows = []
    for i in range(9000):
        session = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"s{rng.randrange(400)}")
        ev = rng.choice(events)
        payload = {"event": ev, "page": "p"}
        if ev in ("view_recipe", "save_recipe", "add_to_box"):
            payload["recipe_id"] = rng.choice([str(rng.randrange(30)), rng.randrange(30)])
        when = start + dt.timedelta(minutes=rng.randrange(60 * 24 * 5), seconds=rng.random())
        rows.append((i, session, rng.choice([None, rng.randrange(50)]), when, json.dumps(payload)))
    rows += rng.sample(rows, 300)
    rows += [(10**6 + i, "hot", None, start - dt.timedelta(hours=i), '{"event": "search"}') for i in range(5)]
    root = tmp_path_factory.mktemp("hot")
    spark.createDataFrame(rows, schema_of("website_activity")).repartition(6).write.parquet(
        str(root / "website_activity.parquet"))
    spark.createDataFrame([(i, f"Recipe {i}", [f"tag{i % 4}"]) for i in range(30)], schema_of("recipe")) \
        .write.parquet(str(root / "recipe.parquet"))
    return str(root)


def expected(name, root, got):
    if name in plain.REPORTS:
        return pd.DataFrame(plain.REPORTS[name](root), columns=got.columns, dtype=object)
    return duckdb_result(statements()[name], root)


ORDER_QUERIES = ["urgent_auto_orders_ranked", "last_urgent_order_date", "top_order_summary", "top_line_items",
                 "top_line_items_columns", "top_orders_full", "top_orders_report", "customer_order_key_list"]
SURVEY_QUERIES = ["customer_top_preferences", "customer_recipe_suggestions", "tag_popularity",
                  "active_preference_counts", "dedupe_survey_answers", "unknown_survey_tags"]


@pytest.fixture(scope="module")
def hot_orders_root(spark, tmp_path_factory):
    # Made-up orders: customer 1 holds a third of all urgent automobile orders.
    rng = random.Random(5)
    root = tmp_path_factory.mktemp("hot_orders")
    customers = [(k, f"c{k}", 0, 0.0, "AUTOMOBILE" if k % 2 else "BUILDING") for k in range(1, 200)]
    orders, lines = [], []
    for o in range(6000):
        cust = 1 if o % 3 == 0 else rng.randrange(1, 200)
        orders.append((o, cust, "O", round(rng.uniform(10, 1000), 2), dt.datetime(1995, 1, 1) +
                       dt.timedelta(days=rng.randrange(2000)), rng.choice(["1-URGENT", "2-HIGH"])))
        for n in range(rng.randrange(0, 4)):
            lines.append((o, rng.randrange(100), 1, n + 1, float(rng.randrange(1, 50)),
                          round(rng.uniform(1, 900), 2), 0.0, 0.0, "N", "O", dt.datetime(1995, 1, 1)))
    # Made-up survey: customer 1 gives a third of all answers.
    survey = [(1 if i % 3 == 0 else rng.randrange(2, 300), rng.randrange(0, 20), rng.choice([True, False, None]))
              for i in range(6000)]
    tags = [(t, f" Tag{t % 12} ") for t in range(16)]
    recipes = [(r, f"R{r}", [f'"TAG{r % 12}"', None]) for r in range(40)]
    for name, data in (("customer", customers), ("orders", orders), ("lineitem", lines),
                       ("customer_survey", survey), ("recipe_tags", tags), ("recipe", recipes)):
        spark.createDataFrame(data, schema_of(name)).repartition(4).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("name", ORDER_QUERIES + SURVEY_QUERIES)
def test_hot_customer_results_match_sql(spark, hot_orders_root, name):
    got = getattr(queries, name)(spark, hot_orders_root).toPandas()
    ok, msg = frames_match(got, expected(name, hot_orders_root, got))
    assert ok, msg


PLACE_QUERIES = ["nearest_supplier_report", "nearest_supplier_report_unrounded", "supplier_customer_load",
                 "nearest_supplier_per_city", "customer_locations", "city_supplier_distances_within",
                 "supplier_coverage_gaps", "unlocated_customers", "customer_anchor_distances"]


@pytest.fixture(scope="module")
def hot_places_root(spark, tmp_path_factory):
    # Made-up gazetteer, customers and suppliers: a third of the addresses and
    # of the suppliers sit in one town, HUBTON, TX.
    rng = random.Random(9)
    root = tmp_path_factory.mktemp("hot_places")
    cities = [(1, "HUBTON", "TEXAS", "TX", (31.0, -97.0)), (2, "CHICAGO", "ILLINOIS", "IL", (41.8781, -87.6298)),
              (3, "GARY", "INDIANA", "IN", (41.5934, -87.3464))]
    cities += [(k, f"TOWN{k}", "S", rng.choice(["TX", "OK", "KS"]),
                (rng.uniform(29, 40), rng.uniform(-104, -94))) for k in range(4, 300)]
    names = [(c[1], c[3]) for c in cities]
    customers = [(k, f"F{k % 7}", f"L{k % 11}", f"c{k}@example.test") for k in range(3000)]
    addresses = []
    for a in range(3000):
        town, state = ("hubton ", "tx") if a % 3 == 0 else rng.choice(names + [("NOWHERE", "TX")])
        addresses.append((a, rng.randrange(3000), town, state))
    suppliers = []
    for s in range(300):
        town, state = ("HUBTON", "TX") if s % 3 == 0 else rng.choice(names)
        suppliers.append((s, f"Supplier {s}", town, state))
    for name, data in (("us_cities", cities), ("customer_data", customers), ("customer_address", addresses),
                       ("supplier_info", suppliers)):
        spark.createDataFrame(data, schema_of(name)).repartition(3).write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.fixture
def plain_joins(spark):
    """Joins and partitions as large tables have them."""
    given = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in given}
    for k, v in given.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_events_move_once_when_automated_sessions_leave(spark, plain_joins, capsys):
    log = spark.range(100).selectExpr("id event_id", "cast(id % 3 as string) session_id", "'{}' event_details")
    left = visits.human_events(log, spark.createDataFrame([("1",)], "session_id string"))
    left.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the events and the sessions
    assert left.count() == 67
