"""Reusable operators on small hand-made tables, plus properties: results do
not depend on partitioning, deduplication is idempotent, distance is
symmetric."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from larder.functions.geo import miles_between
from larder.functions.text import clean_recipe_tag
from larder.operators.cleaning import filter_by_region_rules, normalize_keys
from larder.operators.dedupe import count_copies, dedupe_by_key
from larder.operators.enrich import assign_by_place, attach_count, suggest_by_tag
from larder.operators.geo import distance_to_anchors
from larder.operators.ranking import last_activity, ordered_key_list, ranked_pivot, top_n_summary
from larder.operators.sessions import event_ratio, extract_event_fields
from larder.operators.tags import explode_tags
import larder.queries as queries


def test_normalize_keys_trims_only_plain_spaces(spark):
    df = spark.createDataFrame([(" a b ", "\tc "), (None, " ñ ")], "x string, y string")
    got = [tuple(r) for r in normalize_keys(df, ["x", "y"]).collect()]
    assert got == [("A B", "\tC "), (None, "Ñ")]
    assert [tuple(r) for r in normalize_keys(df, ["x"], "lower").select("x").collect()] == [("a b",), (None,)]


def test_rule_filter_is_literal_and_state_exact(spark):
    df = spark.createDataFrame([(1, "100% Town", "KY"), (2, "100x Town", "KY"), (3, "east_side", "KY"),
                                (4, "eastXside", "KY"), (5, "100% Town", "ky")], "id int, city string, state string")
    rules = {"KY": ("100% town", "east_side")}
    got = [(r["id"], r["m"]) for r in filter_by_region_rules(df, "state", "city", rules, "m").collect()]
    assert got == [(1, "100% town"), (3, "east_side")]


def test_attach_count_is_null_without_facts(spark):
    people = spark.createDataFrame([(1,), (2,)], "k long")
    facts = spark.createDataFrame([(1, True), (1, True), (1, False), (2, None)], "k long, ok boolean")
    got = dict(attach_count(people, facts, "k", F.col("ok"), "n").collect())
    assert got == {1: 2, 2: None}


def test_assign_by_place_and_suggest_by_tag(spark):
    ents = spark.createDataFrame([(1, "a"), (2, "b")], "id int, place string")
    answers = spark.createDataFrame([("a", 10)], "place string, v int")
    assert sorted(tuple(r) for r in assign_by_place(ents, answers, ["place"]).select("id", "v").collect()) == \
        [(1, 10), (2, None)]
    items = spark.createDataFrame([("x", "Zed"), ("x", "Alpha"), ("x", None), (None, "Null tag")],
                                  "tag string, name string")
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, "y")], "id int, t string")
    got = dict(suggest_by_tag(rows, "t", items, "tag", "name", "s").select("id", "s").collect())
    assert got == {1: "Alpha", 2: None, 3: None}


def test_explode_tags_cleans_and_keeps_repeats(spark):
    df = spark.createDataFrame([(1, ['"Low Carb"', " low carb ", None]), (2, []), (3, None)],
                               "id int, tags array<string>")
    got = [tuple(r) for r in explode_tags(df, "tags").collect()]
    assert got == [(1, "low carb"), (1, "low carb"), (1, None)]
    assert spark.range(1).select(clean_recipe_tag(F.lit(' "ÉPICÉ" '))).first()[0] == "épicé"


def test_ranking_helpers(spark):
    df = spark.createDataFrame([(1, 100, 5.0, dt.date(2024, 1, 2)), (1, 9, 7.0, dt.date(2024, 1, 1)),
                                (1, 10, 6.0, dt.date(2024, 1, 5)), (1, 11, 1.0, dt.date(2024, 1, 9)),
                                (2, 3, None, None)], "k long, id long, v double, d date")
    summary = {r["k"]: (r["ids"], r["total"]) for r in
               top_n_summary(df, "k", "id", F.sum("v"), [F.col("v").desc_nulls_last(), F.col("id")], 3).collect()}
    assert summary == {1: ("9, 10, 100", 18.0), 2: ("3", None)}
    last = {r["k"]: (r["last_date"], r["n"]) for r in last_activity(df, "k", "d", count_name="n").collect()}
    assert last == {1: (dt.date(2024, 1, 9), 4), 2: (None, 1)}
    keys = dict(df.groupBy("k").agg(ordered_key_list("id").alias("l")).collect())
    assert keys == {1: "9, 10, 11, 100", 2: "3"}
    pivot = ranked_pivot(df, "k", "id", [F.col("id")], 3, ["a", "b", "c"]).where("k = 2").first()
    assert (pivot["a"], pivot["b"], pivot["c"]) == (3, None, None)


def test_event_fields_and_ratio(spark):
    # Made-up payloads, including one cut off mid-way.
    df = spark.createDataFrame([(1, dt.datetime(2024, 3, 1, 23, 59), '{"k":"**v*","n":5}'),
                                (2, dt.datetime(2024, 3, 2, 0, 0), '{"k":"v"')], "id int, ts timestamp_ntz, j string")
    got = [tuple(r) for r in extract_event_fields(df, "j", {"k": "key", "n": "num"}, "ts").collect()]
    assert got == [(1, dt.datetime(2024, 3, 1, 23, 59), dt.date(2024, 3, 1), "v", "5"),
                   (2, dt.datetime(2024, 3, 2, 0, 0), dt.date(2024, 3, 2), None, None)]
    r = spark.createDataFrame([(1, 2), (3, 2), (5, 0), (0, 3)], "a long, b long")
    assert [x[0] for x in r.select(event_ratio(F.col("a"), F.col("b"))).collect()] == [1, 2, None, 0]


def test_distance_to_anchors_and_symmetry(spark):
    df = spark.createDataFrame([((41.8781, -87.6298), (41.5934, -87.3464)), (None, (1.0, 1.0))],
                               "p struct<lat: double, lon: double>, q struct<lat: double, lon: double>")
    out = distance_to_anchors(df, "p", {"to_q": F.col("q")}).select("to_q").collect()
    assert [r[0] for r in out] == [25, None]
    sym = df.select(miles_between(F.col("p"), F.col("q")).alias("a"), miles_between(F.col("q"), F.col("p")).alias("b"))
    assert all(r["a"] == r["b"] for r in sym.collect())


def test_dedupe_is_idempotent_and_counts_copies(spark):
    df = spark.createDataFrame([(1, "x", 3), (1, "x", 2), (2, None, 1), (2, None, 1)], "k int, s string, v int")
    once = dedupe_by_key(df, ["k", "s"], "v")
    assert sorted(tuple(r) for r in once.collect()) == [(1, "x", 2), (2, None, 1)]
    assert sorted(tuple(r) for r in dedupe_by_key(once, ["k", "s"], "v").collect()) == \
        sorted(tuple(r) for r in once.collect())
    assert sorted(tuple(r) for r in count_copies(df, ["k", "s", "v"]).collect()) == \
        [(1, "x", 2, 1), (1, "x", 3, 1), (2, None, 1, 2)]


def test_results_do_not_depend_on_partitioning(spark, tiny):
    base = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "7"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append({name: sorted(map(tuple, getattr(queries, name)(spark, tiny).collect()), key=repr)
                            for name in ("nearest_supplier_report", "top_orders_full", "customer_top_preferences",
                                         "daily_session_report")})
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", base)


def test_split_ranking_equals_window_ranking_with_a_hot_key(spark):
    from larder.operators.ranking import rank_within, rank_within_split
    # Made-up rows: key 1 holds most of them, with repeated values.
    rows = [(1, i, float(i % 17)) for i in range(3000)] + [(k, 10000 + k, 1.0) for k in range(2, 60)] + \
        [(k, 20000 + k, None) for k in range(2, 30)]
    df = spark.createDataFrame(rows, "k long, id long, v double")
    order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
    want = sorted(tuple(r) for r in rank_within(df, ["k"], order, "r").collect())
    got = sorted(tuple(r) for r in rank_within_split(df, ["k"], order, "r", partitions=7).collect())
    assert got == want


def test_time_queries_do_not_depend_on_the_session_time_zone(spark, tiny):
    names = ("session_summary", "hourly_event_counts", "daily_session_report", "midnight_crossing_sessions",
             "top_orders_full", "daily_unique_sessions")
    base = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "America/New_York", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append({n: sorted(map(tuple, getattr(queries, n)(spark, tiny).collect()), key=repr)
                            for n in names})
        assert results[0] == results[1] == results[2]
    finally:
        spark.conf.set("spark.sql.session.timeZone", base)
