"""Hand-made rows for the cases the generated tables rarely or never hit:
ties, nulls, rounding, anchors, JSON dirt, session boundaries and the
order-report rules.

Every name, email, payload (including the deliberately cut-off JSON) and
order below is made up for these tests."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, great_circle_m
from larder.functions.payload import payload_status, with_payload_fields
from larder.functions.text import lower_key, norm_key
from larder.operators.ranking import rank_within_split
from larder.plans import locations, orders, preferences, web
from larder.sources.schemas import schema_of


def table(spark, name, rows):
    return spark.createDataFrame(rows, schema_of(name))


def city(cid, name, state, lat, lon):
    return (cid, name, state, state, None if lat is None else (lat, lon))


def miles_offset(miles):
    """Degrees of longitude on the equator covering ``miles`` (1609 m each)."""
    return math.degrees(miles * 1609.0 / EARTH_RADIUS_M)


# ---------------------------------------------------------------- geography


def test_dedupe_keeps_one_row_per_normalised_key(spark):
    cities = table(spark, "us_cities", [city(1, "Salem", "or", 44.9, -123.0),
                                        city(2, "  SALEM ", "OR", 44.9, -123.0),
                                        city(3, "Salem", "MA", 42.5, -70.9)])
    got = sorted(r["city_id"] for r in locations.dedupe_cities(cities).collect())
    assert got == [1, 3]
    reversed_rows = cities.orderBy(F.desc("city_id"))
    assert sorted(r["city_id"] for r in locations.dedupe_cities(reversed_rows).collect()) == [1, 3]


def test_great_circle_values(spark):
    df = spark.createDataFrame([(0.0, 179.5, 0.0, -179.5), (0.0, 0.0, 0.0, 180.0), (None, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(great_circle_m(F.col("a"), F.col("b"), F.col("c"), F.col("d"))).collect()]
    assert got[0] == pytest.approx(111195.08, abs=0.01)
    assert got[1] == pytest.approx(20015114.44, abs=0.01)
    assert got[2] is None


def _supplier_world(spark, suppliers):
    cities = [city(1, "ORIGIN", "ZZ", 0.0, 0.0)]
    rows = []
    for i, (sid, lon) in enumerate(suppliers):
        if lon is None:
            rows.append((sid, f"S{sid}", "NOWHERE", "ZZ"))
        else:
            cities.append(city(100 + i, f"TOWN{i}", "ZZ", 0.0, lon))
            rows.append((sid, f"S{sid}", f"town{i} ", "zz"))
    return table(spark, "us_cities", cities), table(spark, "supplier_info", rows)


def test_nearest_supplier_tie_goes_to_lowest_id_and_unplaced_lose(spark):
    cities, suppliers = _supplier_world(spark, [(7, 1.0), (5, -1.0), (2, None)])
    row = locations.nearest_supplier_per_city(cities, suppliers).where(F.col("city_name") == "ORIGIN").first()
    assert (row["supplier_id"], row["distance_miles"]) == (5, 69.1)


def test_ranking_uses_rounded_miles_unless_asked_not_to(spark):
    cities, suppliers = _supplier_world(spark, [(1, miles_offset(10.04)), (2, -miles_offset(10.01))])
    rounded = locations.nearest_supplier_per_city(cities, suppliers).where(F.col("city_name") == "ORIGIN").first()
    assert (rounded["supplier_id"], rounded["distance_miles"]) == (1, 10.0)
    exact = locations.nearest_supplier_per_city(cities, suppliers, rank_scale=None) \
        .where(F.col("city_name") == "ORIGIN").first()
    assert (exact["supplier_id"], exact["distance_miles"]) == (2, 10.0)


def test_no_located_supplier_gives_lowest_id_and_null_distance(spark):
    cities, suppliers = _supplier_world(spark, [(9, None), (4, None)])
    row = locations.nearest_supplier_per_city(cities, suppliers).where(F.col("city_name") == "ORIGIN").first()
    assert (row["supplier_id"], row["distance_miles"]) == (4, None)


def test_no_suppliers_leaves_report_supplier_columns_null(spark):
    cities, _ = _supplier_world(spark, [])
    suppliers = table(spark, "supplier_info", [])
    customers = table(spark, "customer_data", [(1, "Ann", "Lee", "a@x.test")])
    addresses = table(spark, "customer_address", [(10, 1, " origin", "zz")])
    rows = locations.nearest_supplier_report(customers, addresses, cities, suppliers).collect()
    assert [(r["customer_id"], r["supplier_id"], r["distance_to_supplier_miles"]) for r in rows] == [(1, None, None)]
    assert locations.nearest_supplier_per_city(cities, suppliers).count() == 0


def test_located_customers_vanish_or_repeat_by_address(spark):
    cities = table(spark, "us_cities", [city(1, "A", "ZZ", 1.0, 1.0), city(2, "B", "ZZ", 2.0, 2.0)])
    customers = table(spark, "customer_data", [(1, "No", "Address", None), (2, "Un", "Known", None),
                                               (3, "Two", "Homes", None)])
    addresses = table(spark, "customer_address", [(20, 2, "Nowhere", "ZZ"), (30, 3, "a", "zz"),
                                                  (31, 3, "B ", "ZZ")])
    got = sorted(r["customer_id"] for r in locations.customer_locations(customers, addresses, cities).collect())
    assert got == [3, 3]
    reasons = {r["customer_id"]: r["reason"] for r in
               locations.unlocated_customers(customers, addresses, cities).collect()}
    assert reasons == {1: "no_address", 2: "unknown_place"}


def test_whole_miles_round_rather_than_truncate(spark):
    cities = table(spark, "us_cities", [city(1, "CHICAGO", "IL", 41.8781, -87.6298),
                                        city(2, "GARY", "IN", 41.5934, -87.3464)])
    addresses = table(spark, "customer_address", [(1, 1, "gary", "in")])
    row = locations.customer_anchor_distances(addresses, cities).first()
    assert row["chicago_distance_miles"] == 25 and row["gary_distance_miles"] == 0


def _affected_world(spark, anchors):
    cities = [city(1, "East Concord", "KY", 38.0, -85.0), city(2, "Concord", "KY", 38.1, -85.1),
              city(3, "Concord", "CA", 37.9, -122.0)] + anchors
    customers = table(spark, "customer_data", [(1, "Ann", None, None), (2, "Bob", "Ray", None),
                                               (3, "Cy", "Dee", None)])
    addresses = table(spark, "customer_address", [(1, 1, "East Concord", "KY"), (2, 2, "Concord", "ky"),
                                                  (3, 3, "Concord", "CA")])
    survey = table(spark, "customer_survey", [(2, 1, True)])
    return addresses, customers, table(spark, "us_cities", cities), survey


def test_affected_rules_use_raw_state_and_keep_customers_without_answers(spark):
    anchors = [city(10, "CHICAGO", "IL", 41.8781, -87.6298), city(11, "GARY", "IN", 41.5934, -87.3464)]
    rows = locations.affected_customers_report(*_affected_world(spark, anchors)).collect()
    assert [(r["customer_name"], r["customer_city"], r["food_pref_count"]) for r in rows] == \
        [(None, "East Concord", None)]


def test_other_anchor_cities(spark):
    anchors = {"miles_to_reno": ("RENO", "NV")}
    addresses, customers, cities, survey = _affected_world(spark, [city(10, "RENO", "NV", 39.53, -119.81)])
    row = locations.affected_customers_report(addresses, customers, cities, survey, anchors=anchors).first()
    assert row.asDict().keys() == {"customer_name", "customer_city", "customer_state", "food_pref_count", *anchors}
    assert 1800 < row["miles_to_reno"] < 2000
    miles = {r["address_id"]: r["miles_to_reno"]
             for r in locations.customer_anchor_distances(addresses, cities, anchors).collect()}
    assert 150 < miles[3] < 180 and miles[1] == row["miles_to_reno"]


def test_anchor_rows_repeat_or_empty_the_report(spark):
    doubled = [city(10, "CHICAGO", "IL", 41.8781, -87.6298), city(12, "CHICAGO", "IL", 41.8781, -87.6298),
               city(11, "GARY", "IN", 41.5934, -87.3464)]
    assert locations.affected_customers_report(*_affected_world(spark, doubled)).count() == 2
    no_gary = [city(10, "CHICAGO", "IL", 41.8781, -87.6298)]
    assert locations.affected_customers_report(*_affected_world(spark, no_gary)).count() == 0


def test_region_rule_reports_first_matching_town(spark):
    addresses = table(spark, "customer_address", [(1, 1, " Ashland Georgetown ", "KY"), (2, 2, "x", None),
                                                  (3, 3, None, "KY"), (4, 4, "Concord", "KY ")])
    got = [(r["address_id"], r["matched_town"]) for r in locations.region_rule_addresses(addresses).collect()]
    assert got == [(1, "georgetown")]


# ---------------------------------------------------------------- preferences


def test_preferences_sort_keep_repeats_and_unknowns(spark):
    tags = table(spark, "recipe_tags", [(1, " b "), (2, "A"), (3, "c")])
    survey = table(spark, "customer_survey", [(1, 1, True), (1, 2, True), (1, 2, True), (1, 3, True),
                                              (2, 1, True), (2, 99, True), (3, 1, False), (3, 2, None)])
    got = {r["customer_id"]: (r["preference_1"], r["preference_2"], r["preference_3"])
           for r in preferences.customer_top_preferences(survey, tags).collect()}
    assert got == {1: ("a", "a", "b"), 2: ("b", None, None)}


def test_recipe_for_tag_cleans_quotes_and_picks_first_name(spark):
    recipes = table(spark, "recipe", [(1, "Stew", ['"Spicy"']), (2, "Curry", [" spicy "]), (3, "Soup", []),
                                      (4, "Pie", None), (5, None, ["spicy", None])])
    got = {r["recipe_tag"]: (r["suggested_recipe"], r["recipes"])
           for r in preferences.recipe_for_tag(recipes).collect()}
    assert got == {"spicy": ("Curry", 3), None: (None, 1)}


# ---------------------------------------------------------------- website


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_payload_fields_strip_stars_and_tolerate_bad_json(spark):
    activity = table(spark, "website_activity", [
        (1, "s", None, ts("2024-03-01 10:00:00"), '{"event":"*search*","recipe_id":12}'),
        (2, "s", None, ts("2024-03-01 10:00:01"), "{}"),
        (3, "s", None, ts("2024-03-01 10:00:02"), '{"event": "view_recipe", "page"'),
        (4, "s", None, ts("2024-03-01 10:00:03"), None),
        (5, "s", None, ts("2024-03-01 10:00:04"), "[1, 2]"),
    ])
    got = {r["event_id"]: (r["event_type"], r["recipe_id"]) for r in web.website_events_extracted(activity).collect()}
    assert got == {1: ("search", "12"), 2: (None, None), 3: (None, None), 4: (None, None), 5: (None, None)}
    reasons = {r["event_id"]: r["reason"] for r in web.event_payload_validation(activity).collect()}
    assert reasons == {3: "invalid_json", 4: "null_payload", 5: "not_object"}


def test_session_length_counts_second_boundaries(spark):
    activity = table(spark, "website_activity", [
        (1, "a", None, ts("2024-03-01 00:00:00.900000"), None),
        (2, "a", None, ts("2024-03-01 00:00:01.100000"), None),
        (3, "b", None, ts("2024-03-01 05:00:00"), None),
    ])
    got = {r["session_id"]: r["session_length_sec"] for r in web.session_summary(activity).collect()}
    assert got == {"a": 1, "b": 0}


def _event(eid, session, when, event, recipe=None):
    payload = '{"event": "%s"%s}' % (event, "" if recipe is None else ', "recipe_id": "%s"' % recipe)
    return (eid, session, None, ts(when), payload)


def test_daily_ratio_is_rounded_per_session_then_per_day(spark):
    rows, eid = [], 0
    for s, (searches, views) in enumerate([(1, 2), (1, 2), (0, 1), (5, 0)]):
        for _ in range(searches):
            eid += 1
            rows.append(_event(eid, f"s{s}", "2024-03-02 10:00:00", "search"))
        for _ in range(views):
            eid += 1
            rows.append(_event(eid, f"s{s}", "2024-03-02 10:00:05", "view_recipe", "7"))
    report = web.daily_session_report(table(spark, "website_activity", rows)).collect()
    assert [(r["total_unique_sessions"], r["avg_searches_per_recipe_view"], r["most_viewed_recipe_id"])
            for r in report] == [(4, 1, "7")]


def test_day_without_session_start_or_recipe_event_is_dropped(spark):
    activity = table(spark, "website_activity", [
        _event(1, "late", "2024-03-01 23:59:00", "search"),
        _event(2, "late", "2024-03-02 00:01:00", "view_recipe", "3"),
    ])
    assert web.daily_session_report(activity).count() == 0
    kept = web.daily_session_report(activity, keep_all_days=True).collect()
    assert [(r["session_date"], r["most_viewed_recipe_id"]) for r in kept] == [(dt.date(2024, 3, 1), None)]


def test_null_session_group_enters_means_but_not_the_count(spark):
    activity = table(spark, "website_activity", [
        _event(1, "named", "2024-03-03 10:00:00", "view_recipe", "1"),
        _event(2, "named", "2024-03-03 10:00:10", "view_recipe", "1"),
        _event(3, None, "2024-03-03 11:00:00", "search"),
        _event(4, None, "2024-03-03 11:00:30", "search"),
    ])
    row = web.daily_session_report(activity).first()
    assert (row["total_unique_sessions"], row["avg_session_length_in_sec"]) == (1, 20)


def test_searches_before_first_view_ignore_arrival_order_and_copies(spark):
    activity = table(spark, "website_activity", [
        _event(3, "s", "2024-03-01 10:00:09", "view_recipe", "1"),
        _event(1, "s", "2024-03-01 10:00:01", "search"),
        _event(1, "s", "2024-03-01 10:00:01", "search"),
        _event(2, "s", "2024-03-01 10:00:20", "search"),
        _event(4, "t", "2024-03-01 10:00:00", "search"),
    ])
    got = [(r["session_id"], r["searches_before"]) for r in web.searches_before_first_view(activity).collect()]
    assert got == [("s", 1)]


# ---------------------------------------------------------------- orders


def _order_world(spark):
    customer = table(spark, "customer", [(1, "c1", 0, 0.0, "AUTOMOBILE"), (2, "c2", 0, 0.0, "AUTOMOBILE"),
                                         (3, "c3", 0, 0.0, "AUTOMOBILE"), (4, "c4", 0, 0.0, "MACHINERY")])
    d = ts("1995-01-01 00:00:00")
    orders_rows = [
        (100, 1, "O", 500.0, d, "1-URGENT"), (9, 1, "O", 400.0, d, "1-URGENT"),
        (10, 1, "O", 300.0, d, "1-URGENT"), (11, 1, "O", 100.0, ts("1998-08-02 00:00:00"), "1-URGENT"),
        (20, 2, "O", 50.0, d, "1-URGENT"), (30, 3, "O", 70.0, d, "1-URGENT"),
        (40, 4, "O", 90.0, d, "1-URGENT"), (12, 1, "O", 999.0, d, "2-HIGH"),
    ]
    line = lambda ok, price, n=1: (ok, 7, 1, n, 1.0, price, 0.0, 0.0, "N", "O", d)
    lineitem = [line(100, 10.0), line(9, 20.0), line(10, 30.0), line(11, 90.0),
                line(20, 5.0), line(20, 6.0, 2)]
    return customer, table(spark, "orders", orders_rows), table(spark, "lineitem", lineitem)


def test_order_report_rules(spark):
    rows = {r["c_custkey"]: r for r in orders.top_orders_full(*_order_world(spark)).collect()}
    assert set(rows) == {1, 2}
    one = rows[1]
    assert one["last_order_date"] == dt.date(1998, 8, 2)
    assert one["order_numbers"] == "9, 10, 100"
    assert one["total_spent"] == 1200.0
    assert (one["part_1_key"], one["part_1_total_spent"]) == (11, 90.0)
    two = rows[2]
    assert (two["part_1_total_spent"], two["part_2_total_spent"], two["part_3_key"]) == (6.0, 5.0, None)


def test_order_report_variants(spark):
    world = _order_world(spark)
    assert [r["c_custkey"] for r in orders.top_orders_report(*world, min_lines=3).collect()] == [1]
    by_part = orders.top_orders_report(*world, item_key="l_partkey").where("c_custkey = 1").first()
    assert by_part["part_1_key"] == 7
    ordered = [r["c_custkey"] for r in orders.top_orders_report(*world).collect()]
    assert ordered == [1, 2]


# Made-up payloads, most of them deliberately malformed.
PAYLOADS = [
    ('{"event":"search"}', "search", None), (' {"event":"view_page"} ', "view_page", None), ('{"event":null}', None, None),
    ('{"event":"search"} junk', None, "invalid_json"), ('{"event":"search"}}', None, "invalid_json"),
    ("{'event':'search'}", None, "invalid_json"), ('{"event":"a\tb"}', None, "invalid_json"),
    ('{"event":1},{"event":2}', None, "invalid_json"), ("", None, "invalid_json"), ('{"event":"sea', None, "invalid_json"),
    ('{"event":"search"}]', None, "invalid_json"), ('{"event":"search"}] junk', None, "invalid_json"), ('{"event":NaN}', None, "invalid_json"),
    ('{"event":"sea}', None, "invalid_json"), ('{"page":{"event":"x"}', None, "invalid_json"), ('{"event":"x",}', None, "invalid_json"), ("{}", None, None),
    ('{"event":1.50}', "1.50", None), ('{"x":{"event":2.0},"event":-1E3}', "-1E3", None), ('{"event":"a 1.50 \\" 2.50","x":0.10}', 'a 1.50 " 2.50', None),
    ('{"event":"don\'t"}', "don't", None), ('{\n"event":"x"\n}\n', "x", None), ('{"event":"x","event_":"x"} {}', None, "invalid_json"),
    ("[1]", None, "not_object"), ("5", None, "not_object"), ("null", None, "not_object"), (None, None, "null_payload"),
]


def test_only_valid_json_objects_are_read(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PAYLOADS)], "i int, p string")
    read = with_payload_fields(df, "p", ["event"]).withColumn("status", payload_status(F.col("p"))).orderBy("i").collect()
    assert [(r["p"], r["event"], r["status"]) for r in read] == PAYLOADS


def test_text_that_looks_like_json_is_no_nested_value(spark):
    df = spark.createDataFrame([('{"a":"[1]","b":[1],"c":{},"d":null}',), ('{"a":"{}","b":"x"}',)], "event_details string")
    got = {r["key"]: (r["events"], r["null_values"], r["object_values"]) for r in web.payload_key_counts(df).collect()}
    assert got == {"a": (2, 0, 0), "b": (2, 0, 1), "c": (1, 0, 1), "d": (1, 1, 0)}


def test_case_is_mapped_character_by_character(spark):
    df = spark.createDataFrame([(" Straße ",), ("ñandú",), ("İSΣ",), ("ᾳŉΑΣ",), (None,)], "t string")
    got = [tuple(r) for r in df.select(norm_key("t"), lower_key("t")).collect()]
    assert got == [("STRAßE", "straße"), ("ÑANDÚ", "ñandú"), ("İSΣ", "isσ"), ("ᾼŉΑΣ", "ᾳŉασ"), (None, None)]


def test_split_ranking_keeps_null_keys(spark):
    df = spark.createDataFrame([(None, 3), (None, 1), (7, 2)], "k int, v int")
    got = {(r["k"], r["v"], r["rank"]) for r in rank_within_split(df, ["k"], [F.col("v").asc()]).collect()}
    assert got == {(None, 1, 1), (None, 3, 2), (7, 2, 1)}


def test_strict_daily_report_fails_on_invalid_json_only(spark):
    at = dt.datetime(2024, 1, 1, 9)
    good = [(1, "s", None, at, '{"event":"view_recipe","recipe_id":"r1"}'), (2, "s", None, at, None), (3, "s", None, at, "[1]")]
    activity = table(spark, "website_activity", good)
    assert web.daily_session_report(activity, strict=True).collect() == web.daily_session_report(activity).collect() != []
    cut = table(spark, "website_activity", [*good, (4, "s", None, at, '{"event":"sea')])
    assert len(web.daily_session_report(cut).collect()) == 1
    with pytest.raises(Exception, match="not valid JSON"):
        web.daily_session_report(cut, strict=True).collect()
