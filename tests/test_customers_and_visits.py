"""Recommendations, identities, spellings, visits, searches, retention, outages
and sites against plain versions that compare everything, on small tables with
nulls and repeats and on made-up rows with one very large group."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from larder import jobs, queries
from larder.operators.ranking import next_within_split
from larder.operators.spelling import closest_names
from larder.plans import visits
from larder.sources.schemas import schema_of
from tests import plain

ROOTS = pytest.mark.parametrize("scale", ["tiny", "odd"])


def payload(text):
    try:
        found = json.loads(text or "")
    except ValueError:
        return {}
    return found if isinstance(found, dict) else {}


def events(root):
    """Distinct events with a session, by session in order of time and id."""
    by_session = defaultdict(list)
    for r in {r["event_id"]: r for r in plain.rows(root, "website_activity")}.values():
        if r["session_id"] is not None:
            by_session[r["session_id"]].append(r)
    return {s: sorted(rs, key=lambda r: (r["event_timestamp"], r["event_id"])) for s, rs in by_session.items()}


def plain_visits(by_session):
    out = set()
    for session, rows in by_session.items():
        cuts = [i for i in range(1, len(rows)) if rows[i]["event_timestamp"] - rows[i - 1]["event_timestamp"] > dt.timedelta(minutes=30)]
        for number, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(rows)]), 1):
            first, last = rows[a]["event_timestamp"], rows[b - 1]["event_timestamp"]
            length = last.replace(microsecond=0) - first.replace(microsecond=0)
            out.add((session, number, first, last, int(length.total_seconds()), b - a))
    return out


def plain_searches(by_session):
    searches, sessions, viewed = Counter(), defaultdict(set), Counter()
    for session, rows in by_session.items():
        steps = [(p.get("event"), p.get("query")) for p in (payload(r["event_details"]) for r in rows)]
        steps = [(e.strip("*") if isinstance(e, str) else e, q) for e, q in steps]
        steps = [s for s in steps if s[0] in ("search", "view_recipe")]
        for (event, query), after in zip(steps, [*steps[1:], (None, None)]):
            term = query.strip(" ").lower() if isinstance(query, str) else ""
            if event == "search" and term:
                searches[term] += 1
                sessions[term].add(session)
                viewed[term] += after[0] == "view_recipe"
    return {(t, n, len(sessions[t]), viewed[t]) for t, n in searches.items()}


@ROOTS
def test_visits_and_searches(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert {tuple(r) for r in queries.website_visits(spark, root).collect()} == plain_visits(events(root))
    assert {tuple(r) for r in queries.search_term_outcomes(spark, root).collect()} == plain_searches(events(root))


def test_visits_and_searches_of_a_crawler(spark, tmp_path):
    """Made up: one session holds half of the events, with pauses of exactly half
    an hour, equal times, copies, and searches without a text."""
    rng, start = random.Random(4), dt.datetime(2024, 3, 1)
    rows = []
    for i in range(3000):
        event = rng.choice(["search", "view_recipe", "view_page"])
        details = {"event": event, "query": rng.choice([" Soup ", "soup", "PIE", "", None, 5])}
        at = start + dt.timedelta(minutes=30 * rng.randrange(900)) + dt.timedelta(microseconds=rng.choice([0, 0, 1, 900_000]))
        rows.append((i, "crawler" if i % 2 else f"s{rng.randrange(40)}", None, at, json.dumps(details)))
    df = spark.createDataFrame(rows + rows[::7], schema_of("website_activity")).repartition(5)
    df.write.parquet(f"{tmp_path}/website_activity.parquet")
    want = events(tmp_path)
    assert {tuple(r) for r in visits.website_visits(df).collect()} == plain_visits(want)
    assert {tuple(r) for r in visits.search_term_outcomes(df).collect()} == plain_searches(want)
    assert visits.website_visits(df.limit(0)).count() == visits.search_term_outcomes(df.limit(0)).count() == 0


def test_next_row_of_null_groups_and_values(spark):
    df = spark.createDataFrame([(None, 1, "a"), (None, 2, None), (None, 3, "c"), (7, 1, "d")], "k int, at int, v string")
    got = {(r.k, r["at"], r.n) for r in next_within_split(df, ["k"], ["at"], "v", "n", 3).collect()}
    assert got == {(None, 1, None), (None, 2, "c"), (None, 3, None), (7, 1, None)}


def plain_recommendations(viewed):
    viewers = defaultdict(set)
    for user, recipe in viewed:
        viewers[recipe].add(user)
    seen = defaultdict(set)
    for user, recipe in viewed:
        seen[user].add(recipe)
    likeness = defaultdict(dict)
    for a in viewers:
        for b in viewers:
            if a != b and (both := len(viewers[a] & viewers[b])):
                likeness[a][b] = both / math.sqrt(len(viewers[a]) * len(viewers[b]))
    out = {}
    for user, own in seen.items():
        score = defaultdict(float)
        for a in own:
            for b, s in likeness[a].items():
                if b not in own:
                    score[b] += s
        best = sorted(((-plain.half_up(s, 9), b) for b, s in score.items()))[:5]
        out |= {(user, place): (b, -s) for place, (s, b) in enumerate(best, 1)}
    return out


def shuffled_rows(node):
    """Rows of the largest shuffle below ``node`` of a plan that has run."""
    name = node.getClass().getSimpleName()
    inner = [node.executedPlan()] if name == "AdaptiveSparkPlanExec" else [node.plan()] if name.endswith("QueryStageExec") else [
        node.children().apply(i) for i in range(node.children().size())]
    own = node.metrics().get("shuffleRecordsWritten")
    return max([own.get().value() if own.isDefined() else 0, *map(shuffled_rows, inner)])


def plain_groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, before = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(before[j] + 1, row[-1] + 1, before[j - 1] + (x != y)))
    return row[-1]


def test_closest_names_equal_a_full_comparison(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choices("abñ ", k=rng.randrange(7)))
    asked = [(rng.choice("XY"), word()) for _ in range(150)] + [("X", "a" * 5000), ("X", None), (None, "ab")]
    known = [(rng.choice("XY"), word()) for _ in range(60)] + [("X", None), (None, "ab")]
    got = {(r.s, r.t): r.closest for r in closest_names(spark.createDataFrame(asked, "s string, t string"), spark.createDataFrame(known, "s string, t string"), "s", "t").collect()}
    want = {}
    for s, t in asked:
        near = min(((edits(t, k), k) for z, k in known if z == s and k is not None and len(t) < 100), default=(9, "")) if s and t is not None else (9, "")
        if near[0] <= 2:
            want[s, t] = near[1]
    assert got == want


@ROOTS
def test_place_suggestions(spark, request, scale):
    root = request.getfixturevalue(scale)
    towns = set(plain.gazetteer(root))
    by_state, by_name = defaultdict(set), defaultdict(set)
    for city, state in towns:
        by_state[state].add(city)
        by_name[city].add(state)
    want = set()
    for r in plain.rows(root, "customer_address"):
        city, state = plain.upper(r["customer_city"]), plain.upper(r["customer_state"])
        if city is None or (city, state) in towns:
            continue
        near = min(((edits(city, c), c) for c in by_state.get(state, ()) if abs(len(c) - len(city)) <= 2), default=(9, ""))
        if near[0] <= 2:
            found = near[1], state, "spelling"
        else:
            found = (city, *by_name[city], "state") if len(by_name.get(city, ())) == 1 else (None, None, "unknown")
        want.add((r["address_id"], r["customer_city"], r["customer_state"], *found))
    assert {tuple(r) for r in queries.address_place_suggestions(spark, root).collect()} == want


def plain_outages(root):
    towns, impact = plain.gazetteer(root), defaultdict(list)
    for town, n in Counter(t for *_, t in plain.located(root)).items():
        near = plain.suppliers_by_distance(root, town, towns=towns)[:2]
        if near:
            impact[near[0][1]] += [(near[0][0], near[1][0] if len(near) > 1 else None)] * n
    out = {}
    for r in plain.rows(root, "supplier_info"):
        served = impact[r["supplier_id"]]
        backed = [(a, b) for a, b in served if b is not None]
        out[r["supplier_id"]] = (r["supplier_name"], len(served), len(served) - len(backed), pytest.approx(sum(b - a for a, b in backed) / len(backed)) if backed else None,
                                 max((b for _, b in backed), default=None))
    return out


@ROOTS
def test_outages(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert {r.supplier_id: tuple(r)[1:] for r in queries.supplier_outage_impact(spark, root).collect()} == plain_outages(root)


def made_up_places(spark, root, suppliers):
    rng = random.Random(len(suppliers))
    cities = [(i, f"T{i}", "S", "TX", (rng.uniform(-80, 80), rng.uniform(-180, 180))) for i in range(60)] + [(99, "NOWHERE", "S", "TX", (None, 1.0))]
    addresses = [(i, i % 50, f"t{rng.randrange(60)} " if i % 3 else "T0", "TX") for i in range(300)] + [(900, 1, "NOWHERE", "TX")]
    people = [(i, "F", "L", None) for i in range(50)]
    for name, data in (("us_cities", cities), ("customer_address", addresses), ("customer_data", people), ("supplier_info", suppliers)):
        spark.createDataFrame(data, schema_of(name)).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("towns", [["T0"] * 5 + ["T1", "T2", "T2", "T40"], ["T7"], ["T7", "NOWHERE"], ["NOWHERE"], []])
def test_outages_with_suppliers_in_one_town(spark, tmp_path, towns):
    root = made_up_places(spark, tmp_path, [(i, f"S{i}", t, "TX") for i, t in enumerate(towns)])
    assert {r.supplier_id: tuple(r)[1:] for r in queries.supplier_outage_impact(spark, root).collect()} == plain_outages(root)


def demand(root):
    towns = plain.gazetteer(root)
    n = Counter((plain.upper(r["customer_city"]), plain.upper(r["customer_state"])) for r in plain.rows(root, "customer_address"))
    return {t: (n[t], towns[t]) for t in n if towns.get(t) and None not in towns[t].values()}


def yardstick(cities, sites=10):
    """Mean miles after ten rounds of assigning cities and taking each group's best one."""
    far = {(a, b): plain.miles(cities[a][1], cities[b][1]) for a in cities for b in cities}
    chosen = sorted(cities, key=lambda c: (-cities[c][0], c[1], c[0]))[:sites]
    for _ in range(10):
        groups = defaultdict(list)
        for c in cities:
            groups[min(chosen, key=lambda s: far[s, c])].append(c)
        chosen = [min(g, key=lambda s: sum(cities[c][0] * far[s, c] for c in g)) for g in groups.values()]
    return sum(n * min(far[s, c] for s in chosen) for c, (n, _) in cities.items()) / sum(n for n, _ in cities.values())


@pytest.mark.parametrize("scale", ["tiny", "small"])
def test_sites_are_as_good_as_the_yardstick(spark, request, scale):
    root = request.getfixturevalue(scale)
    cities, found = demand(root), queries.warehouse_site_selection(spark, root).collect()
    at = [(r.city_name, r.state_abbr) for r in found]
    assert len(set(at)) == 10 and set(at) <= set(cities)
    assert sum(r.addresses for r in found) == sum(n for n, _ in cities.values())
    mean = sum(r.addresses * r.mean_miles for r in found) / sum(r.addresses for r in found)
    best = sum(n * min(plain.miles(cities[s][1], p) for s in at) for n, p in cities.values()) / sum(n for n, _ in cities.values())
    assert mean == pytest.approx(best) and mean <= 1.05 * yardstick(cities)


def test_sites_of_few_cities(spark, tmp_path):
    root = made_up_places(spark, tmp_path, [])
    addresses = spark.read.parquet(f"{root}/customer_address.parquet").where("customer_city like '%1%' and address_id < 60")
    from larder.plans.sites import warehouse_site_selection
    cities = spark.read.parquet(f"{root}/us_cities.parquet")
    found = warehouse_site_selection(addresses, cities, sites=50).collect()
    assert len(found) == addresses.select(F.trim("customer_city")).distinct().count() and all(r.mean_miles == 0 for r in found)
    assert warehouse_site_selection(addresses.limit(0), cities).count() == 0


def test_strict_load_publishes_only_valid_logs(spark, tmp_path):
    """Made-up payloads; the second log holds one that is cut off."""
    at = dt.datetime(2024, 1, 1)
    good = [(i, "s", None, at, p) for i, p in enumerate(['{"event":"x"}', None, "[1]", ' {"a":1,"a":2} '])]
    logs = {"good": good, "bad": [*good, (9, "s", None, at, '{"event":"x"'), (7, "s", None, at, "")], "empty": []}
    for name, rows in logs.items():
        spark.createDataFrame(rows, schema_of("website_activity")).write.parquet(f"{tmp_path}/{name}/website_activity.parquet")
    target = f"{tmp_path}/table"
    run = lambda name: tuple(jobs.strict_event_load(spark, f"{tmp_path}/{name}", target).first())
    held = lambda: sorted(r.event_id for r in jobs.published_events(spark, target).collect())
    assert run("bad") == (6, 2, 7, False) and jobs.published_events(spark, target) is None
    assert run("good") == (4, 0, None, True) and held() == [0, 1, 2, 3]
    assert run("bad") == (6, 2, 7, False) and held() == [0, 1, 2, 3]
    # A run that stops after writing its rows has published nothing either.
    jobs.write_table(spark.read.parquet(f"{tmp_path}/bad/website_activity.parquet"), jobs.versions.new_folder(target, "events"))
    assert held() == [0, 1, 2, 3]
    assert run("empty") == (0, 0, None, True) and held() == []


def plain_effort(by_session):
    """Date: visits, those with a recipe, those in vain, searches before the recipe, their rounded mean."""
    days = defaultdict(lambda: [0, 0, 0, 0])
    for rows in by_session.values():
        cuts = [i for i in range(1, len(rows)) if rows[i]["event_timestamp"] - rows[i - 1]["event_timestamp"] > dt.timedelta(minutes=30)]
        for a, b in zip([0, *cuts], [*cuts, len(rows)]):
            steps = [(r["event_timestamp"], str(payload(r["event_details"]).get("event")).strip("*")) for r in rows[a:b]]
            searches, day = [at for at, e in steps if e == "search"], days[steps[0][0].date()]
            first = min((at for at, e in steps if e == "view_recipe"), default=None)
            day[0] += 1
            if first is None:
                day[2] += bool(searches)
            else:
                day[1] += 1
                day[3] += sum(at < first for at in searches)
    return {(d, *n, int(plain.half_up(n[3] / n[1], 0)) if n[1] else None) for d, n in days.items()}


def plain_automated(by_session, rest=dt.timedelta(hours=6), awake=dt.timedelta(hours=24)):
    out = {}
    for session, rows in by_session.items():
        start = before = rows[0]["event_timestamp"]
        for r in rows:
            if r["event_timestamp"] - before > rest:
                start = r["event_timestamp"]
            before = r["event_timestamp"]
            if before - start > awake:
                out[session] = len(rows)
    return out


@ROOTS
def test_search_effort_of_visits(spark, request, scale):
    root = request.getfixturevalue(scale)
    assert {tuple(r) for r in queries.daily_visit_search_effort(spark, root).collect()} == plain_effort(events(root))


def log(spark, path, rows):
    df = spark.createDataFrame(rows, schema_of("website_activity")).repartition(5)
    df.write.parquet(f"{path}/website_activity.parquet")
    return df


def test_search_effort_of_a_crawler(spark, tmp_path):
    """Made up: one session with half of the events, equal times, and pauses of exactly half an hour."""
    rng, start, rows = random.Random(8), dt.datetime(2024, 3, 1, 12), []
    for i in range(3000):
        event = rng.choice(["search", "search", "view_page", "*view_recipe*", "SEARCH"] if rng.random() < 0.4 else ["search", "view_page"])
        at = start + dt.timedelta(minutes=15 * rng.randrange(4000)) + dt.timedelta(microseconds=rng.choice([0, 0, 1]))
        rows.append((i, "crawler" if i % 2 else f"s{rng.randrange(40)}", None, at, json.dumps({"event": event})))
    df = log(spark, tmp_path, rows + rows[::7])
    assert {tuple(r) for r in visits.daily_visit_search_effort(df).collect()} == plain_effort(events(tmp_path))
    assert visits.daily_visit_search_effort(df.limit(0)).count() == 0


@ROOTS
def test_event_log_of_people(spark, request, scale, tmp_path):
    root = request.getfixturevalue(scale)
    automated, source = plain_automated(events(root)), {r["event_id"]: r for r in plain.rows(root, "website_activity")}
    got = jobs.human_event_log(spark, root, str(tmp_path / "out"))
    want = {tuple(r.values()) for r in source.values() if r["session_id"] not in automated}
    assert got.count() == len(want) and {tuple(r) for r in got.collect()} == want
    found = spark.read.parquet(str(tmp_path / "out/automated_sessions")).collect()
    assert automated and {tuple(r) for r in found} == set(automated.items())


def test_only_sessions_without_rest_are_automated(spark, tmp_path):
    """Made up: pauses of exactly six hours and runs of exactly a day are at the limit."""
    start, hours = dt.datetime(2024, 3, 1), {
        "day": [0, 6, 12, 18, 24], "longer": [0, 6, 12, 18, 24, 24.001], "rests": [0, 6, 12.001, 18, 24, 30, 36],
        "later": [0, 50, 56, 62, 68, 74, 75], None: range(0, 60, 3)}
    rows = [(s, h) for s, hs in hours.items() for h in hs]
    df = log(spark, tmp_path, [(i, s, None, start + dt.timedelta(hours=h), None) for i, (s, h) in enumerate(rows)])
    found = visits.automated_sessions(df)
    assert {tuple(r) for r in found.collect()} == {("longer", 6), ("later", 7)} == set(plain_automated(events(tmp_path)).items())
    left = visits.human_events(df, found)
    assert left.count() == len(rows) - 13 and visits.automated_sessions(left).count() == 0
