"""Randomised properties checked against plain-Python references: payload
field extraction against the json module, distances and rounding against a
Python haversine."""

from __future__ import annotations

import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE, miles_between, rounded_miles, whole_miles
from larder.operators.sessions import extract_event_fields

ALPHABET = ["a", "Z", "é", "ñ", "\"", "\\", "*", " ", "/", "☃", "\n", "1", "{", "}"]


def random_value(rng):
    kind = rng.randrange(6)
    if kind == 0:
        return "".join(rng.choice(ALPHABET) for _ in range(rng.randrange(0, 12)))
    if kind == 1:
        return rng.randrange(-10**9, 10**9)
    if kind == 2:
        return None
    if kind == 3:
        return {"x": rng.randrange(100), "y": [1, "b"]}
    if kind == 4:
        return rng.choice([True, False])
    return "*" * rng.randrange(3) + "view" + "*" * rng.randrange(3)


def reference(text, key):
    """What a reader of the payload expects: decoded strings, integers as
    their digits, JSON null and missing keys as null, then '*' stripped."""
    try:
        obj = json.loads(text)
    except (TypeError, ValueError):
        return None
    if not isinstance(obj, dict) or key not in obj or obj[key] is None:
        return None
    v = obj[key]
    if isinstance(v, bool):
        s = "true" if v else "false"
    elif isinstance(v, int):
        s = str(v)
    elif isinstance(v, str):
        s = v
    else:
        s = json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return s.strip("*")


def test_payload_fields_match_the_json_module(spark):
    # Random made-up payloads; some are deliberately cut off or not objects.
    rng = random.Random(7)
    rows = []
    for i in range(600):
        obj = {k: random_value(rng) for k in ("event", "page", "recipe_id", "query") if rng.random() < 0.8}
        text = json.dumps(obj, ensure_ascii=rng.random() < 0.5, separators=rng.choice([(",", ":"), (", ", ": ")]))
        r = rng.random()
        if r < 0.1:
            text = text[: rng.randrange(1, max(2, len(text)))]
        elif r < 0.13:
            text = None
        elif r < 0.16:
            text = json.dumps([obj])
        rows.append((i, text))
    df = spark.createDataFrame(rows, "id int, payload string")
    got = {r["id"]: (r["e"], r["p"], r["r"]) for r in
           extract_event_fields(df.withColumn("ts", F.lit(None).cast("timestamp_ntz")), "payload",
                                {"event": "e", "page": "p", "recipe_id": "r"}, "ts").collect()}
    for i, text in rows:
        want = tuple(reference(text, k) for k in ("event", "page", "recipe_id"))
        assert got[i] == want, (text, got[i], want)


def py_miles(a, b):
    p1, p2 = math.radians(a[0]), math.radians(b[0])
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h))) / METERS_PER_MILE


def half_up(x, places):
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP))


def test_miles_and_rounding_match_python(spark):
    rng = random.Random(11)
    pts = [((rng.uniform(-90, 90), rng.uniform(-180, 180)), (rng.uniform(-90, 90), rng.uniform(-180, 180)))
           for _ in range(500)]
    df = spark.createDataFrame(pts, "a struct<lat: double, lon: double>, b struct<lat: double, lon: double>")
    m = miles_between(F.col("a"), F.col("b"))
    out = df.select(m.alias("m"), rounded_miles(m).alias("r"), whole_miles(m).alias("w")).collect()
    for (a, b), row in zip(pts, out):
        want = py_miles(a, b)
        assert abs(row["m"] - want) <= 1e-9 * max(1.0, want)
        assert row["r"] == half_up(row["m"], 1)
        assert row["w"] == int(half_up(row["m"], 0))
