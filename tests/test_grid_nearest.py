"""The grid nearest-neighbour search returns exactly what comparing every
origin with every target returns, including near the poles, across the
antimeridian, inside dense clusters and with rounding ties."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.functions.geo import miles_between
from larder.operators.geo import nearest_neighbor


def _points(rng, n, clusters):
    lat = rng.uniform(-90, 90, n)
    lon = rng.uniform(-180, 180, n)
    k = n // 3
    lat[:k] = rng.choice([89.9, -89.95, 0.0, 45.0], k) + rng.normal(0, 0.01, k)
    lon[:k] = rng.choice([179.99, -179.99, 0.0, 12.0], k) + rng.normal(0, 0.01, k)
    lat = np.clip(lat, -90, 90)
    lon = (lon + 180) % 360 - 180
    if clusters:
        lat[k:2 * k] = 40.0 + rng.normal(0, 0.001, k)
        lon[k:2 * k] = -100.0 + rng.normal(0, 0.001, k)
    return [(i, (float(a), float(b))) for i, (a, b) in enumerate(zip(lat, lon))]


def _brute_force(origins, targets, scale):
    pairs = origins.crossJoin(targets).withColumn("miles", miles_between(F.col("o"), F.col("t")))
    rank = F.col("miles") if scale is None else F.round("miles", scale)
    best = F.min_by(F.struct("tid", "miles"), F.struct(rank.alias("d"), F.col("tid").alias("k")))
    return {r["oid"]: (r["b"]["tid"], r["b"]["miles"])
            for r in pairs.groupBy("oid").agg(best.alias("b")).collect()}


@pytest.mark.parametrize("seed,scale,clusters", [(1, 1, False), (2, None, True), (3, 0, True), (4, 1, True)])
def test_grid_equals_brute_force(spark, seed, scale, clusters):
    rng = np.random.default_rng(seed)
    origins = spark.createDataFrame(_points(rng, 300, clusters), "oid long, o struct<lat: double, lon: double>")
    targets = spark.createDataFrame(_points(rng, 60, clusters), "tid long, t struct<lat: double, lon: double>")
    got = {r["oid"]: (r["tid"], r["miles"]) for r in
           nearest_neighbor(origins, ["oid"], "o", targets, "tid", "t", rank_scale=scale).collect()}
    want = _brute_force(origins, targets, scale)
    assert got.keys() == want.keys()
    for k, (tid, miles) in want.items():
        assert got[k][0] == tid, (k, got[k], want[k])
        assert got[k][1] == pytest.approx(miles, rel=1e-12, abs=1e-9)


def test_single_far_target_is_found(spark):
    origins = spark.createDataFrame([(1, (89.0, 0.0)), (2, (-60.0, 170.0))], "oid long, o struct<lat: double, lon: double>")
    targets = spark.createDataFrame([(9, (-89.5, -179.0))], "tid long, t struct<lat: double, lon: double>")
    got = {r["oid"]: r["tid"] for r in nearest_neighbor(origins, ["oid"], "o", targets, "tid", "t").collect()}
    assert got == {1: 9, 2: 9}


@pytest.mark.parametrize("seed,radius", [(5, 50.0), (6, 700.0), (7, 13000.0)])
def test_radius_pairs_equal_brute_force(spark, seed, radius):
    from larder.operators.geo import distance_matrix
    rng = np.random.default_rng(seed)
    origins = spark.createDataFrame(_points(rng, 200, True), "oid long, o struct<lat: double, lon: double>")
    targets = spark.createDataFrame(_points(rng, 80, True), "tid long, t struct<lat: double, lon: double>")
    got = {(r["oid"], r["tid"]): r["distance_miles"] for r in
           distance_matrix(origins, ["oid"], "o", targets, ["tid"], "t", radius).collect()}
    pairs = origins.crossJoin(targets).withColumn("m", miles_between(F.col("o"), F.col("t")))
    want = {(r["oid"], r["tid"]): round(r["m"], 1) for r in pairs.where(F.col("m") <= radius).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(v, abs=0.051) for k, v in want.items())
