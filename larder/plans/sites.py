"""Choosing warehouse sites close to the customers."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import METERS_PER_MILE, great_circle_m, unit_vector
from larder.operators.geo import gazetteer, geocode, has_coordinates
from larder.operators.ranking import top_n_per_group
from larder.session import shared_dir

#: Warehouses to place, and steps after which their search ends at the latest.
SITES, STEPS = 10, 40
#: A step that shortens the mean distance by less than this share is the last.
SETTLED = 1e-4
#: Distance (Earth radii, about 80 miles) below which a city pulls no harder at
#: its point; a point that starts on a city would stay there otherwise.
NEAR = 0.02
#: Cities around the middle of a group that are compared exactly.
CANDIDATES = 40

Point = tuple[float, float, float]


def _nearest(points: list[Point]) -> Column:
    """Struct of the straight distance through the unit sphere to the nearest
    point (``far``) and its number (``site``)."""
    # One constant array, so that every step can run the code compiled for the first.
    held = F.array(*[F.struct(*[F.lit(v).alias(c) for c, v in zip("xyz", p)]) for p in points])
    far = lambda p: F.sqrt(F.pow(F.col("x") - p["x"], 2) + F.pow(F.col("y") - p["y"], 2) + F.pow(F.col("z") - p["z"], 2))
    return F.array_min(F.transform(held, lambda p, i: F.struct(far(p).alias("far"), i.alias("site"))))


def demand_cities(addresses: DataFrame, cities: DataFrame) -> DataFrame:
    """Gazetteer cities with their placed addresses ``n``, location, and place
    on the unit sphere."""
    placed = geocode(addresses.select("customer_city", "customer_state"), "customer_city", "customer_state", gazetteer(cities))
    x, y, z = unit_vector(F.col("geo_location"))
    return (placed.where(has_coordinates(F.col("geo_location"))).groupBy("city_name", "state_abbr", "geo_location")
            .agg(F.count(F.lit(1)).alias("n")).withColumns({"x": x, "y": y, "z": z}))


def middles(demand: DataFrame, points: list[Point], steps: int = STEPS) -> list[Point]:
    """Move each point to where the addresses nearest to it have the shortest
    way. A step divides the cities among the points and takes, for each point,
    their mean weighted by addresses over distance. Only one sum a point comes
    back from a step."""
    before = math.inf
    for _ in range(steps):
        split = demand.withColumn("near", _nearest(points))
        pull = F.col("n") / F.greatest(F.col("near.far"), F.lit(NEAR))
        sums = split.groupBy("near.site").agg(*[F.sum(pull * F.col(c)).alias(c) for c in "xyz"], F.sum(F.col("n") * F.col("near.far")).alias("way")).collect()
        for r in sums:
            length = math.hypot(r.x, r.y, r.z)
            points = [*points[:r.site], (r.x / length, r.y / length, r.z / length), *points[r.site + 1:]]
        way = sum(r.way for r in sums)
        if way >= before * (1 - SETTLED):
            break
        before = way
    return points


def best_cities(demand: DataFrame, points: list[Point]) -> list[Point]:
    """For each group of cities nearest to one point, the city with the shortest
    way to the group's addresses, among the ``CANDIDATES`` next to the point."""
    split = demand.withColumn("near", _nearest(points)).select("city_name", "state_abbr", "n", "x", "y", "z", "near.site", "near.far")
    some = top_n_per_group(split, ["site"], [F.col("far").asc(), F.col("state_abbr").asc(), F.col("city_name").asc()], CANDIDATES)
    some = some.select("site", "rank", *[F.col(c).alias(f"_{c}") for c in "xyz"])
    arc = F.asin(F.least(F.lit(1.0), F.sqrt(sum(F.pow(F.col(c) - F.col(f"_{c}"), 2) for c in "xyz")) / 2))
    ways = split.join(some, "site").groupBy("site", "rank", "_x", "_y", "_z").agg(F.sum(F.col("n") * arc).alias("way"))
    chosen = ways.groupBy("site").agg(F.min(F.struct("way", "rank", "_x", "_y", "_z")).alias("best"))
    return [(r._x, r._y, r._z) for r in chosen.select("best.*").collect()]


def warehouse_site_selection(addresses: DataFrame, cities: DataFrame, sites: int = SITES) -> DataFrame:
    """``sites`` cities with customers that keep the way to all addresses short
    (all such cities, if there are fewer), with the addresses nearest to each and
    their mean miles. The search starts at the cities with most addresses and
    ends at a local best; only the sites' coordinates reach the driver."""
    shared_dir(addresses.sparkSession)
    demand = demand_cities(addresses, cities).checkpoint()
    first = demand.orderBy(F.desc("n"), "state_abbr", "city_name").limit(sites).select("x", "y", "z").collect()
    points = [tuple(r) for r in first]
    if not points:
        return demand.select("city_name", "state_abbr", F.col("n").alias("addresses"), F.lit(0.0).alias("mean_miles"))
    if len(points) == sites:
        points = best_cities(demand, middles(demand, points))
    while len(points) < len(first):  # a point that no city is nearest to gives way to the worst served city
        worst = demand.orderBy(F.desc(F.col("n") * _nearest(points)["far"]), "state_abbr", "city_name").select("x", "y", "z").first()
        points.append(tuple(worst))
    split = demand.withColumn("near", _nearest(points))
    site = split.where("near.far < 1e-9").select(F.col("near.site"), "city_name", "state_abbr", F.col("geo_location").alias("at"))
    one = site.groupBy("site").agg(F.min(F.struct("state_abbr", "city_name", "at")).alias("city"))
    miles = great_circle_m(F.col("geo_location.lat"), F.col("geo_location.lon"), F.col("city.at.lat"), F.col("city.at.lon")) / METERS_PER_MILE
    return (split.select("near.site", "n", "geo_location").join(one, "site").groupBy("city.city_name", "city.state_abbr")
            .agg(F.sum("n").alias("addresses"), (F.sum(F.col("n") * miles) / F.sum("n")).alias("mean_miles")))
