"""Placing rows on the map and finding nearest neighbours.

Places are found through a city gazetteer keyed by normalised (city, state).
Nearest-neighbour search is exact but never forms all origin-target pairs: both
sides are laid on a multi-level Cartesian grid over the unit sphere and each
origin is compared only with targets in the 3x3x3 block of cells around it, at
a level coarse enough to be provably complete.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.geo import EARTH_RADIUS_M, METERS_PER_MILE, miles_between, unit_vector, whole_miles
from larder.functions.text import norm_key
from larder.operators.dedupe import dedupe_by_key
from larder.operators.ranking import top_n_per_group

# Edge of a grid cell on the unit sphere at the finest level (about 6.4 km).
GRID_BASE = 0.001
# Number of grid levels; each doubles the edge. At the top level
# (0.001 * 2**11 > 2) one block covers the whole sphere.
GRID_LEVELS = 12


def normalized_gazetteer(cities: DataFrame) -> DataFrame:
    """Gazetteer rows with names, state names and codes trimmed and upper-cased."""
    return cities.select(
        "city_id",
        norm_key("city_name").alias("city_name"),
        norm_key("state_name").alias("state_name"),
        norm_key("state_abbr").alias("state_abbr"),
        "geo_location",
    )


def gazetteer(cities: DataFrame) -> DataFrame:
    """One row per normalised (city_name, state_abbr); the row with the lowest
    city_id survives whole. Repeats are re-imports of the same place."""
    return dedupe_by_key(normalized_gazetteer(cities), ["city_name", "state_abbr"], "city_id")


def geocode(df: DataFrame, city_col: str, state_col: str, places: DataFrame,
          how: str = "inner") -> DataFrame:
    """Attach ``city_name``, ``state_abbr`` and ``geo_location`` of the gazetteer
    row matching the normalised city and state of each row.

    ``inner`` drops rows that cannot be placed, ``left`` keeps them with null
    location. A null city or state never matches. ``places`` is a deduplicated
    gazetteer, so no row is repeated.
    """
    keyed = df.withColumn("city_name", norm_key(city_col)).withColumn("state_abbr", norm_key(state_col))
    return keyed.join(places.select("city_name", "state_abbr", "geo_location"),
                      ["city_name", "state_abbr"], how)


def has_coordinates(point: Column) -> Column:
    return point.isNotNull() & point["lat"].isNotNull() & point["lon"].isNotNull()


def _with_unit_vector(df: DataFrame, point: str, prefix: str) -> DataFrame:
    x, y, z = unit_vector(F.col(point))
    return df.withColumns({f"{prefix}x": x, f"{prefix}y": y, f"{prefix}z": z})


def _cell(v: Column, level: Column) -> Column:
    edge = F.lit(GRID_BASE) * F.pow(F.lit(2.0), level.cast("double"))
    return F.floor(v / edge).cast("long")


def _offsets() -> Column:
    return F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                     for dx, dy, dz in product((-1, 0, 1), repeat=3)])


def _levels() -> Column:
    return F.sequence(F.lit(0), F.lit(GRID_LEVELS - 1))


def _cells_at_levels(df: DataFrame, prefix: str) -> DataFrame:
    """One row per grid level with the cell holding the point."""
    lv = df.withColumn("level", F.explode(_levels()))
    return lv.withColumns({
        "cx": _cell(F.col(f"{prefix}x"), F.col("level")),
        "cy": _cell(F.col(f"{prefix}y"), F.col("level")),
        "cz": _cell(F.col(f"{prefix}z"), F.col("level")),
    })


def _neighbours(df: DataFrame) -> DataFrame:
    """Replace each (cx, cy, cz) by the 27 cells of the block around it."""
    off = df.withColumn("_o", F.explode(_offsets()))
    return off.withColumns({
        "cx": F.col("cx") + F.col("_o.dx"),
        "cy": F.col("cy") + F.col("_o.dy"),
        "cz": F.col("cz") + F.col("_o.dz"),
    }).drop("_o")


def nearest_neighbor(origins: DataFrame, origin_keys: Sequence[str], origin_point: str,
                    targets: DataFrame, target_key: str, target_point: str,
                    target_cols: Sequence[str] = (), rank_scale: int | None = 1,
                    search_partitions: int | None = None) -> DataFrame:
    """For every origin, the target with the least distance.

    ``origins`` and ``targets`` must carry non-null coordinates. Targets are
    ranked by miles rounded half away from zero to ``rank_scale`` decimals, or
    by exact distance when ``rank_scale`` is None; ties go to the least
    ``target_key``. Returns ``origin_keys``, ``target_key``, ``target_cols`` and
    the unrounded ``miles``. Origins get no row only when there are no targets.

    Why it is exact: at level l the cells have edge h = GRID_BASE * 2**l. Let l*
    be the finest level whose 3x3x3 block around the origin holds a target; that
    target lies within chord 2*sqrt(3)*h. The search runs at level l*+2 (edge
    4h), whose block contains every point nearer than chord 4h, and that covers
    the nearest target plus the rounding slack (up to one mile, so
    ``rank_scale`` must be at least 0). Chord never exceeds arc, so the bound
    carries over to great-circle distance. Where l*+2 would pass the top level,
    the top level is used; its block covers the whole sphere.

    Each origin fans out to 27 cells and then to every target in them, while
    the shuffle before that fan-out is tiny, so adaptive execution would run
    it in very few tasks. ``search_partitions`` spreads the origins over that
    many tasks first (size it from the number of origins).
    """
    if rank_scale is not None and rank_scale < 0:
        raise ValueError("rank_scale must be None or at least 0")
    o = _with_unit_vector(origins.select(*origin_keys, F.col(origin_point).alias("_op")), "_op", "_o")
    t = _with_unit_vector(
        targets.select(F.col(target_key), *target_cols, F.col(target_point).alias("_tp")), "_tp", "_t")

    t_cells = _cells_at_levels(t, "_t")
    occupied = _neighbours(t_cells.select("level", "cx", "cy", "cz").distinct()) \
        .select("level", "cx", "cy", "cz").distinct()

    o_cells = _cells_at_levels(o, "_o")
    first_level = (o_cells.join(occupied, ["level", "cx", "cy", "cz"], "left_semi")
                   .groupBy(*origin_keys).agg(F.min("level").alias("_found")))
    search = (o.join(first_level, list(origin_keys))
              .withColumn("level", F.least(F.col("_found") + 2, F.lit(GRID_LEVELS - 1))))
    if search_partitions:
        search = search.repartition(search_partitions)
    search = search.withColumns({
        "cx": _cell(F.col("_ox"), F.col("level")),
        "cy": _cell(F.col("_oy"), F.col("level")),
        "cz": _cell(F.col("_oz"), F.col("level")),
    })
    candidates = _neighbours(search).join(
        t_cells.select("level", "cx", "cy", "cz", target_key, *target_cols, "_tp"),
        ["level", "cx", "cy", "cz"])
    candidates = candidates.withColumn("miles", miles_between(F.col("_op"), F.col("_tp")))
    rank_value = F.col("miles") if rank_scale is None else F.round("miles", rank_scale)
    best = F.min_by(F.struct(target_key, *target_cols, "miles"),
                    F.struct(rank_value.alias("d"), F.col(target_key).alias("k")))
    return (candidates.groupBy(*origin_keys).agg(best.alias("_best"))
            .select(*origin_keys, *[F.col(f"_best.{c}").alias(c) for c in (target_key, *target_cols, "miles")]))


def nearest_several(origins: DataFrame, origin_keys: Sequence[str], origin_point: str,
                    targets: DataFrame, target_key: str, target_point: str, n: int,
                    rank_scale: int = 1, search_partitions: int | None = None) -> DataFrame:
    """For every origin, its ``n`` nearest targets: ``origin_keys``, ``place``
    from 1, ``target_key`` and ``miles`` rounded to ``rank_scale`` decimals, by
    which they are ranked. Ties go to the least ``target_key``. Fewer than ``n``
    rows come back only if there are fewer targets.

    The search is that of ``nearest_neighbor``, with one change to its bound: l*
    is the finest level whose block around the origin holds ``n`` targets. The
    n-th nearest then lies within the same chord, so level l*+2 holds all n. Of
    the targets at one point only the first ``n`` can matter."""
    few = top_n_per_group(targets.select(F.col(target_key), F.col(target_point).alias("_tp")), ["_tp"],
                          [F.col(target_key).asc()], n, "_same").drop("_same")
    cell = ["level", "cx", "cy", "cz"]
    o = _with_unit_vector(origins.select(*origin_keys, F.col(origin_point).alias("_op")), "_op", "_o")
    t_cells = _cells_at_levels(_with_unit_vector(few, "_tp", "_t"), "_t").select(*cell, target_key, "_tp")
    full = (_neighbours(t_cells.groupBy(*cell).agg(F.count(F.lit(1)).alias("_held")))
            .groupBy(*cell).agg(F.sum("_held").alias("_held")).where(F.col("_held") >= n))
    found = _cells_at_levels(o, "_o").join(full, cell, "left_semi").groupBy(*origin_keys).agg(F.min("level").alias("_found"))
    top = F.lit(GRID_LEVELS - 1)
    search = o.join(found, list(origin_keys), "left").withColumn("level", F.coalesce(F.least(F.col("_found") + 2, top), top))
    if search_partitions:
        search = search.repartition(search_partitions)
    search = search.withColumns({f"c{x}": _cell(F.col(f"_o{x}"), F.col("level")) for x in "xyz"})
    near = _neighbours(search).join(t_cells, cell).select(
        *origin_keys, target_key, F.round(miles_between(F.col("_op"), F.col("_tp")), rank_scale).alias("miles"))
    ranked = top_n_per_group(near, origin_keys, [F.col("miles").asc(), F.col(target_key).asc()], n, "place")
    return ranked.select(*origin_keys, "place", target_key, "miles")


def distance_matrix(origins: DataFrame, origin_keys: Sequence[str], origin_point: str,
                    targets: DataFrame, target_keys: Sequence[str], target_point: str,
                    max_miles: float, scale: int = 1) -> DataFrame:
    """Every (origin, target) pair no more than ``max_miles`` apart, with the
    distance rounded to ``scale`` decimals (``distance_miles``).

    Both sides must carry non-null coordinates. The grid level is the finest
    whose cell edge exceeds the chord of ``max_miles``, so the 3x3x3 block
    around an origin holds every target within the radius; pairs outside it
    are never formed. Nothing is capped: every target inside the radius is
    reported.
    """
    if max_miles <= 0:
        raise ValueError("max_miles must be positive")
    chord = 2.0 * math.sin(min(max_miles * METERS_PER_MILE / EARTH_RADIUS_M, math.pi) / 2.0)
    level = 0
    while level < GRID_LEVELS - 1 and GRID_BASE * 2 ** level <= chord:
        level += 1
    lv = F.lit(level)
    o = _with_unit_vector(origins.select(*origin_keys, F.col(origin_point).alias("_op")), "_op", "_o")
    o = o.withColumns({"cx": _cell(F.col("_ox"), lv), "cy": _cell(F.col("_oy"), lv), "cz": _cell(F.col("_oz"), lv)})
    t = _with_unit_vector(targets.select(*target_keys, F.col(target_point).alias("_tp")), "_tp", "_t")
    t = t.withColumns({"cx": _cell(F.col("_tx"), lv), "cy": _cell(F.col("_ty"), lv), "cz": _cell(F.col("_tz"), lv)})
    pairs = _neighbours(o.select(*origin_keys, "_op", "cx", "cy", "cz")).join(
        t.select(*target_keys, "_tp", "cx", "cy", "cz"), ["cx", "cy", "cz"])
    pairs = pairs.withColumn("_miles", miles_between(F.col("_op"), F.col("_tp")))
    return pairs.where(F.col("_miles") <= max_miles).select(
        *origin_keys, *target_keys, F.round("_miles", scale).alias("distance_miles"))


def distinct_points(located: DataFrame, point: str, key: str, cols: Sequence[str] = ()) -> DataFrame:
    """Collapse rows sharing a location to the one with the least ``key``.

    Rows at one point are equally far from everything, so nearest-neighbour
    search only needs one per point; the count of points is bounded by the
    gazetteer however many rows share a town.
    """
    kept = F.min_by(F.struct(key, *cols), F.col(key)).alias("_k")
    return (located.where(has_coordinates(F.col(point)))
            .groupBy(F.col(point).alias(point)).agg(kept)
            .select(point, *[F.col(f"_k.{c}").alias(c) for c in (key, *cols)]))


def distance_to_anchors(df: DataFrame, point_col: str, anchors: Mapping[str, Column]) -> DataFrame:
    """Add one whole-mile distance column per anchor (output name -> anchor
    location column, usually a scalar subquery); null when a point is null."""
    return df.withColumns({name: whole_miles(miles_between(F.col(point_col), loc))
                           for name, loc in anchors.items()})


def anchor_location(cities: DataFrame, city_name: str, state_abbr: str) -> Column:
    """Scalar location of the gazetteer row named exactly ``city_name`` in
    ``state_abbr`` (the lowest city id if repeated; null if absent)."""
    rows = cities.where((F.col("city_name") == city_name) & (F.col("state_abbr") == state_abbr))
    return rows.select(F.min_by("geo_location", "city_id")).scalar()


def anchor_locations(cities: DataFrame, city_name: str, state_abbr: str) -> Column:
    """Scalar array of the locations of gazetteer rows named exactly
    ``city_name`` in ``state_abbr``, one element per matching row (null
    locations included). Exploding it repeats rows once per anchor row and
    empties the result when there is none."""
    rows = cities.where((F.col("city_name") == city_name) & (F.col("state_abbr") == state_abbr))
    return rows.select(F.collect_list(F.struct(F.col("geo_location").alias("loc")))).scalar()


__all__ = [
    "EARTH_RADIUS_M",
    "METERS_PER_MILE",
    "GRID_BASE",
    "GRID_LEVELS",
    "normalized_gazetteer",
    "gazetteer",
    "geocode",
    "has_coordinates",
    "nearest_neighbor",
    "nearest_several",
    "distinct_points",
    "anchor_location",
    "anchor_locations",
    "distance_to_anchors",
    "distance_matrix",
]
