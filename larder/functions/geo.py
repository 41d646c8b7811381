"""Great-circle distances on a spherical Earth.

Locations are ``struct<lat: double, lon: double>`` in degrees. A null point or
a null coordinate gives a null distance.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius in metres used for every distance.
EARTH_RADIUS_M = 6371008.8
# Metres per mile as the reports divide them (a round figure, not 1609.344).
METERS_PER_MILE = 1609.0


def great_circle_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                   radius_m: float = EARTH_RADIUS_M) -> Column:
    """Haversine distance in metres between two points given in degrees."""
    phi1, phi2 = F.radians(lat1), F.radians(lat2)
    dphi = F.radians(lat2 - lat1)
    dlmb = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(phi1) * F.cos(phi2) * F.pow(F.sin(dlmb / 2), 2)
    # Clamp rounding noise above 1 with `when`, which keeps a null input null
    # (`least` would skip the null and return 1).
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * radius_m) * F.asin(F.sqrt(a))


def miles_between(p1: Column, p2: Column, radius_m: float = EARTH_RADIUS_M) -> Column:
    """Unrounded great-circle miles between two location structs."""
    return great_circle_m(p1["lat"], p1["lon"], p2["lat"], p2["lon"], radius_m) / METERS_PER_MILE


def rounded_miles(miles: Column, scale: int = 1) -> Column:
    """Miles rounded half away from zero to ``scale`` decimals."""
    return F.round(miles, scale)


def whole_miles(miles: Column) -> Column:
    """Miles rounded half away from zero to a whole number, as an int."""
    return F.round(miles, 0).cast("int")


def unit_vector(point: Column) -> tuple[Column, Column, Column]:
    """Cartesian coordinates of a location on the unit sphere.

    Chord length between unit vectors never exceeds the arc between them, which
    is what lets a Cartesian grid bound great-circle distances.
    """
    phi = F.radians(point["lat"])
    lmb = F.radians(point["lon"])
    return F.cos(phi) * F.cos(lmb), F.cos(phi) * F.sin(lmb), F.sin(phi)
