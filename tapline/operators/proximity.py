"""Pairs of points within a great-circle distance, without comparing every pair.

Points are mapped to unit vectors and bucketed on a 3-D grid whose cell edge is the chord
length of the search radius. Two points within the radius differ by at most one cell in
each axis, so each point only meets the points of its own and the 26 surrounding cells;
as pairs are unordered, each point probes only its own cell and the 13 neighbours on one
side, and a pair of cells is visited once.
Unlike a latitude/longitude grid this needs no widening near the poles or wrap-around at
the antimeridian. Candidates are then checked with the exact haversine distance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapline.functions.geo import EARTH_RADIUS_KM, haversine_km

# The cell itself and the 13 neighbours that come after it in (dx, dy, dz) order: every
# unordered pair of neighbouring cells is then probed from exactly one side.
_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1) if (dx, dy, dz) >= (0, 0, 0)]


def _cells(points: DataFrame, edge: float) -> DataFrame:
    lat, lon = F.radians("lat"), F.radians("lon")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return points.select(
        "key", "lat", "lon",
        F.floor(x / edge).alias("cx"), F.floor(y / edge).alias("cy"), F.floor(z / edge).alias("cz"),
    )


def pairs_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Unordered pairs (key_a < key_b) of rows of `points` (columns key, lat, lon in
    degrees) at most `radius_km` apart, with their distance."""
    # Chord of the radius on the unit sphere, with a small margin against rounding.
    edge = 2 * math.sin(radius_km / (2 * EARTH_RADIUS_KM)) * 1.001
    cells = _cells(points, edge)
    offsets = F.array(*[F.array(F.lit(a), F.lit(b), F.lit(c)) for a, b, c in _OFFSETS])
    probes = cells.select(
        F.col("key").alias("key_b"), F.col("lat").alias("lat_b"), F.col("lon").alias("lon_b"),
        F.explode(offsets).alias("o"), "cx", "cy", "cz",
    ).select(
        "key_b", "lat_b", "lon_b",
        (F.col("o") == F.array(F.lit(0), F.lit(0), F.lit(0))).alias("same_cell"),
        (F.col("cx") + F.col("o")[0]).alias("cx"), (F.col("cy") + F.col("o")[1]).alias("cy"), (F.col("cz") + F.col("o")[2]).alias("cz"),
    )
    # Within one cell both orders meet, so keep one; across cells each pair meets once.
    candidates = cells.join(probes, ["cx", "cy", "cz"]).filter(
        (F.col("same_cell") & (F.col("key") < F.col("key_b"))) | (~F.col("same_cell") & (F.col("key") != F.col("key_b")))
    )
    distance = haversine_km(F.col("lat"), F.col("lon"), F.col("lat_b"), F.col("lon_b"))
    return candidates.select(
        F.least("key", "key_b").alias("key_a"), F.greatest("key", "key_b").alias("key_b"), distance.alias("distance_km")
    ).filter(F.col("distance_km") <= radius_km)
