"""The nearest of many places for every point of the globe.

Places lie in nested cells of a grid. For every point, the search goes from the
largest cells to the smallest and drops a cell whose places all lie further away
than those of another one. So it compares neither all pairs nor all places within a
radius, and finds the nearest place however far away it is.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from redd.operators.joins import hashed
from redd.session import cut_lineage

EARTH_RADIUS_KM = 6371.0

# How often the globe is halved, in either direction, for the cells of each depth. The last ones are about 100 m wide.
HALVINGS = (0, 3, 6, 9, 12, 15, 18)

# Distances are compared as chords of a globe of radius 1; this is some micrometres.
ROUNDING = 1e-12


def distance_km(lat: Column, lon: Column, other_lat: Column, other_lon: Column) -> Column:
    """Distance along a great circle between places in degrees."""
    lat, lon, other_lat, other_lon = map(F.radians, (lat, lon, other_lat, other_lon))
    half = F.pow(F.sin((lat - other_lat) / 2), 2) + F.cos(lat) * F.cos(other_lat) * F.pow(F.sin((lon - other_lon) / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(half)))


def _axes() -> dict[str, Column]:
    """The place LAT, LON on a globe of radius 1."""
    lat, lon = F.radians("LAT"), F.radians("LON")
    return {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}


def _cell(halvings: int) -> Column:
    n = 2**halvings
    row, column = (F.least(F.floor(part * n), F.lit(n - 1)) for part in ((F.col("LAT") + 90) / 180, (F.col("LON") + 180) / 360))
    return row * n + column


def nearest_places(points: DataFrame, places: DataFrame, group: str) -> DataFrame:
    """The nearest place of its group for every point that has one: ``group``, LAT, LON, DISTANCE_KM and ID.

    ``points`` (``group``, LAT, LON) and ``places`` (the same and ID) have no repeated places and no nulls.
    Places at the same distance are told apart by the least ID. ``places`` is read several times.
    The parts of the cells are measured twice, for the bound and for the choice, so that they need never be kept.
    """
    point = [group, "LAT", "LON"]
    found = cut_lineage(points.select(*point, F.lit(0).cast("long").alias("cell")), "near-cells")
    for outer, inner in pairwise(HALVINGS):
        ends = [end(value).alias(f"{name}_{axis}") for axis, value in _axes().items() for name, end in (("low", F.min), ("high", F.max))]
        boxes = hashed(places.groupBy(group, _cell(outer).alias("cell"), _cell(inner).alias("part")).agg(*ends))
        least, most = F.lit(0.0), F.lit(0.0)
        for axis, at in _axes().items():
            below, above = F.col(f"low_{axis}") - at, at - F.col(f"high_{axis}")
            least += F.pow(F.greatest(below, above, F.lit(0.0)), 2)
            most += F.pow(F.greatest(-below, -above), 2)
        bounds = found.join(boxes, [group, "cell"]).groupBy(*point).agg(F.min(F.sqrt(most)).alias("bound"))
        near = found.join(hashed(bounds), point).join(boxes, [group, "cell"]).where(F.sqrt(least) <= F.col("bound") + ROUNDING)
        found = cut_lineage(near.select(*point, F.col("part").alias("cell")), "near-cells")
    ends = places.select(group, _cell(HALVINGS[-1]).alias("cell"), F.col("LAT").alias("to_lat"), F.col("LON").alias("to_lon"), "ID")
    distance = distance_km(F.col("LAT"), F.col("LON"), F.col("to_lat"), F.col("to_lon"))
    best = found.join(ends, [group, "cell"]).groupBy(*point).agg(F.min(F.struct(distance.alias("DISTANCE_KM"), "ID")).alias("best"))
    return best.select(*point, "best.*")
