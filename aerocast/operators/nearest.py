"""Nearest place on the globe, found by looking into ever larger cells around each point.

Coordinates become points on a unit sphere in space, which is cut into cubes. Whatever lies within the side of
a cube is in the 27 cubes around a point, also across the date line and at the poles. Points that find
nothing so near are looked at again with larger cubes, so most are only compared with a few places.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.session import new_work_dir

EARTH_RADIUS_M = 6_371_000
SIDES = [1 / 1024, 1 / 128, 1 / 16, 1 / 2, 4]  # of cubes, in radii of the sphere: 6 km, 50 km, ...; the last one holds all


def _in_space(lat: Column, lon: Column) -> list[Column]:
    a, b = F.radians(lat), F.radians(lon)
    return [F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)]


def _cube(lat: Column, lon: Column, side: float) -> list[Column]:
    return [F.floor(c / side) for c in _in_space(lat, lon)]


def distance_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance of two places given in degrees."""
    a, b = F.radians(lat1), F.radians(lat2)
    half = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def places_within(places: DataFrame, radius_m: float) -> DataFrame:
    """Pairs (id, near_id) of different ``places`` (distinct id, valid lat and lon) at most ``radius_m`` apart, both ways round.

    Only places in touching cubes are compared."""
    side = max(radius_m, 1.0) / EARTH_RADIUS_M
    cubes = places.withColumns(dict(zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True)))
    around = places.select(F.col("id").alias("near_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
                           *[c.alias(axis) for axis, c in zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True)])
    for axis in "xyz":
        steps = F.array(*[F.col(axis) + i for i in (-1, 0, 1)])
        around = around.withColumn(axis, F.explode(steps))
    away = distance_m(F.col("lat"), F.col("lon"), F.col("near_lat"), F.col("near_lon"))
    return cubes.join(around, ["x", "y", "z"]).where((F.col("id") != F.col("near_id")) & (away <= radius_m)).select("id", "near_id")


def in_touching_cubes(places: DataFrame, radius_m: float) -> DataFrame:
    """``places`` (valid lat and lon) once for each cube in which something may lie within ``radius_m`` of them.

    Adds the cube (x, y, z), whether the place lies in it (own) and its point on the unit sphere (px, py, pz). Cubes in
    which no place lies are left out."""
    side = max(radius_m, 1.0) / EARTH_RADIUS_M
    point = dict(zip(("px", "py", "pz"), _in_space(F.col("lat"), F.col("lon")), strict=True))
    cubes = places.withColumns(point | dict(zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True)))
    around = cubes.withColumn("own", F.lit(True))
    for axis in "xyz":
        around = around.withColumn("_step", F.explode(F.array(*[F.lit(i) for i in (-1, 0, 1)]))).withColumns(
            {axis: F.col(axis) + F.col("_step"), "own": F.col("own") & (F.col("_step") == 0)}).drop("_step")
    return around.join(cubes.select("x", "y", "z").distinct(), ["x", "y", "z"], "left_semi")


def chord(radius_m: float) -> float:
    """The straight distance on the unit sphere of places that are ``radius_m`` apart on the globe."""
    half = radius_m / EARTH_RADIUS_M / 2
    return 2 * math.sin(half) if half < math.pi / 2 else math.inf


def nearest_places(points: DataFrame, places: DataFrame) -> DataFrame:
    """``points`` (with lat and lon) beside the nearest of ``places`` (distinct coord_lat and coord_lon) and distance_m.

    Of equally near places, to a thousandth of a millimetre, it is the one with the smaller latitude, then
    longitude. Without places there are no rows. All coordinates must be present and valid."""
    spark = points.sparkSession
    folder, found = new_work_dir(spark, "nearest"), []
    names = [c for c in points.columns if c not in ("lat", "lon")]
    step = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    for i, side in enumerate(SIDES):
        cubes = points.withColumns(dict(zip("xyz", _cube(F.col("lat"), F.col("lon"), side), strict=True)))
        for axis in "xyz":
            cubes = cubes.withColumn("_step", F.explode(step)).withColumn(axis, F.col(axis) + F.col("_step")).drop("_step")
        near = cubes.join(places.withColumns(dict(zip("xyz", _cube(F.col("coord_lat"), F.col("coord_lon"), side), strict=True))),
                          ["x", "y", "z"])
        away = distance_m(F.col("lat"), F.col("lon"), F.col("coord_lat"), F.col("coord_lon"))
        best = near.withColumn("distance_m", away).groupBy(*names, "lat", "lon").agg(
            F.min(F.struct(F.round("distance_m", 6).alias("rounded"), "coord_lat", "coord_lon", "distance_m")).alias("place"))
        # Certain only within a side: something a little further off may lie outside the cubes. The arc is longer than the chord.
        tried = points.join(best, [*names, "lat", "lon"], "left").withColumn(
            "_sure", F.coalesce(F.col("place.distance_m") <= side * EARTH_RADIUS_M, F.lit(False)) | F.lit(i == len(SIDES) - 1))
        tried.write.parquet(f"{folder}/{i}")
        tried = spark.read.parquet(f"{folder}/{i}")
        found.append(tried.where("_sure and place is not null"))
        points = tried.where("not _sure").select(*names, "lat", "lon")
        if points.isEmpty():
            break
    return reduce(DataFrame.unionByName, found).select(*names, "lat", "lon", "place.coord_lat", "place.coord_lon", "place.distance_m")
