"""Downloaded weather history: one file per place, hourly entries in a list."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REFUSED_CODE = 400000
_PLACE = r"^(-?[0-9]+(?:\.[0-9]+)?)_(-?[0-9]+(?:\.[0-9]+)?)\.json$"


def place_from_file(source_file: Column) -> tuple[Column, Column]:
    """(lat, lng) of a '<lat>_<lng>.json' file name; null when the name does not match."""
    lat = F.regexp_extract(source_file, _PLACE, 1).try_cast("double")
    lng = F.regexp_extract(source_file, _PLACE, 2).try_cast("double")
    return lat, lng


def saved_places(history: DataFrame) -> DataFrame:
    """Distinct places that have a file, refused responses included."""
    lat, lng = place_from_file(F.col("source_file"))
    return history.select(lat.alias("lat"), lng.alias("lng")).where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()).distinct()


def read_weather_history(history: DataFrame) -> DataFrame:
    """One weather row per list element of every accepted file; repeated elements kept.

    Snow and rain without a value are 0; the other weather nulls stay null.
    """
    lat, lng = place_from_file(F.col("source_file"))
    accepted = history.where(
        (F.col("code").isNull() | (F.col("code") != REFUSED_CODE)) & F.col("list").isNotNull())
    items = accepted.select(lat.alias("lat"), lng.alias("lng"), F.explode("list").alias("e"))
    return items.select(
        "lat", "lng",
        F.col("e.dt").cast("bigint").alias("time_unix"),
        F.col("e.main.temp").alias("main_temp"),
        F.col("e.main.pressure").cast("int").alias("main_pressure"),
        F.col("e.main.humidity").cast("int").alias("main_humidity"),
        F.col("e.wind.speed").alias("wind_speed"),
        F.col("e.wind.deg").alias("wind_deg"),
        F.col("e.clouds.all").cast("int").alias("clouds_all"),
        F.coalesce(F.col("e.snow").getField("1h"), F.lit(0.0)).alias("snow_1h"),
        F.coalesce(F.col("e.rain").getField("1h"), F.lit(0.0)).alias("rain_1h"),
    )
