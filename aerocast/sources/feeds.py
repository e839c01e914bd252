"""Landed feed documents: station list, sensors, sensor series and current weather.

The poller lands each document as a row; these functions flatten and enrich them
into the flat air and weather records that are published to the topics.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.functions.geo import parse_coordinate

WEATHER_OK = 200

# Flat weather record columns, in the order published to the weather topic.
FLAT_WEATHER_COLUMNS = [
    "station_id", "fetched_at", "coord_lon", "coord_lat", "weather", "base", "main_temp", "main_feels_like",
    "main_temp_min", "main_temp_max", "main_pressure", "main_humidity", "main_sea_level", "main_grnd_level",
    "visibility", "wind_speed", "wind_deg", "wind_gust", "clouds_all", "dt", "sys_type", "sys_id",
    "sys_country", "sys_sunrise", "sys_sunset", "timezone", "id", "name", "cod", "snow_1h", "rain_1h",
]


def flatten_structs(df: DataFrame, sep: str = "_") -> DataFrame:
    """Flatten nested struct columns into top-level columns named by their path joined
    with ``sep``; arrays stay intact. Builds a single projection from the schema."""
    def walk(field: T.StructField, path: list[str]) -> list[Column]:
        if isinstance(field.dataType, T.StructType):
            out: list[Column] = []
            for child in field.dataType.fields:
                out += walk(child, path + [child.name])
            return out
        col = F.col(path[0])
        for name in path[1:]:
            col = col.getField(name)
        return [col.alias(sep.join(path))]

    cols: list[Column] = []
    for f in df.schema.fields:
        cols += walk(f, [f.name])
    return df.select(*cols)


def flatten_current_weather(documents: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat weather records of the successful current-weather documents (cod 200), with the columns ``keep``.

    Absent snow and rain are 0; every other missing value stays null.
    """
    ok = documents.where(F.col("cod") == WEATHER_OK).drop("message")
    flat = flatten_structs(ok)
    for c in ("snow_1h", "rain_1h"):
        flat = flat.withColumn(c, F.coalesce(F.col(c), F.lit(0.0))) if c in flat.columns \
            else flat.withColumn(c, F.lit(0.0))
    return flat.select(*FLAT_WEATHER_COLUMNS, *keep)


def newest_element(values: Column) -> Column:
    """First element of a newest-first series, kept even when its value is null; null
    for an empty or null array."""
    return F.get(values, 0)


def ingest_air_records(stations: DataFrame, sensors: DataFrame, series: DataFrame,
                       keep: tuple[str, ...] = ()) -> DataFrame:
    """Flat air records, one per successful series document, with station and sensor attributes.

    ``keep`` names columns of the documents to carry over.

    Sensors and stations are dimension tables joined on their ids; the series side
    is the large, growing one. Adaptive execution picks the joins.
    """
    docs = series.where(F.col("error").isNull()).select(
        "sensor_id", "fetched_at", newest_element(F.col("values")).alias("reading"), *keep)
    sens = sensors.select(F.col("id").alias("sensor_id"), "station_id", "param")
    stat = stations.select(F.col("id").alias("station_id"), "stationName", "gegrLat", "gegrLon")
    joined = docs.join(sens, "sensor_id").join(stat, "station_id")
    return joined.select(
        F.col("station_id").cast("string").alias("station_id"),
        F.col("stationName").alias("station_name"),
        parse_coordinate("gegrLat").alias("station_gegrLat"),
        parse_coordinate("gegrLon").alias("station_gegrLon"),
        F.col("sensor_id").cast("bigint").alias("sensor_id"),
        F.col("param.idParam").cast("int").alias("sensor_param_id"),
        F.col("param.paramCode").alias("sensor_param_code"),
        F.col("param.paramFormula").alias("sensor_param_formula"),
        F.col("param.paramName").alias("sensor_param_name"),
        F.col("reading.date").alias("measurement_date"),
        F.col("reading.value").alias("measurement_value"),
        "fetched_at", *keep,
    )


READING_SCHEMA = "sensor_id bigint, measurement_date string, value double, fetched_at timestamp"


def series_readings(series: DataFrame) -> DataFrame:
    """Every dated reading of the successful series documents; NaN counts as missing."""
    readings = series.where(F.col("error").isNull()).select(
        F.col("sensor_id").cast("bigint").alias("sensor_id"), "fetched_at", F.explode("values").alias("reading"))
    value = F.col("reading.value").cast("double")
    return readings.where(F.col("reading.date").isNotNull()).select(
        "sensor_id", F.col("reading.date").alias("measurement_date"), F.when(~F.isnan(value), value).alias("value"),
        "fetched_at")


def best_readings(readings: DataFrame) -> DataFrame:
    """Per sensor and hour, the newest delivered value (the highest of one moment); a later
    missing value never replaces one. ``versions`` counts the different values."""
    best = F.max(F.when(F.col("value").isNotNull(), F.struct("fetched_at", "value")))
    return readings.groupBy("sensor_id", "measurement_date").agg(
        best.alias("best"), F.max("fetched_at").alias("seen"), F.count_distinct("value").alias("versions")).select(
        "sensor_id", "measurement_date", F.col("best.value").alias("measurement_value"),
        F.when(F.col("best").isNotNull(), F.col("best.fetched_at")).otherwise(F.col("seen")).alias("fetched_at"), "versions")


def station_locations(stations: DataFrame, min_lat: float = 0.0) -> DataFrame:
    """Distinct parsed station places needing weather, with the number of stations at each."""
    places = stations.select(parse_coordinate("gegrLat").alias("lat"), parse_coordinate("gegrLon").alias("lon"))
    return (
        places.where(F.col("lat").isNotNull() & F.col("lon").isNotNull() & (F.col("lat") > min_lat))
        .groupBy("lat", "lon").agg(F.count("*").alias("stations"))
    )
