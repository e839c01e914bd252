"""Live pairing of air and weather messages, scoring features and the forecast view.

The functions take parsed message frames and work the same on batch and streaming
frames. The pairing is an equi-join on the rounded place plus a time bucket, with
the exact +-tolerance condition on broker time: a station's readings spread over
time buckets instead of landing in one task, and with watermarks on both sides
the join state is evicted once no partner can arrive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.geo import geo_key
from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.functions.timeparse import wall_calendar
from aerocast.plans.history import CALENDAR_FEATURES, WEATHER_FEATURES

JOIN_TOLERANCE_SECONDS = 90
WATERMARK_SECONDS = 90
WATERMARK_DELAY = f"{WATERMARK_SECONDS} seconds"

PAIR_AIR_COLUMNS = ["station_id", "station_name", "sensor_id", "sensor_param_code",
                    "measurement_date", "measurement_value"]
PAIR_WEATHER_COLUMNS = ["main_temp", "main_pressure", "main_humidity", "wind_speed", "wind_deg",
                        "clouds_all", "snow_1h", "rain_1h"]
PAIR_SCHEMA = ("lat double, lon double, air_timestamp timestamp, weather_timestamp timestamp, station_gegrLat double,"
               " station_gegrLon double, station_id string, station_name string, sensor_id bigint, sensor_param_code string,"
               " measurement_date string, measurement_value double, main_temp double, main_pressure int, main_humidity int,"
               " wind_speed double, wind_deg double, clouds_all int, snow_1h double, rain_1h double")
FORECAST_KEYS = ["longitude", "latitude", "pollutant"]
FORECAST_VIEW_SCHEMA = ("longitude double, latitude double, pollutant string, station_name string, "
                        "timestamp timestamp, prediction double, air_timestamp timestamp, sensor_id bigint, "
                        "measurement_value double")
FORECAST_COLUMNS = ["longitude", "latitude", "pollutant", "station_name", "timestamp", "prediction"]


def _bucket(ts: Column, size_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(size_seconds * 1_000_000)).cast("bigint")


def pair_air_weather(air: DataFrame, weather: DataFrame, tolerance_seconds: int = JOIN_TOLERANCE_SECONDS,
                     watermark: str | None = None, how: str = "inner", keep: tuple[str, ...] = ()) -> DataFrame:
    """Pair each parsed air message with every weather message of the same rounded place
    whose broker time is within +-tolerance of it (inclusive). Replays pair again.

    ``how`` "left_outer" adds the air messages without a partner, in a stream once none can come any more.
    ``keep`` names further columns of the air messages.

    Air keeps its own bucket of width 2 x tolerance; a weather message is offered to
    the one or two buckets its tolerance interval touches, so each pair meets once.
    """
    width = 2 * tolerance_seconds
    if watermark:
        air = air.withWatermark("timestamp", watermark)
        weather = weather.withWatermark("timestamp", watermark)
    a = air.select(
        geo_key("station_gegrLat").alias("lat"), geo_key("station_gegrLon").alias("lon"),
        F.col("timestamp").alias("air_timestamp"),
        "station_gegrLat", "station_gegrLon", *PAIR_AIR_COLUMNS, *keep,
    ).where(F.col("lat").isNotNull() & F.col("lon").isNotNull())
    a = a.withColumn("bucket", _bucket(F.col("air_timestamp"), width))
    tol = F.expr(f"INTERVAL {int(tolerance_seconds)} SECONDS")
    w = weather.select(
        geo_key("coord_lat").alias("w_lat"), geo_key("coord_lon").alias("w_lon"),
        F.col("timestamp").alias("weather_timestamp"), *PAIR_WEATHER_COLUMNS,
    ).where(F.col("w_lat").isNotNull() & F.col("w_lon").isNotNull())
    w = w.withColumn("w_bucket", F.explode(F.array_distinct(F.array(
        _bucket(F.col("weather_timestamp") - tol, width), _bucket(F.col("weather_timestamp") + tol, width)))))
    cond = (
        (F.col("lat") == F.col("w_lat")) & (F.col("lon") == F.col("w_lon"))
        & (F.col("bucket") == F.col("w_bucket"))
        & (F.col("weather_timestamp") >= F.col("air_timestamp") - tol)
        & (F.col("weather_timestamp") <= F.col("air_timestamp") + tol)
    )
    return a.join(w, cond, how).select(
        "lat", "lon", "air_timestamp", "weather_timestamp", "station_gegrLat", "station_gegrLon",
        *PAIR_AIR_COLUMNS, *PAIR_WEATHER_COLUMNS, *keep)


def stream_join_columns(pairs: DataFrame) -> DataFrame:
    """The published pair columns (station coordinates dropped)."""
    return pairs.select("lat", "lon", "air_timestamp", "weather_timestamp", *PAIR_AIR_COLUMNS, *PAIR_WEATHER_COLUMNS)


def forecast_pairs(pairs: DataFrame) -> DataFrame:
    """Pairs of the forecast pollutants with a reading, with the canonical pollutant code."""
    return pairs.withColumn("pollutant", canonical_pollutant("sensor_param_code")).where(
        F.col("pollutant").isin(*FORECAST_POLLUTANTS) & F.col("measurement_value").isNotNull())


def live_features(pairs: DataFrame, medians: dict[str, float]) -> DataFrame:
    """The twelve scoring features per pair; missing weather and calendar features take
    their training median; the reading itself is never imputed."""
    kept = forecast_pairs(pairs)
    cal = wall_calendar(F.col("measurement_date"))

    def filled(c: Column, name: str) -> Column:
        m = medians.get(name)
        return F.coalesce(c, F.lit(m)) if m is not None else c

    return kept.select(
        "pollutant", "lat", "lon", "sensor_id", "air_timestamp", "weather_timestamp",
        "station_gegrLat", "station_gegrLon", "station_id", "station_name", "measurement_date", "measurement_value",
        *[filled(F.col(c).cast("double"), c).alias(c) for c in WEATHER_FEATURES],
        *[filled(cal[c].cast("double"), c).alias(c) for c in CALENDAR_FEATURES],
    )


def forecast_rows(scored: DataFrame) -> DataFrame:
    """Forecast view rows: unrounded station place, name, weather time, pollutant, prediction,
    plus the ordering columns that decide which row is newest."""
    return scored.select(
        F.col("station_gegrLon").alias("longitude"), F.col("station_gegrLat").alias("latitude"),
        "pollutant", "station_name", F.col("weather_timestamp").alias("timestamp"),
        F.col("prediction").cast("double").alias("prediction"),
        "air_timestamp", "sensor_id", "measurement_value",
    ).where(F.col("longitude").isNotNull() & F.col("latitude").isNotNull())


# Newest pair wins: weather time, then air time, then sensor, then reading.
FORECAST_ORDER = ["timestamp", "air_timestamp", "sensor_id", "measurement_value"]


def persistence_scores(pairs: DataFrame) -> DataFrame:
    """Stand-in scoring: the forecast for the next hour is the current reading."""
    return forecast_pairs(pairs).withColumn("prediction", F.col("measurement_value"))


def score_with_models(features: DataFrame, models: dict) -> DataFrame:
    """Score each pollutant's rows with its own model (looked up by canonical code)."""
    parts = []
    for p, model in models.items():
        rows = features.where(F.col("pollutant") == p).withColumn(f"{p}_present", F.col("measurement_value"))
        parts.append(model.transform(rows).drop("features", f"{p}_present"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
