"""Reports over the forecast view: per-station summary and severity colour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.categories import severity
from aerocast.functions.errors import level_band, relative_error
from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.functions.timeparse import FEED_ZONE, wall_clock_to_utc
from aerocast.plans.archive import error_by_band


def station_summary(view: DataFrame) -> DataFrame:
    """One row per (station_name, longitude, latitude) with a forecast column per pollutant.

    Stations sharing a name but not a place stay apart. The view holds one row per
    place and pollutant, so each column takes that row's prediction.
    """
    aggs = [F.max(F.when(F.col("pollutant") == p, F.col("prediction"))).alias(p) for p in FORECAST_POLLUTANTS]
    return view.groupBy("station_name", "longitude", "latitude").agg(
        F.max("timestamp").alias("timestamp"), *aggs)


def station_severity(summary: DataFrame) -> DataFrame:
    worst = F.greatest(*[F.col(p) for p in FORECAST_POLLUTANTS])
    return summary.select("station_name", "longitude", "latitude", worst.alias("worst"),
                          severity(worst).alias("severity"))


def served_forecasts(scored: DataFrame) -> DataFrame:
    """The forecast served for each station, pollutant and reading hour: the newest pair
    (weather time, then air time, then sensor) among the scored live pairs."""
    rows = scored.select(
        "station_id", "pollutant", wall_clock_to_utc("measurement_date", FEED_ZONE).alias("hour"),
        "prediction", "weather_timestamp", "air_timestamp", "sensor_id",
    ).where(F.col("hour").isNotNull() & F.col("station_id").isNotNull())
    best = F.max_by("prediction", F.struct("weather_timestamp", "air_timestamp", "sensor_id", "prediction"))
    return rows.groupBy("station_id", "pollutant", "hour").agg(best.alias("prediction"))


def live_readings(air: DataFrame) -> DataFrame:
    """Readings delivered by the air topic: the lowest non-null value per station,
    forecast pollutant and UTC reading hour."""
    rows = air.select(
        "station_id", canonical_pollutant("sensor_param_code").alias("pollutant"),
        wall_clock_to_utc("measurement_date", FEED_ZONE).alias("hour"), "measurement_value",
    ).where(F.col("pollutant").isin(*FORECAST_POLLUTANTS) & F.col("hour").isNotNull()
            & F.col("station_id").isNotNull())
    return rows.groupBy("station_id", "pollutant", "hour").agg(F.min("measurement_value").alias("reading"))


def forecast_error(scored: DataFrame, air: DataFrame) -> DataFrame:
    """Relative error of the served next-hour forecasts against the readings the topic
    delivered for the following hour, per pollutant and level band (empty bands filled).

    Both sides are one row per (station, pollutant, hour), so the comparison is an
    equi-join on fine-grained keys; a forecast whose next-hour reading never arrived,
    or whose reading is zero, has no error and is left out.
    """
    served = served_forecasts(scored).withColumn("hour", F.col("hour") + F.expr("INTERVAL 1 HOUR"))
    pairs = served.join(live_readings(air), ["station_id", "pollutant", "hour"])
    errors = pairs.select(
        "pollutant", relative_error(F.col("prediction"), F.col("reading")).alias("error"),
        level_band(F.col("prediction")).alias("band"),
    ).where(F.col("error").isNotNull())
    return error_by_band(errors).select("pollutant", "band", "mre", "n")
