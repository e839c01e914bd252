"""Archived air and weather records: hourly readings, the pollutant pivot, the hourly
weather join, next-hour training rows and the persistence forecast error."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.errors import BANDS, level_band, relative_error
from aerocast.functions.geo import geo_key
from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.functions.timeparse import FEED_ZONE, floor_to_hour_epoch, local_calendar, wall_clock_to_utc
from aerocast.operators.labels import attach_label
from aerocast.plans.history import TRAINING_VALUE_COLUMNS, WEATHER_FEATURES

ONE_HOUR = 3600


def archive_readings(archive: DataFrame) -> DataFrame:
    """Forecast-pollutant rows of the air archive with their UTC reading hour.

    Pollutant is the upper-cased code without '.'; the hour is measurement_date read
    as Europe/Warsaw wall time. Null or nonexistent local times drop.
    """
    return (
        archive.select(
            "station_id", "sensor_id", "station_gegrLat", "station_gegrLon", "measurement_value",
            canonical_pollutant("sensor_param_code").alias("pollutant"),
            wall_clock_to_utc("measurement_date", FEED_ZONE).alias("hour"),
        )
        .where(F.col("pollutant").isin(*FORECAST_POLLUTANTS) & F.col("hour").isNotNull())
    )


def station_hourly(archive: DataFrame) -> DataFrame:
    """One reading per (station_id, pollutant, hour): the lowest non-null value, else null."""
    return archive_readings(archive).groupBy("station_id", "pollutant", "hour").agg(
        F.min("measurement_value").alias("reading"))


def next_hour_labels(archive: DataFrame, horizon_seconds: int = ONE_HOUR) -> DataFrame:
    """Every station-hour reading with the same series' reading exactly one horizon later."""
    hourly = station_hourly(archive).withColumnRenamed("reading", "r")
    labelled = attach_label(hourly, ["station_id", "pollutant"], "hour", ["r"], horizon_seconds)
    return labelled.select("station_id", "pollutant", "hour",
                           F.col("r_present").alias("present"), F.col("r_future").alias("future"))


def persistence_pairs(archive: DataFrame) -> DataFrame:
    """Pairs of the 'next hour equals this hour' forecast with their error and band.

    Pairs whose error is undefined (zero or missing label, missing prediction) drop.
    """
    hourly = station_hourly(archive).withColumnRenamed("reading", "r")
    pairs = attach_label(hourly, ["station_id", "pollutant"], "hour", ["r"], ONE_HOUR, how="inner")
    pred, label = F.col("r_present"), F.col("r_future")
    return pairs.select(
        "station_id", "pollutant", "hour",
        pred.alias("prediction"), label.alias("label"),
        relative_error(pred, label).alias("error"),
        level_band(pred).alias("band"),
    ).where(F.col("error").isNotNull())


def error_overall(pairs: DataFrame, keys: list[str] | None = None) -> DataFrame:
    keys = keys or ["pollutant"]
    return pairs.groupBy(*keys).agg(F.avg("error").alias("mre"), F.count("*").alias("n"))


def error_by_band(pairs: DataFrame, keys: list[str] | None = None, overall: bool = False) -> DataFrame:
    """Mean error per group and band 0, 1, 2, every band present.

    An empty band gets n 0 and the unweighted mean of the group's non-empty band means.
    ``overall`` adds a row of band null with the mean error of all the group's pairs.
    One aggregation per (group, band) and one per group over at most three band rows,
    so the pairs are read once and no join is needed.
    """
    keys = keys or ["pollutant"]
    per_band = pairs.groupBy(*keys, "band").agg(F.avg("error").alias("band_mre"), F.count("*").alias("n"))
    grouped = per_band.where(F.col("band").isNotNull()).groupBy(*keys).agg(
        F.collect_list(F.struct("band", "band_mre", "n")).alias("bands"),
        F.avg("band_mre").alias("mean_of_means"),
        (F.sum(F.col("band_mre") * F.col("n")) / F.sum("n")).alias("mean"), F.sum("n").alias("total"))

    def pick(b: int, field: str):
        return F.get(F.filter("bands", lambda x: x["band"] == b), 0)[field]

    rows = [F.struct(F.lit(b).alias("band"), F.coalesce(pick(b, "band_mre"), F.col("mean_of_means")).alias("mre"),
                     F.coalesce(pick(b, "n"), F.lit(0)).cast("bigint").alias("n")) for b in BANDS]
    if overall:
        rows.append(F.struct(F.lit(None).cast("int").alias("band"), F.col("mean").alias("mre"), F.col("total").alias("n")))
    return grouped.select(*keys, F.inline(F.array(*rows))).select(*keys, F.col("band").cast("int").alias("band"), "mre", "n")


def hourly_pollutant_pivot(archive: DataFrame) -> DataFrame:
    """One row per rounded place and UTC hour with the lowest reading of each pollutant."""
    readings = archive_readings(archive).select(
        geo_key("station_gegrLat").alias("lat"), geo_key("station_gegrLon").alias("lng"),
        "hour", "pollutant", "measurement_value",
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    aggs = [F.min(F.when(F.col("pollutant") == p, F.col("measurement_value"))).alias(p)
            for p in FORECAST_POLLUTANTS]
    return readings.groupBy("lat", "lng", "hour").agg(*aggs)


def archive_weather_hourly(weather: DataFrame) -> DataFrame:
    """One archived weather row per rounded place and UTC hour: lowest dt, then lowest temperature."""
    values = ["main_temp", "main_pressure", "main_humidity", "wind_speed", "wind_deg",
              "clouds_all", "snow_1h", "rain_1h"]
    rows = weather.select(
        geo_key("coord_lat").alias("lat"), geo_key("coord_lon").alias("lng"),
        floor_to_hour_epoch(F.col("dt")).alias("hour"), "dt", *values,
    ).where(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("hour").isNotNull())
    first = F.min_by(F.struct(*values), F.struct(
        "dt", F.col("main_temp").isNull(), "main_temp", *[F.col(v) for v in values[1:]]))
    return (
        rows.groupBy("lat", "lng", "hour").agg(first.alias("w"))
        .select("lat", "lng", "hour", *[F.col("w." + v).alias(v) for v in values])
    )


def join_air_weather_hourly(archive: DataFrame, weather: DataFrame) -> DataFrame:
    """The hourly pollutant pivot with the archived weather of the same place and hour.

    Both sides are aggregated by (lat, lng, hour), so they arrive hash-partitioned on
    the join keys and the join adds no shuffle of its own.
    """
    pivot = hourly_pollutant_pivot(archive)
    w = archive_weather_hourly(weather)
    return pivot.join(w, ["lat", "lng", "hour"]).select(
        "lat", "lng", "hour", *FORECAST_POLLUTANTS,
        "main_temp", F.col("main_pressure").cast("bigint").alias("main_pressure"),
        F.col("main_humidity").cast("bigint").alias("main_humidity"),
        "wind_speed", "wind_deg", F.col("clouds_all").cast("bigint").alias("clouds_all"),
        F.coalesce("snow_1h", F.lit(0.0)).alias("snow_1h"),
        F.coalesce("rain_1h", F.lit(0.0)).alias("rain_1h"),
    )


def archive_training_rows(archive: DataFrame, weather: DataFrame) -> DataFrame:
    """Next-hour training rows from archived records, keyed by (lat, lng, hour).

    Futures are looked up on the pollutant pivot (before the weather join), so a
    place-hour without weather can still serve as the label of the hour before.
    """
    pivot = attach_label(hourly_pollutant_pivot(archive), ["lat", "lng"], "hour", FORECAST_POLLUTANTS)
    w = archive_weather_hourly(weather)
    joined = pivot.join(w, ["lat", "lng", "hour"])
    joined = joined.where(F.greatest(*[F.col(p + "_present").isNotNull() for p in FORECAST_POLLUTANTS]))
    cal = local_calendar(F.col("hour"))
    return joined.select(
        "lat", "lng", "hour",
        *[F.col(p + "_present") for p in FORECAST_POLLUTANTS],
        *[F.col(p + "_future") for p in FORECAST_POLLUTANTS],
        *[F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c) if c in ("snow_1h", "rain_1h")
          else F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES],
        cal["month"].alias("month"), cal["hour"].alias("hour_of_day"), cal["weekday"].alias("weekday"),
    )


def recent_training_rows(archive: DataFrame, weather: DataFrame, as_of: str | dt.date,
                         days: int = 7) -> DataFrame:
    """Training rows from the archive records whose local reading date lies in
    [as_of - days, as_of], shaped like the history training table (station_code null)."""
    end = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(str(as_of))
    start = end - dt.timedelta(days=days)
    local_day = F.to_date(F.try_to_timestamp("measurement_date", F.lit("yyyy-MM-dd HH:mm:ss")))
    # The text range is pushed to the Parquet scan; the parsed date is the exact rule.
    recent = archive.where(
        (F.col("measurement_date") >= F.lit(start.isoformat()))
        & (F.col("measurement_date") < F.lit((end + dt.timedelta(days=1)).isoformat()))
        & local_day.between(F.lit(start), F.lit(end)))
    if "date" in archive.columns:
        # Archives laid out by ingest date: readings are ingested on or after their
        # local date minus a day, so older date folders are never listed.
        recent = recent.where(F.col("date") >= F.lit(start - dt.timedelta(days=1)))
    epoch = dt.datetime(1970, 1, 1)
    lo = int((dt.datetime.combine(start, dt.time()) - epoch).total_seconds()) - 86400
    hi = int((dt.datetime.combine(end, dt.time()) - epoch).total_seconds()) + 3 * 86400
    weather = weather.where(F.col("dt").between(lo, hi))
    rows = archive_training_rows(recent, weather)
    return rows.select(
        F.lit(None).cast("string").alias("station_code"), F.col("hour").alias("hour_ts"), "lat", "lng",
        *[c for c in TRAINING_VALUE_COLUMNS if c != "hour"],
        F.col("hour_of_day").alias("hour"),
    ).select("station_code", "hour_ts", "lat", "lng", *TRAINING_VALUE_COLUMNS)


def distinct_readings(archive: DataFrame) -> DataFrame:
    """Distinct archived readings with the number of copies of each, across files."""
    cols = ["station_id", "sensor_id", "sensor_param_code", "measurement_date", "measurement_value"]
    return archive.groupBy(*cols).agg(F.count("*").alias("copies"))


def reading_completeness(archive: DataFrame) -> DataFrame:
    """Per station and forecast pollutant: the hours between its first and last reading
    hour, how many hold a non-null reading, and the share, from the hourly readings."""
    hourly = station_hourly(archive)
    spans = hourly.groupBy("station_id", "pollutant").agg(
        F.min("hour").alias("first_hour"), F.max("hour").alias("last_hour"),
        F.count("reading").alias("hours_with_reading"), F.count("*").alias("hours_reported"))
    expected = ((F.unix_seconds("last_hour") - F.unix_seconds("first_hour")) / 3600 + 1).cast("bigint")
    return spans.select(
        "station_id", "pollutant", "first_hour", "last_hour", expected.alias("hours_expected"),
        "hours_reported", "hours_with_reading",
        (F.col("hours_with_reading") / expected).alias("completeness"))


def reconcile(topic: DataFrame, archive: DataFrame) -> DataFrame:
    """Readings whose number of rows differs between the parsed topic and the archive."""
    reading = ["sensor_id", "measurement_date", "measurement_value"]
    sides = topic.select(*reading, F.lit(1).alias("topic")).unionByName(archive.select(*reading, F.lit(0).alias("topic")))
    return sides.groupBy(*reading).agg(
        F.sum("topic").alias("topic_rows"), F.sum(1 - F.col("topic")).alias("archive_rows")
    ).where("topic_rows <> archive_rows")
