"""History preparation: hourly sheets, station registry and weather history become
the next-hour training table, plus the tables that plan the weather download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.functions.pollutants import FORECAST_POLLUTANTS
from aerocast.functions.timeparse import local_calendar
from aerocast.operators.labels import attach_label
from aerocast.sources.registry import resolve_stations
from aerocast.sources.sheets import read_hourly_sheets
from aerocast.sources.weather_history import read_weather_history, saved_places

# Weather and calendar features of the training table, in model feature order.
WEATHER_FEATURES = ["main_temp", "main_pressure", "main_humidity", "wind_speed", "wind_deg",
                    "clouds_all", "snow_1h", "rain_1h"]
CALENDAR_FEATURES = ["month", "hour", "weekday"]
IMPUTED_FEATURES = WEATHER_FEATURES + CALENDAR_FEATURES

PRESENT_COLUMNS = [f"{p}_present" for p in FORECAST_POLLUTANTS]
FUTURE_COLUMNS = [f"{p}_future" for p in FORECAST_POLLUTANTS]
TRAINING_KEYS = ["station_code", "hour_ts"]
# The 19 value columns of the training table, in order.
TRAINING_VALUE_COLUMNS = PRESENT_COLUMNS + FUTURE_COLUMNS + IMPUTED_FEATURES
BACKFILL_STEP_SECONDS = 30 * 24 * 3600


def resolved_cells(sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """Long sheet cells whose code resolves to a registry station, with its coordinates."""
    aliases = resolve_stations(registry).select(
        F.col("code").alias("sheet_code"), "station_code", "lat", "lng")
    cells = read_hourly_sheets(sheets).withColumnRenamed("station_code", "sheet_code")
    return cells.join(aliases, "sheet_code")


def align_pollutants(sheets: DataFrame, registry: DataFrame, with_place: bool = False) -> DataFrame:
    """One row per (station_code, hour_ts) with the lowest value of each pollutant.

    A station may appear under its current and old code or in two sheets; the
    conditional minimum resolves conflicts without multiplying rows.
    """
    keys = ["station_code", "hour_ts"] + (["lat", "lng"] if with_place else [])
    aggs = [F.min(F.when(F.col("pollutant") == p, F.col("value"))).alias(p) for p in FORECAST_POLLUTANTS]
    return resolved_cells(sheets, registry).groupBy(*keys).agg(*aggs)


def location_time_span(sheets: DataFrame, registry: DataFrame) -> DataFrame:
    """First and last hour holding a value, and distinct hours, per registry place."""
    cells = resolved_cells(sheets, registry).where(F.col("value").isNotNull())
    return cells.groupBy("lat", "lng").agg(
        F.min("hour_ts").alias("first_ts"),
        F.max("hour_ts").alias("last_ts"),
        F.count_distinct("hour_ts").alias("hours"),
    )


def backfill_ranges(spans: DataFrame, step_seconds: int = BACKFILL_STEP_SECONDS,
                    min_lat: float = 0.0) -> DataFrame:
    """Candidate history requests per place: starts every ``step_seconds`` from the first
    hour while strictly before the last hour, all ending at the last hour."""
    span = F.unix_seconds("last_ts") - F.unix_seconds("first_ts")
    count = F.ceil(span / F.lit(step_seconds)).cast("int")
    ranges = spans.where((F.col("lat") > min_lat) & (F.col("last_ts") > F.col("first_ts"))).select(
        "lat", "lng", "first_ts", "last_ts",
        F.explode(F.sequence(F.lit(0), count - 1)).alias("range_no"))
    return ranges.select(
        "lat", "lng", F.col("range_no").cast("int").alias("range_no"),
        F.timestamp_seconds(F.unix_seconds("first_ts") + F.col("range_no").cast("bigint") * step_seconds)
        .alias("range_start"),
        F.col("last_ts").alias("range_end"),
    )


def pending_locations(registry: DataFrame, history: DataFrame, min_lat: float = 0.0) -> DataFrame:
    """Registry places with usable coordinates and no saved history file yet."""
    placed = registry.where(F.col("lat") > min_lat).select("station_code", "lat", "lng")
    return placed.join(saved_places(history), ["lat", "lng"], "left_anti").select("station_code", "lat", "lng")


def history_coverage(sheets: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """Per place: hours its sheets span, how many have a weather entry, and whether a file exists."""
    spans = location_time_span(sheets, registry)
    hours = read_weather_history(history).select(
        "lat", "lng", F.date_trunc("hour", F.timestamp_seconds("time_unix")).alias("weather_hour")).distinct()
    covered = (
        spans.join(hours, ["lat", "lng"])
        .where(F.col("weather_hour").between(F.col("first_ts"), F.col("last_ts")))
        .groupBy("lat", "lng").agg(F.count("*").alias("covered"))
    )
    files = saved_places(history).withColumn("has_file", F.lit(True))
    needed = (F.unix_seconds("last_ts") - F.unix_seconds("first_ts")) / 3600
    return (
        spans.join(covered, ["lat", "lng"], "left").join(files, ["lat", "lng"], "left")
        .select(
            "lat", "lng",
            (F.floor(needed) + 1).cast("bigint").alias("needed"),
            F.coalesce("covered", F.lit(0)).cast("bigint").alias("covered"),
            F.coalesce("has_file", F.lit(False)).alias("has_file"),
        )
        .withColumn("missing", F.col("needed") - F.col("covered"))
        .select("lat", "lng", "needed", "covered", "missing", "has_file")
    )


def hourly_weather(history: DataFrame) -> DataFrame:
    """One weather row per (lat, lng, hour_ts); a repeated entry resolves to its smallest copy."""
    rows = read_weather_history(history)
    values = [c for c in rows.columns if c not in ("lat", "lng", "time_unix")]
    return (
        rows.groupBy("lat", "lng", F.timestamp_seconds("time_unix").alias("hour_ts"))
        .agg(F.min(F.struct(*values)).alias("w"))
        .select("lat", "lng", "hour_ts", *[F.col("w." + c).alias(c) for c in values])
    )


def build_training_table(sheets: DataFrame, registry: DataFrame, history: DataFrame) -> DataFrame:
    """The next-hour training table, keyed by (station_code, hour_ts).

    Presents are the lowest value per station and hour; futures the presents of the
    next hour. Rows without any present or without any future drop. Weather is the
    history entry of the same place and hour (inner join); calendar features are
    taken in Europe/Warsaw.
    """
    aligned = align_pollutants(sheets, registry, with_place=True)
    aligned = aligned.where(F.greatest(*[F.col(p).isNotNull() for p in FORECAST_POLLUTANTS]))
    labelled = attach_label(aligned, ["station_code", "lat", "lng"], "hour_ts", FORECAST_POLLUTANTS)
    labelled = labelled.where(F.greatest(*[F.col(c).isNotNull() for c in FUTURE_COLUMNS]))
    weather = hourly_weather(history)
    joined = labelled.join(weather, ["lat", "lng", "hour_ts"])
    cal = local_calendar(F.col("hour_ts"))
    return joined.select(
        "station_code", "hour_ts", "lat", "lng",
        *PRESENT_COLUMNS, *FUTURE_COLUMNS,
        *[F.col(c).cast("double").alias(c) for c in WEATHER_FEATURES],
        *[cal[c].alias(c) for c in CALENDAR_FEATURES],
    )
