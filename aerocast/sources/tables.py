"""Locating the input tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.sources.drifting import WEATHER_ARCHIVE_SCHEMA, read_drifting

# Floating-point columns of each input table in which NaN means "missing": they are
# read as null, so that ordering, minimum and maximum treat the value as absent.
NAN_AS_NULL = {
    "air_archive": ["station_gegrLat", "station_gegrLon", "measurement_value"],
    "weather_archive": ["coord_lon", "coord_lat", "main_temp", "main_feels_like", "main_temp_min", "main_temp_max",
                        "wind_speed", "wind_deg", "wind_gust", "snow_1h", "rain_1h"],
    "station_registry": ["lat", "lng"],
    "measurements": ["value"],
}


# Tables whose files may differ in columns and number types.
DRIFTING = {"weather_archive": WEATHER_ARCHIVE_SCHEMA}


def nan_to_null(df: DataFrame, columns: list[str]) -> DataFrame:
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in present}) if present else df


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet``, NaN read as null where it means missing.

    Where files may drift, each is read by its own schema and missing columns are null."""
    path = table_path(data_dir, name)
    rows = read_drifting(spark, path, DRIFTING[name]) if name in DRIFTING else spark.read.parquet(path)
    return nan_to_null(rows, NAN_AS_NULL.get(name, []))
