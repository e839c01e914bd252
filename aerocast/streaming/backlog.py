"""The join of messages that have landed before a live job first starts.

A streaming join holds every message of a batch in memory until the batch after it, and the first batch is all that
has ever landed. So those messages are joined as tables once, and the stream begins with the newest of them,
for which partners may still come. What lands later and is older than those is late for the stream as well.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from aerocast.functions.geo import geo_key
from aerocast.streaming import live

MARK_SCHEMA = "folder string, since bigint"
# A later message is at most the watermark's delay older than the newest one and its partner a tolerance older still; 1 s for rounding.
OPEN_MICROS = (live.WATERMARK_SECONDS + live.JOIN_TOLERANCE_SECONDS + 1) * 1_000_000


def _first(rows) -> Row | None:
    """First row of what ``rows()`` reads, or None if it isn't there."""
    try:
        return rows().first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _mark(spark: SparkSession, out_dir: str, name: str) -> Row | None:
    """Folder of the joined backlog and the time (microseconds) the stream begins with; null if it takes everything."""
    return _first(lambda: spark.read.schema(MARK_SCHEMA).parquet(f"{out_dir}/backlog/{name}/mark"))


def _newest(messages: DataFrame, lat: str, lon: str) -> tuple[DataFrame, Observation]:
    """``messages``, observed for the newest time of those with a place, which alone move the watermark."""
    seen = Observation()
    placed = F.when(geo_key(lat).isNotNull() & geo_key(lon).isNotNull(), F.unix_micros("timestamp"))
    return messages.observe(seen, F.max(placed).alias("newest")), seen


def join_backlog(air: DataFrame, weather: DataFrame, out_dir: str, name: str, how: str = "inner", keep: tuple[str, ...] = ()) -> None:
    """Join the parsed messages of both topics for the stream ``name`` of ``out_dir``, unless it has started before.

    The result counts once its mark is written, after it; a run that stops earlier leaves a folder that no mark names."""
    spark = air.sparkSession
    if _mark(spark, out_dir, name) or _first(lambda: spark.read.text(f"{out_dir}/_checkpoints/{name}/metadata")):
        return
    folder = f"{out_dir}/backlog/{name}/{uuid.uuid4().hex}"
    air, air_seen = _newest(air, "station_gegrLat", "station_gegrLon")
    weather, weather_seen = _newest(weather, "coord_lat", "coord_lon")
    live.pair_air_weather(air, weather, how=how, keep=keep).write.parquet(folder)
    newest = [seen.get.get("newest") for seen in (air_seen, weather_seen)]
    since = None if None in newest else min(newest) - OPEN_MICROS
    spark.createDataFrame([(folder, since)], MARK_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out_dir}/backlog/{name}/mark")


def open_messages(messages: DataFrame, out_dir: str, name: str) -> DataFrame:
    """The messages of a topic's stream that are left to the streaming join."""
    mark = _mark(messages.sparkSession, out_dir, name)
    return messages if mark is None or mark.since is None else messages.where(
        F.col("timestamp") >= F.timestamp_micros(F.lit(mark.since)))


def read_joined(spark: SparkSession, out_dir: str, name: str, schema: str, stream: bool = False) -> DataFrame | None:
    """Rows of the backlog that the stream doesn't give itself, None where no backlog was joined.

    These have a message that the stream leaves out."""
    mark = _mark(spark, out_dir, name)
    if mark is None:
        return None
    since = F.timestamp_micros(F.lit(mark.since).cast("bigint"))
    return (spark.readStream if stream else spark.read).schema(schema).parquet(mark.folder).where(
        (F.col("air_timestamp") < since) | (F.col("weather_timestamp") < since))
