"""Why live air messages don't lead to a forecast.

What a message itself lacks is known at once. Whether its weather is missing is known only when no partner can
come any more: an outer join of both topics then gives the message without one. Both streams write files once
per batch, so a restart neither loses nor repeats a message.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.sources.messages import AIR_RECORD_SCHEMA, is_json_object, parse_messages, parse_weather_messages
from aerocast.streaming import backlog, live
from aerocast.streaming.jobs import start_files

MESSAGE_SCHEMA = "message string, station_id string, pollutant string, timestamp timestamp, outcome string"
MATCH_SCHEMA = "message string, matched boolean"
BACKLOG_SCHEMA = "message string, air_timestamp timestamp, weather_timestamp timestamp"


def judged(air: DataFrame) -> DataFrame:
    """Parsed air messages with their pollutant and ``outcome``: what they lack themselves, or null."""
    whole = air.withColumn("whole", is_json_object(F.col("value")))
    parsed = parse_messages(whole, AIR_RECORD_SCHEMA, ["timestamp", "message", "whole"])
    pollutant = canonical_pollutant("sensor_param_code")
    missing = F.when(~F.col("whole"), "unparsable").when(
        ~F.coalesce(pollutant.isin(*FORECAST_POLLUTANTS), F.lit(False)), "other_pollutant").when(
        F.col("measurement_value").isNull(), "no_value").when(
        F.col("station_gegrLat").isNull() | F.col("station_gegrLon").isNull(), "no_place")
    return parsed.withColumns({"pollutant": pollutant, "outcome": missing})


def start_outcomes(air: DataFrame, weather: DataFrame, out_dir: str, landed: Sequence[DataFrame] | None = None) -> list[StreamingQuery]:
    """Write every air message with what it lacks, and whether weather came for those that lack nothing.

    ``air`` has a column ``message`` that tells its messages apart. ``landed`` are the same topics as tables: at the
    first start their messages are joined outside the stream."""
    messages = judged(air)
    if landed:
        backlog.join_backlog(judged(landed[0]).where("outcome is null"), parse_weather_messages(landed[1]), out_dir, "matches",
                             "left_outer", ("message",))
    ready, weather = (backlog.open_messages(topic, out_dir, "matches") for topic in (air, weather))
    matches = live.pair_air_weather(judged(ready).where("outcome is null"), parse_weather_messages(weather),
                                    watermark=live.WATERMARK_DELAY, how="left_outer", keep=("message",))
    return [start_files(messages.select("message", "station_id", "pollutant", "timestamp", "outcome"), out_dir, "messages"),
            start_files(matches.select("message", F.col("weather_timestamp").isNotNull().alias("matched")), out_dir, "matches")]


def count_outcomes(spark: SparkSession, out_dir: str, ended: bool) -> DataFrame:
    """Messages per station, pollutant and outcome, with the newest broker time.

    A message for which weather may still come is left out, or, if the topics have ``ended``, has none."""
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{out_dir}/messages")
    matches = spark.read.schema(MATCH_SCHEMA).parquet(f"{out_dir}/matches")
    earlier = backlog.read_joined(spark, out_dir, "matches", BACKLOG_SCHEMA)
    if earlier is not None:
        matches = matches.unionByName(earlier.select("message", F.col("weather_timestamp").isNotNull().alias("matched")))
    matches = matches.groupBy("message").agg(F.max("matched").alias("matched"))
    weather = F.when(F.col("matched"), "forecast").when(~F.col("matched") | F.lit(ended), "no_weather")
    return messages.join(matches, "message", "left").withColumn("outcome", F.coalesce("outcome", weather)).where(
        "outcome is not null").groupBy("station_id", "pollutant", "outcome").agg(
        F.count("*").alias("messages"), F.max("timestamp").alias("newest"))
