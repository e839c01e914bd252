"""Streaming jobs over the air and weather topics.

Each job takes message streams (Kafka or landed Parquet) and a working folder in the
shared checkpoint location. Sinks are exactly-once (file sinks with their commit log)
or idempotent (batch folders overwritten by batch id), so stopping and restarting a
job, or losing an executor mid-batch, neither loses nor duplicates output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from aerocast.sources.messages import is_json_object, parse_air_messages, parse_weather_messages
from aerocast.streaming import backlog, live
from aerocast.streaming.views import write_view_batch

ARCHIVE_WINDOW = "4 hours"


def trigger(writer, available_now: bool, interval: str | None):
    """Available-now runs process what has landed and stop; live runs poll on an interval.

    Both keep Spark's idle micro-batches: the batch that follows the last data batch
    records the advanced watermark in the offset log, so after a restart late rows are
    still dropped and expired join state is still evicted.
    """
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval or "1 minute")


def archive_records(messages: DataFrame, kind: str) -> DataFrame:
    """Typed archive rows of the parsable messages, with ingest time and UTC ingest date."""
    parse = parse_air_messages if kind == "air" else parse_weather_messages
    parsed = parse(messages.where(is_json_object(F.col("value"))))
    return parsed.withColumnRenamed("timestamp", "ingest_ts").withColumn("date", F.to_date("ingest_ts"))


def quarantine_records(messages: DataFrame) -> DataFrame:
    """Messages whose value is not a JSON object, kept raw with their broker time."""
    return messages.where(~is_json_object(F.col("value"))).select(
        "value", "timestamp", F.to_date("timestamp").alias("date"))


def start_archive(messages: DataFrame, kind: str, out_dir: str, available_now: bool = True,
                  interval: str | None = None) -> list[StreamingQuery]:
    """Archive a topic: typed records partitioned by date, and a quarantine for bad messages.

    Both are Parquet file sinks, which commit each batch once in their metadata log.
    """
    base = out_dir.rstrip("/")
    archive = (archive_records(messages, kind).writeStream.format("parquet").partitionBy("date")
               .option("checkpointLocation", f"{base}/_checkpoints/{kind}_archive")
               .option("path", f"{base}/{kind}_archive").outputMode("append"))
    quarantine = (quarantine_records(messages).writeStream.format("parquet").partitionBy("date")
                  .option("checkpointLocation", f"{base}/_checkpoints/{kind}_quarantine")
                  .option("path", f"{base}/{kind}_quarantine").outputMode("append"))
    return [trigger(archive, available_now, interval).start(),
            trigger(quarantine, available_now, interval).start()]


def start_files(rows: DataFrame, out_dir: str, name: str) -> StreamingQuery:
    """Write new rows once to the folder ``name`` of ``out_dir`` and stop at the end of what has landed."""
    writer = rows.writeStream.format("parquet").outputMode("append").option("path", f"{out_dir}/{name}").option(
        "checkpointLocation", f"{out_dir}/_checkpoints/{name}")
    return trigger(writer, True, None).start()


def window_partials(batch: DataFrame) -> DataFrame:
    """Per 4-hour broker-time window and sensor: message and parsed counts of one batch."""
    ok = is_json_object(F.col("value"))
    sensor = F.when(ok, F.from_json("value", "sensor_id bigint").getField("sensor_id"))
    return (
        batch.select(F.window("timestamp", ARCHIVE_WINDOW).alias("w"), ok.alias("ok"), sensor.alias("sensor_id"))
        .groupBy(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "sensor_id")
        .agg(F.count("*").alias("messages"), F.count_if("ok").alias("parsed"))
    )


def start_window_counts(messages: DataFrame, out_dir: str, available_now: bool = True,
                        interval: str | None = None) -> StreamingQuery:
    """Count messages per 4-hour broker-time window.

    Each batch writes its partial counts per (window, sensor) to its own batch folder
    (overwritten on replay); the result merges all batches. No message is dropped as
    late, and there is no unbounded aggregation state to keep.
    """
    path = f"{out_dir.rstrip('/')}/window_partials/batches"

    def write(batch: DataFrame, batch_id: int) -> None:
        window_partials(batch).write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    writer = (messages.writeStream.foreachBatch(write)
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/window_counts"))
    return trigger(writer, available_now, interval).start()


def _partials(spark: SparkSession, out_dir: str) -> tuple[DataFrame, object]:
    """Partial counts of the newest snapshot and the batches after it, and the newest batch id."""
    base = f"{out_dir.rstrip('/')}/window_partials"
    cols = ["window_start", "window_end", "sensor_id", "messages", "parsed"]
    batches = spark.read.parquet(f"{base}/batches")
    newest = batches.agg(F.max("batch_id")).first()[0]
    try:
        upto = spark.read.parquet(f"{base}/snapshots").agg(F.max("upto")).first()[0]
    except AnalysisException:
        upto = None
    if upto is None:
        return batches.select(*cols), newest
    recent = batches.where(F.col("batch_id") > F.lit(upto)).select(*cols)
    return spark.read.parquet(f"{base}/snapshots/upto={upto}").select(*cols).unionByName(recent), newest


def compact_window_counts(spark: SparkSession, out_dir: str) -> object:
    """Sum the partial counts up to the newest batch into a snapshot; later reads skip
    the batch folders it covers. Returns that batch id."""
    partials, newest = _partials(spark, out_dir)
    merged = partials.groupBy("window_start", "window_end", "sensor_id").agg(
        F.sum("messages").alias("messages"), F.sum("parsed").alias("parsed"))
    merged.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/window_partials/snapshots/upto={newest}")
    return newest


def read_window_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages, parsed messages and distinct sensors per window, merged over all batches."""
    partials, _ = _partials(spark, out_dir)
    return partials.groupBy("window_start", "window_end").agg(
        F.sum("messages").alias("messages"), F.sum("parsed").alias("parsed"),
        F.count_distinct("sensor_id").alias("sensors"))


def start_pairs(air: DataFrame, weather: DataFrame, out_dir: str, available_now: bool = True,
                interval: str | None = None, landed: Sequence[DataFrame] | None = None) -> StreamingQuery:
    """Write the live air-weather pairs (90 s watermark on both streams), each once.

    Whatever needs pairs reads them with ``read_pairs``, as a stream or a table, so the topics are joined once.
    ``landed`` are the same topics as tables: at the first start their messages are joined outside the stream,
    which then holds only those in memory that may still find a partner."""
    if landed:
        backlog.join_backlog(parse_air_messages(landed[0]), parse_weather_messages(landed[1]), out_dir.rstrip("/"), "pairs")
    air, weather = (backlog.open_messages(topic, out_dir.rstrip("/"), "pairs") for topic in (air, weather))
    pairs = live.pair_air_weather(parse_air_messages(air), parse_weather_messages(weather), watermark=live.WATERMARK_DELAY)
    writer = (pairs.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", f"{out_dir.rstrip('/')}/_checkpoints/pairs")
              .option("path", f"{out_dir.rstrip('/')}/pairs"))
    return trigger(writer, available_now, interval).start()


def read_pairs(spark: SparkSession, pairs_dir: str, stream: bool = False) -> DataFrame:
    """All pairs that ``start_pairs`` has written to ``pairs_dir``."""
    base = pairs_dir.rstrip("/")
    pairs = (spark.readStream if stream else spark.read).schema(live.PAIR_SCHEMA).parquet(f"{base}/pairs")
    earlier = backlog.read_joined(spark, base, "pairs", live.PAIR_SCHEMA, stream)
    return pairs if earlier is None else pairs.unionByName(earlier)


def start_forecast_view(spark: SparkSession, pairs_dir: str, view_path: str, checkpoint: str,
                        models: dict | None = None, medians: dict[str, float] | None = None,
                        available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Maintain the forecast view from the pairs that ``start_pairs`` writes to ``pairs_dir``.

    With ``models`` each pair is scored by its own pollutant's model on imputed
    features; without, the stand-in forecast is the current reading. Each micro-batch
    is reduced to the newest row per (longitude, latitude, pollutant) and written to
    its own batch folder, so a replayed batch leaves the view unchanged.
    """
    pairs = read_pairs(spark, pairs_dir, stream=True)

    def write(batch: DataFrame, batch_id: int) -> None:
        if models is None:
            rows = live.forecast_rows(live.persistence_scores(batch))
            write_view_batch(rows, view_path, batch_id, live.FORECAST_KEYS, live.FORECAST_ORDER)
            return
        if not models:
            return
        # Each pollutant's branch reads the pairs' files again: cached pairs would take many times their size in memory.
        rows = live.forecast_rows(live.score_with_models(live.live_features(batch, medians or {}), models))
        write_view_batch(rows, view_path, batch_id, live.FORECAST_KEYS, live.FORECAST_ORDER)

    writer = pairs.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return trigger(writer, available_now, interval).start()


def run_to_end(queries: list[StreamingQuery] | StreamingQuery) -> None:
    """Wait for available-now queries to finish, raising their error if one failed."""
    for q in queries if isinstance(queries, list) else [queries]:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
