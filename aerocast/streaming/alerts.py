"""Alerts whenever the air-quality category of a station and pollutant changes.

Readings may arrive out of order, so each one waits until no earlier one can come: until a reading 90 seconds
newer has been seen. What a batch has to remember is the last settled reading of each series and the waiting
ones. It reads them from one folder and writes them to another, the two taking turns. So a batch repeated after
a stop finds what it found before, raises the same alerts in its own folder, and memory doesn't grow with time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.functions.categories import OUT_OF_RANGE, air_quality_category
from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.sources.messages import parse_air_messages
from aerocast.streaming.jobs import trigger
from aerocast.streaming.publishing import stored

SERIES = ["station_id", "pollutant"]
READING_SCHEMA = "station_id string, pollutant string, timestamp timestamp, measurement_value double, settled boolean"
ALERT_SCHEMA = ("station_id string, pollutant string, timestamp timestamp, measurement_value double, "
                "from_category int, to_category int")
ALERT_COLUMNS = [*SERIES, "timestamp", "measurement_value", "from_category", "to_category"]
DELAY = "interval 90 seconds"


def categorised_readings(messages: DataFrame) -> DataFrame:
    """Air messages with a station and a forecast pollutant whose value has a category."""
    readings = parse_air_messages(messages).withColumn("pollutant", canonical_pollutant("sensor_param_code"))
    known = F.col("pollutant").isin(*FORECAST_POLLUTANTS) & F.col("station_id").isNotNull()
    rated = air_quality_category(F.col("pollutant"), F.col("measurement_value")) != OUT_OF_RANGE
    return readings.where(known & rated).select(*SERIES, "timestamp", "measurement_value")


def in_order(readings: DataFrame) -> DataFrame:
    """Readings with from_category, that of the one before in their series, and ``next``, the time of the one after.

    Of several at the same time the highest counts."""
    single = readings.groupBy(*SERIES, "timestamp").agg(F.max("measurement_value").alias("measurement_value"),
                                                        F.max("settled").alias("settled"))
    series = Window.partitionBy(*SERIES).orderBy("timestamp")
    category = air_quality_category(F.col("pollutant"), F.col("measurement_value"))
    return single.withColumn("to_category", category).withColumns({
        "from_category": F.lag("to_category").over(series), "next": F.lead("timestamp").over(series)})


def changes(ordered: DataFrame) -> DataFrame:
    """One alert for each reading, not yet settled, whose category differs from the one before."""
    return ordered.where("not settled and from_category <> to_category").select(*ALERT_COLUMNS)


def raise_alerts(readings: DataFrame, batch_id: int, out_dir: str) -> None:
    """Settle what one batch allows to be settled, and write the alerts that follow."""
    spark, memory = readings.sparkSession, f"{out_dir}/open_readings/turn="
    earlier = stored(spark, f"{memory}{(batch_id - 1) % 2}", READING_SCHEMA)
    newest = earlier.select(F.max("timestamp")).scalar()
    in_time = readings.where(F.coalesce(F.col("timestamp") >= newest - F.expr(DELAY), F.lit(True)))
    ordered = in_order(in_time.withColumn("settled", F.lit(False)).unionByName(earlier)).persist()
    try:
        limit = ordered.agg(F.max("timestamp") - F.expr(DELAY)).first()[0]
        final = F.col("timestamp") < F.lit(limit)
        changes(ordered.where(final)).write.mode("overwrite").parquet(f"{out_dir}/alerts/batch_id={batch_id}")
        kept = ordered.where(~final | F.col("next").isNull() | (F.col("next") >= F.lit(limit)))
        kept.withColumns({"settled": final, "batch_id": F.lit(batch_id)}).select(
            *SERIES, "timestamp", "measurement_value", "settled", "batch_id").write.mode("overwrite").parquet(
            f"{memory}{batch_id % 2}")
    finally:
        ordered.unpersist()


def start_alerts(messages: DataFrame, out_dir: str, available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Raise alerts from a stream of air messages under ``out_dir``, each once, also across restarts."""
    def write(batch: DataFrame, batch_id: int) -> None:
        raise_alerts(batch, batch_id, out_dir)

    writer = categorised_readings(messages).writeStream.foreachBatch(write).option(
        "checkpointLocation", f"{out_dir}/_checkpoints/alerts")
    return trigger(writer, available_now, interval).start()


def read_alerts(spark: SparkSession, out_dir: str, ended: bool) -> DataFrame:
    """All alerts raised so far and, if the topic has ``ended``, those of the readings that still wait."""
    raised = stored(spark, f"{out_dir}/alerts", ALERT_SCHEMA).select(*ALERT_COLUMNS)
    if not ended:
        return raised
    turns = stored(spark, f"{out_dir}/open_readings", f"{READING_SCHEMA}, batch_id int")
    last = turns.where(F.col("batch_id") == turns.select(F.max("batch_id")).scalar())
    return raised.unionByName(changes(in_order(last)))
