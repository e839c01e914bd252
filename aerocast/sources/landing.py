"""Readers of landed files in the formats the feeds and offices deliver, and writers
of topic messages. Each reader declares its schema, so no pass is spent inferring it
and files that drift in type still read the same columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER_ITEM = T.ArrayType(T.StructType([
    T.StructField("id", T.IntegerType()), T.StructField("main", T.StringType()),
    T.StructField("description", T.StringType()), T.StructField("icon", T.StringType())]))

FEED_SCHEMAS = {
    "stations": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("stationName", T.StringType()),
        T.StructField("gegrLat", T.StringType()), T.StructField("gegrLon", T.StringType())]),
    "sensors": T.StructType([
        T.StructField("id", T.LongType()), T.StructField("station_id", T.LongType()),
        T.StructField("param", T.StructType([
            T.StructField("idParam", T.IntegerType()), T.StructField("paramCode", T.StringType()),
            T.StructField("paramFormula", T.StringType()), T.StructField("paramName", T.StringType())]))]),
    "sensor_series": T.StructType([
        T.StructField("sensor_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("values", T.ArrayType(T.StructType([
            T.StructField("date", T.StringType()), T.StructField("value", T.DoubleType())]))),
        T.StructField("error", T.StringType())]),
    "current_weather": T.StructType([
        T.StructField("station_id", T.LongType()), T.StructField("fetched_at", T.TimestampType()),
        T.StructField("coord", T.StructType([T.StructField("lon", T.DoubleType()), T.StructField("lat", T.DoubleType())])),
        T.StructField("weather", WEATHER_ITEM), T.StructField("base", T.StringType()),
        T.StructField("main", T.StructType([
            T.StructField("temp", T.DoubleType()), T.StructField("feels_like", T.DoubleType()),
            T.StructField("temp_min", T.DoubleType()), T.StructField("temp_max", T.DoubleType()),
            T.StructField("pressure", T.IntegerType()), T.StructField("humidity", T.IntegerType()),
            T.StructField("sea_level", T.IntegerType()), T.StructField("grnd_level", T.IntegerType())])),
        T.StructField("visibility", T.IntegerType()),
        T.StructField("wind", T.StructType([T.StructField("speed", T.DoubleType()), T.StructField("deg", T.DoubleType()),
                                            T.StructField("gust", T.DoubleType())])),
        T.StructField("clouds", T.StructType([T.StructField("all", T.IntegerType())])),
        T.StructField("rain", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("snow", T.StructType([T.StructField("1h", T.DoubleType())])),
        T.StructField("dt", T.LongType()),
        T.StructField("sys", T.StructType([
            T.StructField("type", T.IntegerType()), T.StructField("id", T.IntegerType()),
            T.StructField("country", T.StringType()), T.StructField("sunrise", T.LongType()),
            T.StructField("sunset", T.LongType())])),
        T.StructField("timezone", T.IntegerType()), T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()), T.StructField("cod", T.IntegerType()),
        T.StructField("message", T.StringType())]),
}

TRAINING_CSV_SCHEMA = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in [
        "NO2_present", "O3_present", "PM10_present", "PM25_present", "NO2_future", "O3_future", "PM10_future",
        "PM25_future", "main_temp", "main_pressure", "main_humidity", "wind_speed", "wind_deg", "clouds_all",
        "snow_1h", "rain_1h"]]
    + [T.StructField(c, T.IntegerType()) for c in ["month", "hour", "weekday"]])


def read_feed_documents(spark: SparkSession, path: str, kind: str, stream: bool = False,
                        one_per_line: bool = False) -> DataFrame:
    """Landed JSON documents of one kind (stations, sensors, sensor_series,
    current_weather) with the declared schema: one document per file, one per line, or an array.

    A file holds what one poll delivered. Between two documents there is a line end without
    a comma, which no single document can contain. Such a file is read as a whole. Bulk files with ``one_per_line``
    are read in splits, by as many tasks as their size asks for."""
    reader = spark.readStream if stream else spark.read
    files = reader.text(path, wholetext=not one_per_line)
    documents = files.select(F.explode(F.split("value", r"(?<=[}\]])\s*\n\s*(?=[{\[])")).alias("document"))
    return documents.select(F.inline(F.from_json("document", T.ArrayType(FEED_SCHEMAS[kind]))))


def explode_documents(df: DataFrame, col: str) -> DataFrame:
    """One row per element of an array-of-struct column, its fields as columns."""
    others = [c for c in df.columns if c != col]
    return df.select(*others, F.inline(col))


def read_training_csv(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """A training table exported as CSV with a header; declared types unless a schema is given."""
    return spark.read.option("header", True).schema(schema or TRAINING_CSV_SCHEMA).csv(path)


def read_station_registry(spark: SparkSession, path: str, columns: dict[str, str] | None = None) -> DataFrame:
    """Station registry exported as CSV: current code, old code and coordinates,
    renamed from the office's headers (``columns`` maps their names to ours)."""
    raw = spark.read.option("header", True).csv(path)
    if columns:
        raw = raw.withColumnsRenamed(columns)
    return raw.select(
        F.col("station_code").cast("string"), F.col("old_station_code").cast("string"),
        F.col("lat").try_cast("double").alias("lat"), F.col("lng").try_cast("double").alias("lng"))


def read_sheet_exports(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """CSV exports of hourly sheets as (sheet, row_no, cells) rows.

    Each file is one sheet of bounded size (one pollutant over a year), read whole so
    that its row positions are known; files are spread over tasks. Header rows are
    told apart later by content, never by a shared header option.
    """
    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_name").alias("sheet"), "value")
    lines = files.select("sheet", F.posexplode(F.split(F.regexp_replace("value", r"\r?\n$", ""), r"\r?\n"))
                         .alias("row_no", "line"))
    return lines.select("sheet", F.col("row_no").cast("int"), F.split("line", sep, -1).alias("cells"))


def write_topic(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish (key, value) messages to a Kafka topic (needs the Kafka connector jar)."""
    (messages.select("key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())
