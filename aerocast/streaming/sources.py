"""Streaming reads of message tables (a Kafka topic, or landed Parquet for replay)."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.sources.messages import ENVELOPE_SCHEMA


def _plain(path: str) -> str:
    return re.sub(r"^[A-Za-z][\w+.-]*:/*", "/", path).rstrip("/")


def _is_single_file(spark: SparkSession, path: str) -> bool:
    first = spark.read.parquet(path).select(F.col("_metadata.file_path")).limit(1).collect()
    return bool(first) and _plain(first[0][0]) == _plain(path)


def parquet_stream(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of a Parquet table folder (new files are picked up as they land).

    A table stored as a single file is streamed from its folder through a file-name
    filter, since a file source watches folders.
    """
    schema = schema or spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                   place: bool = False) -> DataFrame:
    """The (key, value, timestamp) envelope of a landed topic, as a stream.

    ``place`` adds the text ``message``, file and row, which tells messages apart even when they are equal."""
    return _envelope(parquet_stream(spark, path, max_files_per_trigger=max_files_per_trigger), place)


def landed_messages(spark: SparkSession, path: str, place: bool = False) -> DataFrame:
    """The messages of a landed topic so far, as a table with the columns of ``message_stream``."""
    return _envelope(spark.read.parquet(path), place)


def _envelope(raw: DataFrame, place: bool) -> DataFrame:
    where = F.concat_ws(":", "_metadata.file_name", "_metadata.row_index")
    return raw.select(F.col("key").cast("string"), F.col("value").cast("string"),
                      F.col("timestamp").cast("timestamp"), *[where.alias("message")] * place)


def kafka_stream(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """The same envelope from a Kafka topic (needs the Kafka connector on the classpath)."""
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting_offsets).load())
    return raw.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])
