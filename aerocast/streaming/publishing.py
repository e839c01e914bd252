"""Publishing landed documents once each, as soon as what they refer to is known.

Documents arrive repeatedly and in any order: a series may land before its sensor. Every batch takes up
the new documents and those still waiting, leaves out what the archive already holds, and publishes
what can be turned into a record. The rest waits for the next batch. All memory is in the output: the
archive, read only for the dates of the documents at hand, and the waiting documents. So nothing grows
with the number of runs, and a batch that is repeated after a stop writes its own folders anew.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.sources.messages import to_message
from aerocast.streaming.jobs import trigger

Records = Callable[[DataFrame], DataFrame]


def document_key() -> Column:
    """A digest of all columns: documents equal in each of them are one."""
    return F.sha2(F.to_json(F.struct("*")), 256)


def _day() -> Column:
    return F.coalesce(F.to_date("fetched_at"), F.lit("1970-01-01").cast("date"))


def stored(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Rows of all batches in ``folder`` with their batch_id and date; none before the first batch."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def publish_batch(documents: DataFrame, batch_id: int, to_records: Records, kind: str, out_dir: str) -> None:
    """Publish what is new in one batch and what has waited for it.

    ``to_records`` turns documents into records and keeps their column ``document``; those that it gives no
    record for wait. ``documents`` have the time ``fetched_at``."""
    spark, base = documents.sparkSession, f"{out_dir}/{kind}"
    landed = documents.withColumn("document", document_key())
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in landed.schema)
    waiting = stored(spark, f"{base}_waiting", f"{schema}, batch_id bigint").where(F.col("batch_id") == batch_id - 1)
    known = landed.unionByName(waiting.drop("batch_id")).dropDuplicates(["document"]).persist()
    days = [r[0] for r in known.select(_day()).distinct().collect()]
    archived = stored(spark, f"{base}_archive", "document string, batch_id bigint, date date").where(
        (F.col("batch_id") < batch_id) & F.col("date").isin(days))
    new = known.join(archived.select("document"), "document", "left_anti").persist()
    records = to_records(new).withColumn("date", _day()).persist()
    try:
        to_message(records.drop("document", "date"), "fetched_at").write.mode("overwrite").json(
            f"{base}_topic/batch_id={batch_id}")
        new.join(records.select("document"), "document", "left_anti").write.mode("overwrite").parquet(
            f"{base}_waiting/batch_id={batch_id}")
        records.write.mode("overwrite").partitionBy("date").parquet(f"{base}_archive/batch_id={batch_id}")
    finally:
        for kept in (records, new, known):
            kept.unpersist()


def start_publishing(documents: DataFrame, to_records: Records, kind: str, out_dir: str, wakers: tuple[DataFrame, ...] = (),
                     available_now: bool = True, interval: str | None = None) -> StreamingQuery:
    """Publish a stream of documents to ``<kind>_topic`` and ``<kind>_archive``, each once.

    ``wakers`` are streams of what documents may wait for: when only these bring rows, the waiting documents
    are tried again too."""
    tagged = documents.select(F.struct("*").alias("landed"))
    for waker in wakers:
        tagged = tagged.unionByName(waker.select(F.lit(None).cast(tagged.schema["landed"].dataType).alias("landed")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_batch(batch.where("landed is not null").select("landed.*"), batch_id, to_records, kind, out_dir)

    writer = tagged.writeStream.foreachBatch(publish).option("checkpointLocation", f"{out_dir}/_checkpoints/{kind}_publishing")
    return trigger(writer, available_now, interval).start()
