"""Reading documents, recognising rows again and handing texts to Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.session import checkpoint_root

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def settled(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so later steps neither repeat its
    work nor lose it with an executor."""
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def content_key() -> Column:
    """A hash that, together with doc_id, tells the documents of a table apart."""
    return F.xxhash64("doc_id", "text")


def free_name(df: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_documents(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents named in ``kept`` (doc_id, content), each once even where a row is repeated."""
    names = docs.columns
    same = ["content", "name"]  # one set of keys for the join and the window, so texts move once
    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), content_key().alias("content"),
                        name.alias("name"))
    chosen = kept.select("content", name.alias("name")).distinct()
    first = Window.partitionBy(*same).orderBy(F.lit(0))
    return keyed.join(chosen, same, "left_semi").withColumn("copy", F.row_number().over(first)).filter(
        "copy = 1").select("row.*")


def utf8(batch: pa.RecordBatch, column: str = "text") -> list[bytes]:
    """The column's texts as UTF-8 bytes, null as empty."""
    values = batch.column(column).cast(pa.large_binary() if pa.types.is_large_string(batch.column(column).type)
                                       else pa.binary())
    return [v or b"" for v in values.to_pylist()]


def by_bytes(batch: pa.RecordBatch, sizes: list[int], limit: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of a batch holding about ``limit`` bytes each, one row at least."""
    start, held = 0, 0
    for i, n in enumerate(sizes):
        if held and held + n > limit:
            yield start, i
            start, held = i, 0
        held += n
    if start < batch.num_rows:
        yield start, batch.num_rows
