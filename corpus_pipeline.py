"""From raw documents to token ids: filter, deduplicate, clean of benchmarks and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame, which ``run`` writes as Parquet and
reads again for the next one. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.byte_bpe import encoder
from aerocast.llm.decontamination import find_passages
from aerocast.llm.exact_dedup import drop_duplicates
from aerocast.llm.near_duplicates import drop_near_duplicates
from aerocast.llm.quality import drop_low_quality
from aerocast.llm.queries import tokenizer_file
from aerocast.llm.rows import read_documents
from aerocast.session import new_work_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the co-trained quality classifier accepts."""
    return drop_low_quality(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those left without words go.

    Null texts stay null, repeated rows are treated alike, and all other columns stay as they are.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])  # apart from the columns added here
    found = find_passages(docs.select("text", rest.alias("rest")), spark.read.parquet(f"{data_dir}/benchmark.parquet"),
                          clean=True)
    hit = F.size("spans") > 0
    whole = F.aggregate("spans", F.lit(0), lambda n, s: n + s["end"] - s["start"]) == F.col("n_words")
    cut = found.filter(~(hit & whole)).select("rest", F.coalesce("cleaned", "text").alias("text"), hit.alias("hit"))
    n_chars = F.when(F.col("hit"), F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("rest.n_chars"))
    new = {"text": F.col("text"), "n_chars": n_chars}
    return cut.select(*[(new[c] if c in new else F.col(f"rest.`{c}`")).alias(c) for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document as packed 32-bit integers, checked by decoding them."""
    coded = docs.select("doc_id", "text", encoder(tokenizer_file("byte_bpe_50k.tiktoken"))("text").alias("coded"))
    same = F.col("coded.decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.select("doc_id", (F.octet_length("coded.ids") / 4).cast("bigint").alias("n_tokens"), "coded.ids",
                        same.alias("lossless"))


STAGES = [
    ("quality", keep_good_quality),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("benchmark passages", cut_benchmark_passages),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the documents of ``data_dir``."""
    docs = read_documents(spark, data_dir)
    folder = new_work_dir(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
