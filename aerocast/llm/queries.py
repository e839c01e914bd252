"""One job per corpus operator: ``fn(spark, data_dir) -> DataFrame`` over the whole tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerocast.llm.byte_bpe import encoder
from aerocast.llm.decontamination import find_passages
from aerocast.llm.exact_dedup import deduplicate
from aerocast.llm.filter_audit import audit_filters, text_failures
from aerocast.llm.near_duplicates import near_duplicates
from aerocast.llm.packing import pack
from aerocast.llm.page_labels import label_pages
from aerocast.llm.quality import score_quality
from aerocast.llm.rows import read_documents
from aerocast.llm.sharding import shuffle_into_shards
from aerocast.llm.surrogates import replace_personal_data
from aerocast.llm.token_counts import token_counter
from aerocast.llm.url_templates import Rule, judge_urls

SHARDS = 40
CONTEXT_TOKENS = 4096
PACKED_TOKENS = 2048
URL_RULES = [Rule("block", "net/"), Rule("allow", "example.net/en/"), Rule("block", "example.com/de/"),
             Rule("allow", "org/fr/")]


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _bytes(text: str = "text") -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in a uniformly random order, in shards whose row counts differ by one at most."""
    placed = shuffle_into_shards(read_documents(spark, data_dir).select("doc_id", "text"), SHARDS)
    return placed.select("doc_id", (_bytes() + 16).alias("size"),
                         F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"),
                         F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def rate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of good quality of each document by its text, its page record and both."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return score_quality(read_documents(spark, data_dir), labels).select("doc_id", "quality.*")


def count_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds one context window."""
    n_tokens = token_counter(tokenizer_file("piece_bpe_32k.model"))
    return read_documents(spark, data_dir).select("doc_id", _bytes().alias("n_bytes"), n_tokens("text").alias("n_tokens")) \
        .withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def replace_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with personal data and credentials replaced by surrogates.

    The key comes from SURROGATE_KEY; without one, surrogates are consistent but not secret.
    """
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, os.environ.get("SURROGATE_KEY", "")).select("doc_id", "text", "n_replaced")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, which one of those with the same text stays."""
    return deduplicate(read_documents(spark, data_dir)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on each page's URL by fixed rules or else by how the texts under its path template are labelled."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", (F.col("quality") == 0).alias("bad"))
    return judge_urls(pages, label_pages(pages, read_documents(spark, data_dir), labels), URL_RULES)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, how many of its words lie in passages of the benchmark, and of which items."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    found = find_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.encode(F.array_join(F.array_sort("items"), ","), "UTF-8"), 256).alias("items_sha256")) \
        .withColumn("contaminated", F.col("n_hit") > 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, its class of near duplicates and how many documents are near it."""
    return near_duplicates(read_documents(spark, data_dir)).select("doc_id", "class_id", "links")


def encode_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of each document and the bytes they decode to, as digests."""
    encode = encoder(tokenizer_file("byte_bpe_50k.tiktoken"))
    coded = read_documents(spark, data_dir).select("doc_id", encode("text").alias("coded")).select("doc_id", "coded.*")
    return coded.select("doc_id", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def audit_text_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each language, order of five text filters and step: what stays, what goes and what had gone before.

    The filters: A few words, B repeated words, C capitals, D symbols, E copies of an earlier document.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return audit_filters(read_documents(spark, data_dir), labels, text_failures(F.col("text")), "ABCDE", F.col("lang"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each tokenised document goes in training sequences of PACKED_TOKENS tokens."""
    pieces = pack(read_documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), PACKED_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
