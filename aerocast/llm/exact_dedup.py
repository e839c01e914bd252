"""Exact duplicates, found by merging runs of text digests in a tree.

Every row belongs to one of ``RUNS`` runs. A round merges ``FAN_IN`` runs at a time and keeps one
entry per digest, so a text that fills a third of the table has shrunk to a few entries before
they meet in one task. The way back uses the list of runs each text was seen in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.rows import content_key, keep_documents, settled

RUNS, FAN_IN = 64, 4
TEXT = ["text_sha256", "text_bytes"]  # the length verifies what the digest says


def digests(docs: DataFrame) -> DataFrame:
    """One slim row per document: digest and length of its text without white space, and its run."""
    bare = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", "")
    slim = docs.select("doc_id", content_key().alias("content"),
                       F.length(F.coalesce("text", F.lit(""))).alias("n_points"), bare.alias("bare"))
    slim = slim.select("doc_id", "content", "n_points", F.sha2(F.encode("bare", "UTF-8"), 256).alias("text_sha256"),
                       F.octet_length("bare").alias("text_bytes"), F.monotonically_increasing_id().alias("row"))
    return settled(slim).withColumn("run", F.pmod(F.xxhash64("row"), F.lit(RUNS)).cast("int"))


def merge_runs(found: DataFrame) -> DataFrame:
    """One row per text: the row that stays, the group's size and the runs it was seen in."""
    first = F.struct((-F.col("n_points")).alias("points"), F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    merged = found.groupBy(*TEXT, "run").agg(
        F.min(first).alias("first"), F.count("*").alias("group_size")).withColumn("runs", F.array("run"))
    width = RUNS
    while width > 1:
        width //= FAN_IN
        merged = merged.withColumn("run", F.pmod("run", F.lit(width))).groupBy(*TEXT, "run").agg(
            F.min("first").alias("first"), F.sum("group_size").alias("group_size"),
            F.flatten(F.collect_list("runs")).alias("runs"))
    return merged


def deduplicate(docs: DataFrame) -> DataFrame:
    """One row per document (doc_id, text_sha256, keep_id, group_size, kept, content).

    Texts are equal when they are identical without white space; null counts as empty. The
    longest original in code points stays, then the smallest doc_id (null last). Of a repeated row one stays.
    """
    found = digests(docs)
    verdict = merge_runs(found).select(*TEXT, "first", "group_size", F.explode("runs").alias("run"))
    return found.join(verdict, [*TEXT, "run"]).select(
        "doc_id", "text_sha256", F.col("first.doc_id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("first.row")).alias("kept"), "content")


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return keep_documents(docs, deduplicate(docs).filter("kept"))
