"""Labels of documents, carried over to the web pages that hold their texts.

Pages and documents have ids of their own, so they are matched by what they say: a page holds a document
if most of the document's sampled word runs occur in it. Menus, notices and tags around the text don't matter.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from html import unescape

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.near_duplicates import SHINGLE, shingles

MARKUP = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|<[^<>]*>", re.S | re.I)
DOCUMENT_RUNS, PAGE_RUNS = 16, 64  # the smallest hashes of each; a page samples more, as it has more words than its document
HELD = 0.5  # share of a document's sampled runs that its page has


def visible_text(page: str) -> str:
    return unescape(MARKUP.sub(" ", page))


def _sampler(n: int, read: Callable[[str], str]) -> Callable:
    """The n smallest hashes of each text's word runs; texts shorter than a run have none."""
    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [read(t or "").encode() for t in batch.column(1).to_pylist()]
            runs = [shingles(t)[:n].view(np.int64) if len(t.split(None, SHINGLE)) >= SHINGLE else None for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(pa.int64()))], ["id", "runs"])

    return sample


def label_pages(pages: DataFrame, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows (page_id, bad) for the pages of (page_id, html) that hold a labelled document.

    ``labels`` has (doc_id, bad). Of several documents in a page the one with most runs in it counts; copies of a
    text are bad if any label says so.
    """
    def sampled(rows: DataFrame, name: str, text: str, n: int, read: Callable[[str], str]) -> DataFrame:
        kind = rows.schema[name].dataType.simpleString()
        return rows.select(name, text).mapInArrow(_sampler(n, read), f"id {kind}, runs array<bigint>").filter("runs is not null")

    bad = labels.groupBy(F.col("doc_id").alias("id")).agg(F.max(F.col("bad").cast("int")).alias("bad"))
    texts = sampled(docs, "doc_id", "text", DOCUMENT_RUNS, str).join(bad, "id", "left").groupBy("runs").agg(
        F.max("bad").alias("bad"))
    # One text stands for all that share a run, a labelled one if there is any, so frequent runs don't multiply rows.
    known = texts.select(F.explode("runs").alias("run"), F.struct(
        F.col("bad").isNull().alias("unlabelled"), F.xxhash64("runs").alias("text"), F.size("runs").alias("n"), "bad",
    ).alias("of")).groupBy("run").agg(F.min("of").alias("of"))
    found = sampled(pages.filter("page_id is not null"), "page_id", "html", PAGE_RUNS, visible_text).select(
        F.col("id").alias("page_id"), F.xxhash64("runs").alias("page"), F.explode("runs").alias("run")).join(known, "run")
    held = found.groupBy("page_id", "page", "of").agg(F.size(F.collect_set("run")).alias("shared")).filter(
        F.col("shared") >= HELD * F.col("of.n"))
    return held.groupBy("page_id", "page").agg(F.max(F.struct("shared", "of.bad")).alias("best")).select(
        "page_id", (F.col("best.bad") == 1).alias("bad")).filter("bad is not null")
