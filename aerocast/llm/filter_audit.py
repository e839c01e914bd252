"""What each filter of a cleaning chain removes, in every order in which the chain could run.

A document is removed by the first filter that it fails. Over a matrix of masks (infinite where a filter
is passed, else 0) and one of the filters' places in every order, that step is a product in which
places are added and the smallest sum is kept. Documents only matter by their mask, so the corpus
is reduced to counts per mask and part before any order is looked at.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = ["n", "good", "toxic"]
COUNTS = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]


def text_failures(text: Column) -> Column:
    """Whether a text fails the usual length, repetition, capitals and symbols filters; null counts as empty."""
    text = F.coalesce(text, F.lit(""))

    def judge(words: Column) -> Column:
        n = F.size(words)
        capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
        return F.array(n < 100, F.size(F.array_distinct(words)) * 100 < n * 80, capitals * 100 > F.length(text) * 10,
                       text.rlike("[#$%&*|]"))

    words = F.array_remove(F.split(text, SPACE), "")
    return F.element_at(F.transform(F.array(words), judge), 1)  # the words are split once for all filters


def removal_steps(n_filters: int) -> tuple[np.ndarray, np.ndarray]:
    """All orders, and the step (from 0) at which each order removes each mask; n_filters where it is kept.

    Bit i of a mask is set where filter i fails.
    """
    orders = np.array(list(permutations(range(n_filters))))
    places = np.argsort(orders, axis=1)  # the inverse permutations: when each filter has its turn
    fails = np.arange(2**n_filters)[:, None] >> np.arange(n_filters) & 1
    cost = np.where(fails == 1, 0, n_filters)
    return orders, np.minimum((cost[:, None, :] + places[None]).min(axis=2), n_filters)


def audit_counts(masks: np.ndarray, weights: np.ndarray, names: str) -> pd.DataFrame:
    """COUNTS for every order and step, from the weights (n, good, toxic) of documents by mask."""
    k = len(names)
    orders, steps = removal_steps(k)
    total = np.zeros((2**k, 3), np.int64)
    np.add.at(total, masks, weights)
    everyone = np.arange(len(orders))
    lost = np.zeros((len(orders), k + 1, 3), np.int64)
    for mask in np.flatnonzero(total.any(axis=1)):
        lost[everyone, steps[mask]] += total[mask]
    removed = lost[:, :k, 0]
    by_filter = np.zeros(k, np.int64)
    np.add.at(by_filter, orders, removed)
    failing = np.array([total[np.arange(2**k) >> f & 1 == 1, 0].sum() for f in range(k)])
    table = {"kept": total[:, 0].sum() - removed.cumsum(axis=1), "removed": removed, "redundant": failing[orders] - removed,
             "unique_fails": total[1 << np.arange(k), 0][orders], "good_lost": lost[:, :k, 1], "toxic_lost": lost[:, :k, 2],
             "shapley": by_filter[orders]}
    out = pd.DataFrame({c: table[c].ravel() for c in COUNTS})
    out.insert(0, "filter_order", np.repeat(["".join(names[f] for f in order) for order in orders], k))
    out.insert(1, "step", np.tile(np.arange(1, k + 1, dtype=np.int32), len(orders)))
    return out


def _marked(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` (with doc_id) and whether any label row calls each good or toxic."""
    flags = labels.filter("doc_id is not null").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    no = F.lit(False)
    return docs.join(flags, "doc_id", "left").withColumns({c: F.coalesce(c, no) for c in ("good", "toxic")})


def audit_filters(docs: DataFrame, labels: DataFrame, failures: Column, names: str, part: Column) -> DataFrame:
    """For each ``part``, order of the filters and step: how many documents stay, go and would have gone.

    ``failures`` is an array that says which filters a document's text fails; one filter more is added that fails
    where a document with a smaller doc_id has the same text. ``names`` has a letter for each of them, that one
    last. All orders are tried, so keep them to about seven. A null part reads as ""; a null doc_id has
    no labels and no copies; rows that repeat a doc_id count each, and the first text's rows all stay.
    No documents give no rows.
    """
    bits = F.aggregate(F.transform(failures, lambda f, i: F.when(f, F.call_function("shiftleft", F.lit(1), i)).otherwise(0)), F.lit(0),
                       lambda a, b: a + b)
    copied = 1 << (len(names) - 1)
    rows = docs.select("doc_id", F.coalesce(part.cast("string"), F.lit("")).alias("part"), bits.alias("mask"),
                       F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256).alias("text"))
    group = ["text", "part", "mask", "good", "toxic"]
    # Counts per text, part and labels; the window then only sees a handful of rows of even the most copied text.
    counted = _marked(rows, labels).groupBy("doc_id", *group).agg(F.count("*").alias("n")).groupBy(*group).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("doc_id").isNull(), F.col("n")).otherwise(0)).alias("unnamed"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "n"))).alias("first"))
    smallest = F.min("first.doc_id").over(Window.partitionBy("text"))
    passing = F.when(F.col("first.doc_id") == smallest, F.col("first.n")).otherwise(0) + F.col("unnamed")
    split = counted.withColumn("passing", passing).select("part", "good", "toxic", F.explode(F.array(
        F.struct(F.col("mask"), F.col("passing").alias("n")),
        F.struct((F.col("mask") + copied).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))).alias("of"))
    weight = {"n": F.col("of.n"), "good": F.when(F.col("good"), F.col("of.n")), "toxic": F.when(F.col("toxic"), F.col("of.n"))}
    by_mask = split.groupBy("part", "of.mask").agg(*[F.coalesce(F.sum(w), F.lit(0)).alias(c) for c, w in weight.items()])

    def audit(key: tuple[str], masks: pd.DataFrame) -> pd.DataFrame:
        out = audit_counts(masks["mask"].to_numpy(), masks[WEIGHTS].to_numpy(np.int64), names)
        out.insert(0, "part", key[0])
        return out

    return by_mask.groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{c} bigint" for c in COUNTS))
