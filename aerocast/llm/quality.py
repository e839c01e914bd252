"""Document quality by co-training.

Two classifiers look at a document in different ways: one at its words, one at what a page record
says about it (source, language, length) and how its lines are laid out. Each round, both views judge all
unlabelled documents, and each labels those it is most certain of for the other. Their calibrated verdicts
are combined in the end.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerocast.llm.rows import free_name, settled

LABELLED = 4000  # labelled documents that are learned from; all documents are scored
ROUNDS, STEP = 4, 400  # each view labels STEP documents in the first round, STEP more in each later one
WIDTH, PAGE_WIDTH = 1024, 37  # columns of the two views
DOUBT = 0.05  # a view labels a document for the other only if it is less likely than this to be wrong
REJECT_BELOW = 0.2  # of the chance of good quality: a lost good document costs more than a kept poor one
COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SCORES = "text_score double, page_score double, score double"


def text_view(words: np.ndarray, letters: np.ndarray) -> np.ndarray:
    """Logarithmic, normalised counts of hashed words and of the signs used, then repetition and the kinds of signs."""
    n, n_words, hashed = max(1, letters.sum()), max(1, len(words)), WIDTH - 128 - 7
    row = np.log1p(np.concatenate([np.bincount(words % np.uint32(hashed), minlength=hashed), letters[:128]]))
    small, large, digits = letters[97:123].sum(), letters[65:91].sum(), letters[48:58].sum()
    style = [small / n, large / n * 4, digits / n * 4, (letters[33:127].sum() - small - large - digits) / n * 4,
             len(np.unique(words)) / n_words, np.count_nonzero(words[1:] == words[:-1]) / n_words, n / n_words / 20]
    return np.concatenate([row / max(1e-9, float(np.sqrt((row**2).sum()))), style]).astype(np.float32)


def page_view(text: bytes, lang: str | None, source: str | None, n_chars: float | None) -> np.ndarray:
    """Record fields and the layout of lines; what the lines say is left to the other view."""
    lines = text.split(b"\n")
    length = len(text) if n_chars is None or np.isnan(n_chars) else n_chars
    numbers = [1.0, np.log1p(max(0.0, length)) / 10, np.log1p(len(text) / len(lines)) / 10, np.log1p(len(lines)) / 5,
               len(set(lines)) / len(lines)]
    known = np.zeros(32, np.float32)
    known[crc32(f"lang {lang}".encode()) % 16] = 0.5
    known[16 + crc32(f"source {source}".encode()) % 16] = 0.5
    return np.concatenate([np.array(numbers, np.float32), known])


@dataclass
class Logistic:
    """Logistic regression with Platt calibration on documents it has not learned from."""

    weights: np.ndarray
    slope: float = 1.0
    offset: float = 0.0

    @classmethod
    def fit(cls, rows: np.ndarray, good: np.ndarray, steps: int = 200) -> Logistic:
        weights = np.zeros(rows.shape[1] + 1, np.float32)
        rows = np.c_[rows, np.ones(len(rows), np.float32)]
        good = good.astype(np.float32)
        balance = np.where(good > 0.5, 0.5 / max(1e-9, good.mean()), 0.5 / max(1e-9, 1 - good.mean())).astype(np.float32)
        energy = np.full(len(weights), 1e-8, np.float32)
        for _ in range(steps):
            error = (1 / (1 + np.exp(-(rows @ weights))) - good) * balance
            gradient = rows.T @ error / len(rows) + 1e-5 * weights
            energy += gradient**2
            weights -= 0.5 * gradient / np.sqrt(energy)
        return cls(weights)

    def margin(self, rows: np.ndarray) -> np.ndarray:
        return rows @ self.weights[:-1] + self.weights[-1]

    def calibrate(self, rows: np.ndarray, good: np.ndarray) -> None:
        scale = max(1e-9, float(np.abs(self.margin(rows)).mean()))
        fitted = Logistic.fit((self.margin(rows) / scale)[:, None].astype(np.float32), good, 500)
        self.slope, self.offset = fitted.weights[0] / scale, fitted.weights[1]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return self.slope * self.margin(rows) + self.offset


Examples = tuple[list[np.ndarray], np.ndarray]  # the rows of each view, and which of them are good


def co_train(views: list[np.ndarray], good: np.ndarray, pseudo_labelled: Callable[[list[Logistic], int], list[Examples]],
             ) -> list[Logistic]:
    """A calibrated classifier per view. A fifth of the labelled rows is kept for calibration.

    ``pseudo_labelled`` gives, for the views' current classifiers and a number, about so many documents that each view
    is most certain of. They are drawn anew each round, so early mistakes don't last."""
    kept = np.arange(len(good)) % 5 == 0
    if len(np.unique(good[~kept])) < 2:
        return [Logistic(np.zeros(v.shape[1] + 1)) for v in views]

    def fitted(i: int, more: np.ndarray, labels: np.ndarray) -> Logistic:
        model = Logistic.fit(np.r_[views[i][~kept], more], np.r_[good[~kept], labels])
        model.calibrate(views[i][kept], good[kept])
        return model

    models = [fitted(i, v[:0], good[:0]) for i, v in enumerate(views)]
    for step in range(1, ROUNDS + 1):
        taught = pseudo_labelled(models, step * STEP)[::-1]  # each by the other view
        models = [fitted(i, rows[i], labels) for i, (rows, labels) in enumerate(taught)]
    return models


def _views(rows: pd.DataFrame) -> list[np.ndarray]:
    text_rows, page_rows = [np.empty((0, WIDTH), np.float32)], [np.empty((0, PAGE_WIDTH), np.float32)]
    for text, *record in zip(rows.text, rows.lang, rows.source, rows.n_chars, strict=True):
        raw = (text or "").encode()
        parts = raw.split()
        words = np.fromiter(map(crc32, parts), np.uint32, len(parts))
        letters = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        text_rows.append(text_view(words, letters)[None])
        page_rows.append(page_view(raw, *record)[None])
    return [np.concatenate(text_rows), np.concatenate(page_rows)]


def _examples(docs: DataFrame, chosen: DataFrame) -> list[Examples]:
    """The views of the documents in ``chosen`` (doc_id, content, teacher, good), a bounded table, by teacher."""

    def views(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            text, page = _views(batch)
            yield pd.DataFrame({"teacher": batch.teacher, "good": batch.good, "page": [r.tobytes() for r in page],
                                "text": [r.astype(np.float16).tobytes() for r in text]})

    keys = ["doc_id", "content", "teacher"]
    picked = docs.select(*COLUMNS, F.xxhash64("text").alias("content")).join(F.broadcast(chosen), keys[:2])
    rows = picked.dropDuplicates(keys).mapInPandas(views, "teacher int, good double, text binary, page binary").collect()
    out = []
    for teacher in (0, 1):
        got = [r for r in rows if r.teacher == teacher]
        out.append(([np.array([np.frombuffer(r.text, np.float16) for r in got], np.float32).reshape(len(got), WIDTH),
                     np.array([np.frombuffer(r.page, np.float32) for r in got], np.float32).reshape(len(got), PAGE_WIDTH)],
                    np.array([r.good for r in got], float)))
    return out


def learn(docs: DataFrame, labels: DataFrame) -> list[Logistic]:
    """Co-trains on LABELLED labelled documents, picked by a hash of doc_id, and on all others.

    Documents without doc_id are not learned from; of equal texts, one is."""
    docs = docs.select(*COLUMNS).filter("doc_id is not null")
    known = labels.filter("quality is not null").groupBy("doc_id").agg((F.min("quality") > 0).cast("double").alias("good"))
    ids = docs.select("doc_id", F.xxhash64("text").alias("content")).join(known, "doc_id")
    first = ids.distinct().orderBy(F.xxhash64("doc_id"), "doc_id", "content").limit(LABELLED)
    views, good = _examples(docs, first.withColumn("teacher", F.lit(0)))[0]

    def pseudo_labelled(models: list[Logistic], n: int) -> list[Examples]:
        margins = F.pandas_udf(_scorer(models), SCORES)("text", "lang", "source", F.col("n_chars").cast("double"))
        judged = docs.select("doc_id", F.xxhash64("text").alias("content"), margins.alias("chance"))
        others = judged.join(known, "doc_id", "left_anti").groupBy("content").agg(
            F.min(F.struct("doc_id", "chance")).alias("one")).select("content", "one.doc_id", "one.chance.*")
        others = settled(others)
        lists = []
        for teacher, score in enumerate(["text_score", "page_score"]):
            is_good, is_bad = F.col(score) * good.mean(), (1 - F.col(score)) * (1 - good.mean())
            for label, share, wrong in ((0.0, 1 - good.mean(), is_good), (1.0, good.mean(), is_bad)):
                doubt = wrong / (is_good + is_bad)
                certain = others.filter(doubt < DOUBT).orderBy(doubt, "content").limit(int(n * share))
                lists.append(certain.select("doc_id", "content", F.lit(teacher).alias("teacher"), F.lit(label).alias("good")))
        return _examples(docs, reduce(DataFrame.unionAll, lists))

    return co_train(views, good, pseudo_labelled)


def _scorer(models: list[Logistic]) -> Callable:
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
        for text, lang, source, n_chars in batches:
            out = []
            for at in range(0, len(text), 256):
                part = slice(at, at + 256)
                views = _views(pd.DataFrame({"text": text[part], "lang": lang[part], "source": source[part],
                                             "n_chars": n_chars[part]}))
                out.append(np.stack([m.log_odds(v) for m, v in zip(models, views, strict=True)], axis=1))
            odds = np.concatenate(out) if out else np.empty((0, 2))
            chance = 1 / (1 + np.exp(-np.c_[odds, odds.sum(axis=1)]))
            yield pd.DataFrame(chance, columns=["text_score", "page_score", "score"])

    return score


def score_quality(docs: DataFrame, labels: DataFrame, column: str = "quality") -> DataFrame:
    """``docs`` with a struct ``column``: text_score, page_score, score and accepted.

    Scores are chances of good quality, were good and poor documents equally common. Null texts count as empty, other null fields as values of
    their own. Without labels of both kinds every score is one half and all documents are accepted.
    An empty table gives an empty one. Equal rows get equal scores.
    """
    score = F.pandas_udf(_scorer(learn(docs, labels)), SCORES)
    judged = docs.withColumn(column, score("text", "lang", "source", F.col("n_chars").cast("double")))
    return judged.withColumn(column, F.col(column).withField("accepted", F.col(f"{column}.score") >= REJECT_BELOW))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The accepted documents, with their own columns, whatever these are called."""
    judged = free_name(docs, "quality")
    return score_quality(docs, labels, judged).filter(f"{judged}.accepted").select(*[F.col(f"`{c}`") for c in docs.columns])
