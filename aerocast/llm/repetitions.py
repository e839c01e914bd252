"""Stretches of a text that repeat a few words over and over, each found whole and once.

Two places of a text agree for some number of words. Taking pairs of places from the longest agreement
down, as Kruskal's algorithm takes edges, unites places into classes; each class keeps its places in
order. Places that become neighbours no further apart than they agree start a repetition. Only texts in
which some AGREE words occur twice are looked at so closely, so plain prose is passed over quickly.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from aerocast.llm.rows import by_bytes, utf8

MIN_WORDS, MIN_REPEATS = 6, 4  # of a repetition
AGREE = 5  # words that two places of any repetition share at least: one period less than its length
GROUP_BYTES = 2 << 20  # of texts looked at together, one whole text at least

Run = tuple[int, int, int]  # first word, number of words, period


def agreement_levels(codes: np.ndarray) -> list[np.ndarray]:
    """Ranks, in order of content, of the stretches of 1, 2, 4, ... words from each place, until all differ."""
    n = len(codes)
    levels = [np.unique(codes, return_inverse=True)[1].astype(np.int32)]
    while levels[-1].max(initial=-1) + 1 < n:
        width = 1 << (len(levels) - 1)
        key = levels[-1] * np.int64(n + 1)
        key[:n - width] += levels[-1][width:] + 1
        levels.append(np.unique(key, return_inverse=True)[1].astype(np.int32))
    return levels


def agreements(levels: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For how many words the text goes on alike from each two places."""
    n = len(levels[0])
    same = np.zeros(len(left), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        a, b = left + same, right + same
        inside = np.maximum(a, b) < n
        same[inside] += (levels[k][a[inside]] == levels[k][b[inside]]) * np.int64(1 << k)
    return same


def neighbours_by_agreement(levels: list[np.ndarray]) -> Iterator[tuple[int, int, int]]:
    """Places (first, second, words they agree for) when they become neighbours in a class."""
    order = np.argsort(levels[-1])
    same = agreements(levels, order[:-1], order[1:])
    edges = np.flatnonzero(same >= AGREE)
    edges = edges[np.argsort(-same[edges], kind="stable")]
    classes: dict[int, list[int]] = {}
    for a, b, agree in zip(order[edges].tolist(), order[edges + 1].tolist(), same[edges].tolist(), strict=True):
        large, small = classes.get(a) or classes.setdefault(a, [a]), classes.get(b) or classes.setdefault(b, [b])
        if len(large) < len(small):
            large, small = small, large
        for place in small:
            insort(large, place)
        for place in small:
            at = bisect_left(large, place)
            if at and classes[large[at - 1]] is large:
                yield large[at - 1], place, agree
            if at + 1 < len(large) and classes[large[at + 1]] is large:
                yield place, large[at + 1], agree
        for place in small:
            classes[place] = large


def find_runs(codes: np.ndarray) -> list[Run]:
    """All repetitions in words given as numbers, by start: stretches in which words ``period`` apart are
    equal, with no smaller period, that no further word on either side continues."""
    levels = agreement_levels(codes)
    runs = []
    for first, second, agree in neighbours_by_agreement(levels):
        period = second - first
        length = period + agree
        if length >= max(MIN_WORDS, MIN_REPEATS * period) and (not first or codes[first - 1] != codes[second - 1]):
            runs.append((first, length, period))
    return sorted(runs)


def _with_repeats(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Texts in which some AGREE words occur twice (by hash, so a few others may be among them)."""
    if len(codes) <= AGREE:
        return np.empty(0, np.int64)
    last = len(codes) - AGREE + 1
    mixed = owner[:last].astype(np.uint64)
    for k in range(AGREE):
        mixed = (mixed ^ codes[k:last + k].astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(31)
    whole = owner[:last] == owner[AGREE - 1:]
    mixed, of = mixed[whole], owner[:last][whole]
    order = np.argsort(mixed)
    return np.unique(of[order[1:][mixed[order[1:]] == mixed[order[:-1]]]])


def runs_of_texts(texts: list[list[bytes]]) -> list[list[Run]]:
    """The repetitions in each of several texts, given as words."""
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    codes = [np.fromiter(map(numbers.__getitem__, words), np.int64, len(words)) for words in texts]
    owner = np.repeat(np.arange(len(texts)), list(map(len, texts)))
    found: list[list[Run]] = [[] for _ in texts]
    for i in _with_repeats(np.concatenate([np.empty(0, np.int64), *codes]), owner).tolist():
        found[i] = find_runs(codes[i])
    return found


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words joined by single spaces, of each repetition only the first period."""
    if runs:
        change = np.zeros(len(words) + 1, np.int64)
        for start, length, period in runs:
            change[start + period] += 1
            change[start + length] -= 1
        words = [w for w, drop in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not drop]
    return b" ".join(words)


def find_repetitions(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, runs (start, length and period in words, by start) and collapsed.

    Words are parted by spaces and control characters 9 to 13. A repetition has MIN_WORDS words and MIN_REPEATS
    periods or more. ``collapsed`` is the text's words with each repetition cut down to its first period. Null
    and empty texts have no runs and an empty ``collapsed``; repeated rows give a row each.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    run_type = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch)
            for a, b in by_bytes(batch, list(map(len, texts)), GROUP_BYTES):
                words = [t.split() for t in texts[a:b]]
                runs = runs_of_texts(words)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"].slice(a, b - a),
                    pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in rs] for rs in runs], run_type),
                    pa.array(map(collapse, words, runs), pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        search, f"doc_id {id_type}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
