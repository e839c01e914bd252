"""Benchmark passages in documents, found with one phrase index per group of documents."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast.llm.fm_index import PhraseIndex
from aerocast.llm.rows import by_bytes, utf8

WINDOW = 10
SHARD_BYTES = 6 << 20
PHRASE_BYTES = 16 << 20  # benchmark text that each worker holds at a time; more takes further passes
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
# Bytes of words stay, capital letters become small ones and all others spaces.
WORD_BYTES = bytes(b if WORD.fullmatch(bytes([b])) else 32 for b in bytes(range(256)).translate(LOWER))


class Phrases:
    """The windows of benchmark items as word numbers, grouped by length."""

    def __init__(self, items: list[tuple[str, bytes]]) -> None:
        self.numbers: dict[bytes, int] = {}
        windows: dict[int, dict[tuple[int, ...], set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, text in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 2) for w in text.translate(WORD_BYTES).split()]
            n = min(WINDOW, len(words))
            for i in range(len(words) - n + 1 if n else 0):
                windows[n][tuple(words[i:i + n])].add(item)
        self.n_symbols = len(self.numbers) + 2
        self.by_length = {n: (np.array(list(w)), list(w.values())) for n, w in windows.items()}

    def find(self, texts: list[list[bytes]]) -> tuple[list[np.ndarray], list[set[str]]]:
        """For each text, given as words: which words lie in a window, and the items of those windows."""
        sizes = [len(words) + 1 for words in texts]
        number = self.numbers.get
        symbols = np.fromiter((n for words in texts for n in (*map(number, words, repeat(1)), 0)), np.int32, sum(sizes))
        index = PhraseIndex(symbols, self.n_symbols)
        starts = np.cumsum([0, *sizes])
        change = np.zeros(len(symbols) + 1, np.int32)
        items: list[set[str]] = [set() for _ in texts]
        for n, (phrases, owners) in self.by_length.items():
            low, high = index.search(phrases)
            counts = high - low
            phrase = np.repeat(np.arange(len(phrases)), counts)
            at = index.locate(np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts))
            np.add.at(change, at, 1)
            np.add.at(change, at + n, -1)
            for text, p in set(zip((np.searchsorted(starts, at, "right") - 1).tolist(), phrase.tolist(), strict=True)):
                items[text] |= owners[p]
        hit = np.cumsum(change[:-1]) > 0
        return [hit[a:b - 1] for a, b in zip(starts[:-1], starts[1:], strict=True)], items


def _without(text: str, runs: list[dict[str, int]]) -> str:
    """``text`` without the given runs of words."""
    raw = text.encode()
    words = [m.span() for m in WORD.finditer(raw.translate(LOWER))]
    kept, at = [], 0
    for run in runs:
        kept.append(raw[at:words[run["start"]][0]])
        at = words[run["end"] - 1][1]
    return b"".join([*kept, raw[at:]]).decode()


def _searcher(phrases: Phrases) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Adds what ``phrases`` hit to what earlier passes have found."""
    def spans(hit: np.ndarray) -> list[dict[str, int]]:
        edges = np.flatnonzero(np.diff(np.r_[False, hit, False])).tolist()
        return [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2], strict=True)]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = utf8(batch)
            for a, b in by_bytes(batch, list(map(len, texts)), SHARD_BYTES):
                part = batch.slice(a, b - a)
                words = [t.translate(WORD_BYTES).split() for t in texts[a:b]]
                hits, items = phrases.find(words)
                for i, (old, names) in enumerate(zip(part["spans"].to_pylist(), part["items"].to_pylist(), strict=True)):
                    for span in old:
                        hits[i][span["start"]:span["end"]] = True
                    items[i].update(names)
                new = {"n_words": pa.array(list(map(len, words)), pa.int64()),
                       "spans": pa.array(list(map(spans, hits)), part.schema.field("spans").type),
                       "items": pa.array(list(map(sorted, items)), part.schema.field("items").type)}
                if "cleaned" in part.schema.names:
                    new["cleaned"] = pa.array([_without(t.decode(), s) if s else None for t, s in
                                               zip(texts[a:b], new["spans"].to_pylist(), strict=True)],
                                              part.schema.field("cleaned").type)
                yield pa.RecordBatch.from_arrays([new.get(f.name, part.column(i)) for i, f in enumerate(part.schema)],
                                                 schema=part.schema)

    return search


def phrase_blocks(benchmark: DataFrame) -> Iterator[Phrases]:
    """The benchmark in blocks of about PHRASE_BYTES."""
    items: list[tuple[str, bytes]] = []
    held = 0
    for row in benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                                F.coalesce("text", F.lit("")).alias("text")).toLocalIterator():
        items.append((row.item_id, row.text.encode()))
        held += len(items[-1][1])
        if held >= PHRASE_BYTES:
            yield Phrases(items)
            items, held = [], 0
    yield Phrases(items)


def find_passages(docs: DataFrame, benchmark: DataFrame, clean: bool = False) -> DataFrame:
    """``docs`` with the columns ``n_words``, ``spans`` and ``items``, which replace others of these names.

    A span is a run of words (start, end) covered by occurrences of benchmark windows: WINDOW
    consecutive words of an item, or all words of a shorter one. ``items`` are the sorted ids of items
    with a window in the document. Null texts have no words; rows may repeat; a null item_id reads as "".
    ``clean`` adds ``cleaned``: the text without its spans, null where it has none. The search does this
    too, as another Python function would need another worker beside it.
    """
    new = ("n_words", "spans", "items", "cleaned")[:3 + clean]
    names = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in new]
    found = docs.select(*names, F.lit(0).cast("bigint").alias("n_words"),
                        F.array().cast("array<struct<start:int,end:int>>").alias("spans"),
                        F.array().cast("array<string>").alias("items"),
                        *[F.lit(None).cast("string").alias("cleaned")] * clean)
    schema = T.StructType([T.StructField(f.name, f.dataType, True) for f in found.schema])
    for phrases in phrase_blocks(benchmark):
        found = found.mapInArrow(_searcher(phrases), schema)
    return found
