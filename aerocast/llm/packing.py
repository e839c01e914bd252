"""Packing tokenised documents into training sequences by best fit, longest pieces first.

A document longer than a window is first cut into full windows. What remains of it is one piece, which
goes into the open window with the least room that still holds it. Windows left with more than a little
room are emptied in the end: their pieces are laid head to tail and cut where a sequence is full.

Every task packs its own documents, in groups of bounded size, so nothing is shuffled and a lost task
is repeated alone.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aerocast.llm.byte_bpe import PIECES

GROUP_TOKENS = 1 << 22  # packed together: some 2,000 windows of 2,048 tokens
SLACK = 1 / 256  # of a window may stay empty before its pieces are laid out anew

SCHEMA = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


class OpenWindows:
    """Windows by the room they have left, in a segment tree that counts them over ranges of room."""

    def __init__(self, window: int) -> None:
        self.leaves = 1 << window.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.of_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _change(self, room: int, by: int) -> None:
        node = self.leaves + room
        while node:
            self.count[node] += by
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.of_room[room].append(window)
        self._change(room, 1)

    def take_tightest(self, need: int) -> tuple[int, int] | None:
        """A window with the least room of ``need`` or more, and that room."""
        node = self.leaves + need
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):  # up to the first filled range to the right
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return self.of_room[room].pop(), room


def best_fit(sizes: list[int], window: int) -> tuple[list[list[int]], list[int]]:
    """Windows as lists of pieces, by number, and the room each has left; pieces are placed longest first."""
    windows: list[list[int]] = []
    rooms: list[int] = []
    open_ = OpenWindows(window)
    for piece in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size = sizes[piece]
        found = open_.take_tightest(size)
        at, room = found or (len(windows), window)
        if not found:
            windows.append([])
            rooms.append(window)
        windows[at].append(piece)
        rooms[at] = room - size
        if room > size:
            open_.add(at, room - size)
    return windows, rooms


def full_lengths(tokens: int, window: int) -> list[int]:
    """Lengths of sequences that need no padding and hold ``tokens``: full windows, then ever smaller powers of two."""
    rest = tokens % window
    return [window] * (tokens // window) + [1 << b for b in reversed(range(window.bit_length())) if rest >> b & 1]


def lay_out(sizes: list[int], window: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Where the ids of pieces go: (piece, its ids before these, how many, sequence, offset there).

    ``sizes`` are at most one window each. Sequences are numbered from 0.
    """
    windows, rooms = best_fit(sizes, window)
    loose: list[int] = []
    sequence = 0
    for pieces, room in zip(windows, rooms, strict=True):
        if room > window * SLACK and (window - room) & (window - room - 1):  # a power of two needs no padding
            loose += pieces
            continue
        at = 0
        for piece in pieces:
            yield piece, 0, sizes[piece], sequence, at
            at += sizes[piece]
        sequence += 1
    lengths = iter(full_lengths(sum(sizes[p] for p in loose), window))
    length = at = 0
    sequence -= 1
    for piece in loose:
        done = 0
        while done < sizes[piece]:
            if at == length:
                length, at, sequence = next(lengths), 0, sequence + 1
            n = min(sizes[piece] - done, length - at)
            yield piece, done, n, sequence, at
            done, at = done + n, at + n


def byte_alphabet() -> dict[str, int]:
    """How byte-level vocabularies write bytes: visible Latin-1 signs as they are, the others from U+0100 on."""
    visible = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Token ids of whole texts under a byte-level vocabulary file of the ``tokenizers`` library.

    ``tiktoken`` gives the same ids about four times as fast. Special tokens are read where their
    strings stand in a text, as ``tokenizers`` does.
    """

    def __init__(self, vocabulary: str) -> None:
        from tiktoken import Encoding

        file, alphabet = json.loads(vocabulary), byte_alphabet()
        special = {t["content"]: t["id"] for t in file["added_tokens"]}
        ranks = {bytes(map(alphabet.__getitem__, t)): i for t, i in file["model"]["vocab"].items() if t not in special}
        self.model = Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens=special)

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        return self.model.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()


def pack(docs: DataFrame, vocabulary_path: str, window: int = 2048, end_id: int = 1) -> DataFrame:
    """One row per piece of a document: doc_id, start (ids of its document before it), length, ids (packed
    unsigned 32-bit integers), doc_tokens, sequence_id and offset in that sequence.

    A document is the ids of its text and ``end_id``; a null text counts as empty, so it is one id. Repeated
    rows are packed each; an empty table gives no rows. Sequences are to be padded to ``window`` ids, but
    for those whose length is a power of two.
    """
    with open(vocabulary_path, encoding="utf-8") as f:
        vocabulary = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(vocabulary)
        next_sequence = TaskContext.get().partitionId() << 33
        ids: list[bytes] = []
        owners: list[pa.Array] = []
        held = 0

        def close() -> pa.RecordBatch:
            nonlocal next_sequence
            size = 4 * window
            pieces = [(d, at) for d, i in enumerate(ids) for at in range(0, len(i), size)]
            rows = [(pieces[p], done, n, sequence, offset) for p, done, n, sequence, offset in
                    lay_out([min(window, (len(ids[d]) - at) // 4) for d, at in pieces], window)]
            starts = [at // 4 + done for (_, at), done, *_ in rows]
            of = [d for (d, _), *_ in rows]
            lengths = [n for _, _, n, *_ in rows]
            out = pa.RecordBatch.from_arrays([
                pa.concat_arrays(owners).take(pa.array(of, pa.int64())), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()),
                pa.array([ids[d][4 * s:4 * (s + n)] for d, s, n in zip(of, starts, lengths, strict=True)], pa.binary()),
                pa.array([len(ids[d]) // 4 for d in of], pa.int64()),
                pa.array([next_sequence + r[3] for r in rows], pa.int64()), pa.array([r[4] for r in rows], pa.int64()),
            ], ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            next_sequence += 1 + max(r[3] for r in rows)
            ids.clear()
            owners.clear()
            return out

        for batch in batches:
            for i, text in enumerate(batch["text"]):
                ids.append(encoder.encode(text.as_py() or "") + end)
                owners.append(batch["doc_id"].slice(i, 1))
                held += len(ids[-1]) // 4
                if held >= GROUP_TOKENS:
                    yield close()
                    held = 0
        if ids:
            yield close()

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {id_type}, {SCHEMA}")
