"""Byte-level BPE in linear time.

A trie of the vocabulary gives the longest token that starts at a byte. The encoder
takes it, falls back to shorter ones where two neighbours could not have survived the merges side by
side, and steps back where nothing fits. What it ends with is the one sequence the merges give.
"""

from __future__ import annotations

import base64
import re
import struct
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

# How a text is cut into pieces that are encoded separately.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space of the pattern above; no piece spans the place where other text turns into it.
BLANK = "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
STRETCH = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
# Results remembered in a task before it starts afresh, about 100 MB at most. Words recur with other punctuation around
# them, so pieces are remembered as well as stretches.
KNOWN_STRETCHES, KNOWN_PIECES, KNOWN_PAIRS = 1 << 17, 1 << 18, 1 << 18


def parse_ranks(lines: bytes) -> dict[bytes, int]:
    """Tokens and their ranks from lines of one base64 token and its rank each."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.strip().splitlines())}


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a vocabulary file."""
    return parse_ranks(_content(path))


def _content(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def merge_by_rank(piece: bytes, ranks: dict[bytes, int], below: int) -> list[bytes]:
    """The definition of BPE: merge the neighbours of lowest rank, leftmost first, while it is under ``below``."""
    parts = [piece[i:i + 1] for i in range(len(piece))]
    while len(parts) > 1:
        rank, i = min((ranks.get(parts[i] + parts[i + 1], below), i) for i in range(len(parts) - 1))
        if rank >= below:
            break
        parts[i:i + 2] = [parts[i] + parts[i + 1]]
    return parts


def split_tokens(ranks: dict[bytes, int]) -> np.ndarray:
    """For each rank, the longest shorter token it starts with and the two tokens it is merged from; -1 where there is none."""
    out = np.full((max(ranks.values()) + 1, 3), -1, np.int32)
    for token, rank in ranks.items():
        out[rank, 0] = next((ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in ranks), -1)
        parts = merge_by_rank(token, ranks, rank)
        if len(parts) == 2:
            out[rank, 1:] = ranks[parts[0]], ranks[parts[1]]
    return out


class BytePairEncoder:
    """Encodes with ``ranks``; ``splits`` are their ``split_tokens``, which take the longest to find."""

    def __init__(self, ranks: dict[bytes, int], splits: np.ndarray) -> None:
        self.ranks = ranks
        self.text = [b""] * len(splits)
        self.trie = ahocorasick.Automaton()
        self.longest: dict[str, int | None] = {}  # the longest token that each beginning of a token starts with
        for token, rank in sorted(ranks.items()):  # a token comes after all that it starts with
            self.text[rank] = token
            letters = token.decode("latin-1")
            self.trie.add_word(letters, rank)
            self.longest[letters] = rank
            end = len(letters) - 1
            while end and letters[:end] not in self.longest:
                end -= 1
            for n in range(end + 1, len(letters)):
                self.longest[letters[:n]] = self.longest[letters[:end]] if end else None
        self.size = [len(t) for t in self.text]
        self.reach = max(self.size)
        self.shorter = [None if i < 0 else i for i in splits[:, 0].tolist()]
        self.halves = [None if pair[0] < 0 else pair for pair in map(tuple, splits[:, 1:].tolist())]
        self.joined = {pair: rank for rank, pair in enumerate(self.halves) if pair}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _can_stand(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` side by side.

        Undoes the merges of both, latest first: they are kept apart unless at some moment the two
        tokens at the border would have been merged before the one that came next in truth.
        """
        before = len(self.text)
        while True:
            if self.joined.get((left, right), before) < before:
                return False
            later = left if left > right else right
            halves = self.halves[later]
            if halves is None:
                return True
            if left > right:
                before, left = left, halves[1]
            else:
                before, right = right + 1, halves[0]

    def encode_piece(self, piece: bytes) -> list[int]:
        if piece in self.ranks:
            return [self.ranks[piece]]
        size, shorter, neighbours, reach = self.size, self.shorter, self.neighbours, self.reach
        longest, shared = self.longest, self.trie.longest_prefix
        letters, length = piece.decode("latin-1"), len(piece)
        closed: set[int] = set()
        out: list[int] = []
        at = 0
        token = longest[letters[:shared(letters[:reach])]]
        while True:
            while token is not None:
                if not closed or at + size[token] not in closed:
                    if not out:
                        break
                    pair = out[-1], token
                    fits = neighbours.get(pair)
                    if fits is None:
                        fits = neighbours[pair] = self._can_stand(*pair)
                    if fits:
                        break
                token = shorter[token]
            if token is None:
                closed.add(at)
                last = out.pop()
                at -= size[last]
                token = shorter[last]
            else:
                out.append(token)
                at += size[token]
                if at == length:
                    return out
                rest = letters[at:at + reach]
                token = longest[rest[:shared(rest)]]

    def _encode_stretch(self, stretch: str) -> bytes:
        pieces = self.pieces
        parts = []
        for piece in self.cut(stretch):
            coded = pieces.get(piece)
            if coded is None:
                ids = self.encode_piece(piece.encode())
                coded = pieces[piece] = struct.pack(f"<{len(ids)}I", *ids)
            parts.append(coded)
        if len(pieces) >= KNOWN_PIECES:
            pieces.clear()
        if len(self.known) >= KNOWN_STRETCHES:
            self.known.clear()
        if len(self.neighbours) >= KNOWN_PAIRS:
            self.neighbours.clear()
        self.known[stretch] = found = b"".join(parts)
        return found

    cut = staticmethod(regex.compile(PIECES).findall)

    def encode(self, text: str) -> bytes:
        """Ids of the text's tokens as little-endian unsigned 32-bit integers."""
        known = self.known.get
        return b"".join([known(s) or self._encode_stretch(s) for s in STRETCH.findall(text)])

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed token ids stand for."""
        return b"".join(map(self.text.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encoder(ranks_path: str) -> Callable[[Column], Column]:
    """A column function: each whole text's token ids as packed 32-bit integers (``ids``) and the
    bytes they decode to (``decoded``); null counts as empty.

    One function does both, so that a task needs one Python worker and its texts move there once. The
    encoder lives as long as its task: workers that wait for the next one hold no memory.
    """
    lines = _content(ranks_path)
    splits = split_tokens(parse_ranks(lines))

    @F.pandas_udf("ids binary, decoded binary")
    def round_trip(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        bpe = BytePairEncoder(parse_ranks(lines), splits)
        for texts in batches:
            ids = [bpe.encode(t or "") for t in texts]
            yield pd.DataFrame({"ids": ids, "decoded": [bpe.decode(i) for i in ids]}, dtype=object)

    return round_trip
