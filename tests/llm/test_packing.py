"""Packed sequences hold every token of every document once, with hardly any padding."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np

from aerocast.llm.packing import best_fit, lay_out, pack


def test_pieces_go_into_the_tightest_open_window():
    rng = random.Random(1)
    for _ in range(200):
        sizes = [rng.randrange(1, 41) for _ in range(rng.randrange(60))]
        rooms = []
        for size in sorted(sizes, reverse=True):
            fitting = [r for r in rooms if r >= size]
            if fitting:
                rooms.remove(min(fitting))
            rooms.append((min(fitting) if fitting else 40) - size)
        windows, left = best_fit(sizes, 40)
        assert sorted(left) == sorted(rooms) and sorted(p for w in windows for p in w) == list(range(len(sizes)))
        assert [40 - sum(sizes[p] for p in w) for w in windows] == left


def padding(fills, window):
    return sum(window - n for n in fills if n & (n - 1))


def test_little_padding_for_any_lengths():
    rng = random.Random(2)
    for sizes in ([1100] * 500, [2048] * 3, [1], [3], [], [rng.randrange(1, 2049) for _ in range(3000)]):
        filled, taken = defaultdict(int), defaultdict(int)
        for piece, done, n, sequence, offset in lay_out(sizes, 2048):
            assert offset == filled[sequence] and done == taken[piece] and n > 0
            filled[sequence] += n
            taken[piece] += n
        assert [taken[i] for i in range(len(sizes))] == sizes and sorted(filled) == list(range(len(filled)))
        assert max(filled.values(), default=0) <= 2048 and padding(filled.values(), 2048) <= sum(sizes) / 256


def test_documents_come_back_whole(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = [None, "", "a", "a  b \n c", "x<|endoftext|> y", "é 🙂 漢字\x85\x1c \xa0z", "word " * 9000, "n" * 30000, "  \n" * 500,
             *[f"text {i} " * i for i in range(60)]]
    docs = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id bigint, text string, length string")
    rows = pack(docs.repartition(3), path).collect()
    library, sequences, pieces = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    for i, text in enumerate(texts):
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert np.frombuffer(b"".join(bytes(p[1]) for p in sorted(pieces[i])), "<u4").tolist() == ids
        assert {p[2] for p in pieces[i]} == {len(ids)}
    for parts in sequences.values():
        ends = np.cumsum([n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 2048
    fills = [sum(n for _, n in p) for p in sequences.values()]
    assert padding(fills, 2048) <= sum(fills) / 256
    repeated = spark.createDataFrame([(None, "a b"), (None, "a b"), (3, "a b")], "doc_id bigint, text string")
    assert pack(repeated, path).count() >= 3 and pack(repeated.limit(0), path).count() == 0
