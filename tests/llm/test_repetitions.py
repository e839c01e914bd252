"""Repetitions in texts against a plain search over all stretches."""

from __future__ import annotations

import random

from aerocast.llm.repetitions import collapse, find_repetitions, runs_of_texts


def smallest_period(words, a, b):
    return next(q for q in range(1, b - a + 1) if all(words[i] == words[i - q] for i in range(a + q, b)))


def plain_runs(words):
    """For every period, the longest stretches that keep it, where no smaller one fits them."""
    found = []
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q) and smallest_period(words, i, j + q) == q:
                found.append((i, j + q - i, q))
            i = j + 1
    return sorted(found)


def test_runs_match_a_plain_search():
    rng = random.Random(1)
    texts = []
    for n in range(400):
        words = [rng.choice("ab" if n % 2 else "abcdefgh") for _ in range(rng.randrange(60))]
        if n % 3 and words:
            words[rng.randrange(len(words)):0] = rng.choices("abc", k=rng.randrange(1, 6)) * rng.randrange(2, 9)
        texts.append([w.encode() for w in words])
    found = runs_of_texts(texts)
    assert found == [plain_runs(t) for t in texts] and sum(map(len, found)) > 300


def test_documents_with_odd_texts(spark):
    long = "x y z " * 40000
    texts = [None, "", " \n", "a", "a a a a a", "a a  a\ta\na a", "one ha ha ha ha ha ha ha two", long,
             " ".join(map(str, range(50000))), "a a a a a a"]
    docs = spark.createDataFrame([*enumerate(texts), (3, "a"), (None, "b b b b b b b")], "doc_id bigint, text string")
    rows = find_repetitions(docs).collect()
    assert len(rows) == len(texts) + 2
    by_id = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert by_id[0] == by_id[1] == by_id[2] == ([], "")
    assert by_id[3] == ([], "a") and by_id[4] == ([], "a a a a a") and by_id[5] == by_id[9] == ([(0, 6, 1)], "a")
    assert by_id[6] == ([(1, 7, 1)], "one ha two") and by_id[7] == ([(0, 120000, 3)], "x y z")
    assert by_id[8] == ([], texts[8]) and by_id[None] == ([(0, 7, 1)], "b")
    assert find_repetitions(docs.limit(0)).count() == 0


def test_words_in_two_repetitions_are_dropped_once():
    words = list(b"a a a a a a b a a a a a a b a a a a a a b a a a a a a b".split())
    runs = runs_of_texts([words])[0]
    assert (0, 28, 7) in runs and collapse(words, runs) == b"a b"
