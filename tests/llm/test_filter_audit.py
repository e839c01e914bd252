"""The audit of filter orders against running every order document by document."""

from __future__ import annotations

from collections import Counter
from itertools import permutations

from pyspark.sql import functions as F

from aerocast.llm.filter_audit import COUNTS, audit_filters, text_failures

SPACES = str.maketrans(dict.fromkeys("\t\n\x0b\x0c\r", " "))


def failures(text):
    words = [w for w in text.translate(SPACES).split(" ") if w]
    capitals = sum("A" <= c <= "Z" for c in text)
    return [len(words) < 100, 100 * len(set(words)) < 80 * len(words), 100 * capitals > 10 * len(text),
            any(c in "#$%&*|" for c in text)]


def test_every_order_removes_what_running_it_removes(spark):
    prose = " ".join(f"w{i}" for i in range(120))
    texts = [prose, prose, None, "", "a" * 50, "A b", "A #b", prose + " $", " ".join(["x"] * 200), prose.upper(), "é É 🙂",
             prose + " y", prose, "\xa0a\x1cb\t\nc", "A b", None]
    langs = ["en", "de", None, "", "en", "en", "de", "en", "de", "en", None, "en", "en", "de", "de", "en"]
    rows = [(i, t, lang, "mine") for i, (t, lang) in enumerate(zip(texts, langs, strict=True))]
    rows += [(None, prose, "en", "mine"), (0, prose, "en", "mine"), (5, "other", "en", "mine")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, mask string")
    marks = [(0, 1, 0), (1, 0, 1), (1, 0, 1), (2, 1, 1), (7, None, 1), (12, 1, None), (None, 1, 1), (99, 1, 1)]
    labels = spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int")
    good, toxic = {m[0] for m in marks if m[0] is not None and m[1]}, {m[0] for m in marks if m[0] is not None and m[2]}

    first = {}
    for i, t, *_ in rows:
        if i is not None:
            first[t or ""] = min(i, first.get(t or "", i))
    want = {}
    for part in {lang or "" for lang in langs}:
        own = [(i, dict(zip("ABCDE", [*failures(t or ""), i is not None and i > first[t or ""]], strict=True)))
               for i, t, lang, _ in rows if (lang or "") == part]
        removed_by = Counter()
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if d[1][name]]
                left = [d for d in left if not d[1][name]]
                removed_by[name] += len(gone)
                want[part, order, step] = [
                    len(left), len(gone), sum(d[1][name] for d in own) - len(gone),
                    sum(d[1][name] and sum(d[1].values()) == 1 for d in own), sum(d[0] in good for d in gone),
                    sum(d[0] in toxic for d in gone)]
        for (p, order, step), counts in want.items():
            if p == part:
                counts.append(removed_by[order[step - 1]])

    def audit(table):
        return audit_filters(table, labels, text_failures(F.col("text")), "ABCDE", F.col("lang"))

    got = {(r.part, r.filter_order, r.step): [r[c] for c in COUNTS] for r in audit(docs).collect()}
    assert got == want and len(got) == 3 * 600
    assert audit(docs.limit(0)).count() == 0
