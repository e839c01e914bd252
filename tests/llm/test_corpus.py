"""Corpus operators against plain-Python versions of what they compute, on small texts made up here."""

from __future__ import annotations

import math
import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from aerocast.llm import queries
from aerocast.llm.byte_bpe import BytePairEncoder, encoder, merge_by_rank, read_ranks, split_tokens
from aerocast.llm.decontamination import WORD_BYTES, find_passages
from aerocast.llm.exact_dedup import deduplicate, drop_duplicates
from aerocast.llm.fm_index import PhraseIndex, suffix_order
from aerocast.llm.near_duplicates import drop_near_duplicates, near_duplicates
from aerocast.llm.page_labels import label_pages
from aerocast.llm.quality import drop_low_quality, score_quality
from aerocast.llm.sharding import hypergeometric, shuffle_into_shards
from aerocast.llm.surrogates import replace_personal_data
from aerocast.llm.token_counts import token_counter
from aerocast.llm.url_templates import Rule, judge_urls

WORDS = "the of and river stone light paper garden window music silver bread morning letter cloud".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard string"


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) for _ in range(n))


def table(spark, texts, ids=None):
    ids = range(len(texts)) if ids is None else ids
    return spark.createDataFrame([(i, t, "en", None, len(t or ""), "mine") for i, t in zip(ids, texts, strict=True)], SCHEMA)


ODD = [None, "", " ", "a", "a", "A  b\n", "ab", prose(3000, 1), prose(3000, 1), "x" * 5000, "déjà vu 🙂 漢字"]
ODD_IDS = [1, 2, 3, 4, 4, None, 6, 7, 8, 9, None]


@pytest.fixture(scope="module")
def odd(spark):
    return table(spark, ODD, ODD_IDS)


def test_shards_differ_by_one_row_and_slots_have_no_gaps(spark, odd):
    for docs, n in ((table(spark, [prose(3, i) for i in range(1003)]), 1003), (odd, len(ODD)), (odd.limit(0), 0)):
        rows = shuffle_into_shards(docs, 7).select("shard", "slot").collect()
        slots = defaultdict(list)
        for r in rows:
            slots[r.shard].append(r.slot)
        assert len(rows) == n
        assert all(sorted(s) == list(range(len(s))) for s in slots.values())
        assert max(map(len, slots.values()), default=0) - min((len(slots[i]) for i in range(7))) <= 1


def test_counts_sent_follow_the_hypergeometric_law(spark):
    draws = [r.x for r in spark.range(4000).select(
        hypergeometric(F.lit(50), F.lit(20), F.lit(10), F.col("id")).alias("x")).collect()]
    seen = Counter(draws)
    for k in range(11):
        chance = math.comb(20, k) * math.comb(30, 10 - k) / math.comb(50, 10)
        assert abs(seen[k] / 4000 - chance) < 5 * math.sqrt(chance / 4000) + 1e-3


def test_exact_duplicates_keep_the_longest_original(odd):
    rows = deduplicate(odd).collect()
    groups = defaultdict(list)
    for i, t in zip(ODD_IDS, ODD, strict=True):
        groups["".join((t or "").split())].append((-len(t or ""), i is None, i))
    assert len(rows) == len(ODD) and sum(r.kept for r in rows) == len(groups)
    want = Counter((g[2], min(v)[2], len(v)) for v in groups.values() for g in v)
    assert Counter((r.doc_id, r.keep_id, r.group_size) for r in rows) == want
    assert drop_duplicates(odd).count() == len(groups) and drop_duplicates(odd).columns == odd.columns


def test_token_counts_match_the_library(spark, odd):
    from sentencepiece import SentencePieceProcessor

    path = queries.tokenizer_file("piece_bpe_32k.model")
    texts = [*ODD, " a", "a ", "a  ", "  a", "▁ b", "a\n b", "</s> x"]
    got = table(spark, texts).select("doc_id", token_counter(path)("text").alias("n")).collect()
    library = SentencePieceProcessor(model_file=path)
    assert {r.doc_id: r.n for r in got} == {i: len(library.encode(t or "")) for i, t in enumerate(texts)}


def test_byte_pairs_match_the_merges_and_decode(spark):
    import tiktoken

    from aerocast.llm.byte_bpe import PIECES

    path = queries.tokenizer_file("byte_bpe_50k.tiktoken")
    ranks = read_ranks(path)
    texts = [*ODD, "a\n  b \n", "!\x1c x", "I'll don't", "a\x85 b", "12345 678", " \t\tq"]
    library = tiktoken.Encoding("own", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
    rows = table(spark, texts).select("doc_id", encoder(path)("text").alias("coded")).select("doc_id", "coded.*").collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id] or ""
        assert np.frombuffer(r.ids, "<u4").tolist() == library.encode_ordinary(text)
        assert bytes(r.decoded) == text.encode()
    bpe, rng = BytePairEncoder(ranks, split_tokens(ranks)), random.Random(3)
    for _ in range(300):
        piece = bytes(rng.choice(b"aetion shr") for _ in range(rng.randrange(1, 25)))
        assert [bpe.text[i] for i in bpe.encode_piece(piece)] == merge_by_rank(piece, ranks, len(bpe.text))


def test_words_are_merged_once_whatever_stands_around_them(monkeypatch):
    ranks = read_ranks(queries.tokenizer_file("byte_bpe_50k.tiktoken"))
    bpe, merged = BytePairEncoder(ranks, split_tokens(ranks)), []
    encode_piece = bpe.encode_piece
    monkeypatch.setattr(bpe, "encode_piece", lambda piece: merged.append(piece) or encode_piece(piece))
    text = "a qzxjkv. a qzxjkv, a qzxjkv! a qzxjkv"
    assert bpe.decode(bpe.encode(text)) == text.encode()
    assert merged.count(b" qzxjkv") == 1


def test_phrase_index_finds_every_occurrence():
    rng = np.random.default_rng(1)
    text = np.where(rng.random(3000) < 0.02, 0, rng.integers(1, 4, 3000)).astype(np.int32)
    text[1000:1400] = text[:400]
    text[-1] = 0
    ends = np.cumsum(text == 0)
    suffixes = [[(0, int(ends[j])) if text[j] == 0 else (1, int(text[j])) for j in range(i, min(i + 500, 3000))] for i in range(3000)]
    assert suffix_order(text).tolist() == sorted(range(3000), key=suffixes.__getitem__)
    index = PhraseIndex(text, 4)
    phrases = rng.integers(1, 4, (40, 5))
    for phrase, low, high in zip(phrases, *index.search(phrases), strict=True):
        want = [i for i in range(2996) if (text[i:i + 5] == phrase).all()]
        assert sorted(index.locate(np.arange(low, high)).tolist()) == want


def test_benchmark_passages(spark, odd):
    item, short = prose(14, 5), "Silver-Bread"
    texts = [*ODD, f"start {item.upper()} end", " ".join(item.split()[2:12]), " ".join(item.split()[:9]), "x silver bread y silver"]
    bench = spark.createDataFrame([(7, item), (10, short), (11, None), (None, ""), (7, item)], "item_id int, text string")

    def expected(text):
        words = (text or "").encode().translate(WORD_BYTES).split()
        hit, items = set(), set()
        for i, t in ((7, item), (10, short)):
            own = t.encode().translate(WORD_BYTES).split()
            n = min(10, len(own))
            windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)}
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in windows:
                    hit.update(range(k, k + n))
                    items.add(str(i))
        return len(words), len(hit), sorted(items)

    found = find_passages(table(spark, texts), bench, clean=True)
    for r in found.collect():
        assert (r.n_words, sum(s.end - s.start for s in r.spans), r["items"]) == expected(texts[r.doc_id])
    cut = {r.doc_id: r.cleaned for r in found.collect()}
    assert cut[len(ODD)] == "start  end" and cut[7] is None and cut[0] is None


def test_near_duplicates_against_all_pairs(spark):
    base = [prose(60, i) for i in range(12)]
    texts = [None, "", "one two", "one two", *base, *base[:3]]
    for i in range(4, 8):
        words = base[i].split()
        texts += [" ".join([*words[:k], "changed", *words[k + 1:]]) for k in (0, 30, 59)]
    rows = {r.doc_id: r for r in near_duplicates(table(spark, texts)).collect()}
    sets = [{tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    near = [[j for j, b in enumerate(sets) if i != j and a and len(a & b) >= 0.8 * len(a | b)] for i, a in enumerate(sets)]
    assert [rows[i].links for i in range(len(texts))] == list(map(len, near))
    assert all(rows[i].class_id == rows[j].class_id for i, js in enumerate(near) for j in js)
    kept = drop_near_duplicates(table(spark, texts))
    assert kept.count() == len({r.class_id for r in rows.values()})


def test_near_copies_of_different_texts_stay_apart_when_ids_are_missing_or_repeated(spark):
    texts = [t for i in range(3) for t in (prose(60, i), prose(60, i) + " changed")]
    for ids in ([None] * 6, [1, 2, 1, 3, 1, 4]):
        kept = [r.text for r in drop_near_duplicates(table(spark, texts, ids)).collect()]
        assert sorted(texts.index(t) // 2 for t in kept) == [0, 1, 2]


def docs_text(texts: list[str], i: int) -> str:
    return [*texts, "", "Unseen words"][i]


def test_quality_on_held_out_documents(spark, odd):
    rng = random.Random(4)
    texts = [prose(80, i) if i % 3 else " ".join(f"{w}%%%" for w in rng.choices(WORDS, k=80)) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 600, 2)], "doc_id bigint, quality int")
    rows = score_quality(table(spark, texts), labels).filter("doc_id % 2 = 1").select("doc_id", "quality.*").collect()
    assert sum(r.accepted == (r.doc_id % 3 > 0) for r in rows) >= 0.97 * len(rows)
    assert drop_low_quality(odd, labels.limit(0)).count() == len(ODD)


def test_quality_views_teach_each_other_on_unlabelled_documents(spark):
    # Labelled texts share no word with the others, whose source alone tells them apart at first.
    rng = random.Random(5)
    texts, sources = [], []
    for i in range(900):
        words = ["old", "new"][i >= 300] + ["poor", "good"][i % 2]
        texts.append(" ".join(f"{words}{rng.randrange(40)}" for _ in range(60)))
        sources.append(None if i >= 800 else ["dump", "press"][i % 2])
    docs = spark.createDataFrame([(i, t, "en", s, len(t)) for i, (t, s) in enumerate(zip(texts, sources, strict=True))],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, quality int")
    rows = score_quality(docs, labels).filter("doc_id >= 800").select("doc_id", "quality.text_score").collect()
    assert sum((r.text_score > 0.5) == (r.doc_id % 2 == 1) for r in rows) >= 0.95 * len(rows) == 95


def test_surrogates_are_consistent_distinct_and_keep_the_form(spark):
    # Invented people, addresses and numbers.
    texts = ["Mrs. Anna Smith wrote to a.b@mail.example.com from 10.0.0.1", "Mr Smith, a.b@mail.example.com", None, "none",
             *[f"call +1 (555) 555-{i:04}" for i in range(300)]]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, texts), "key").collect()}
    assert len(rows) == len(texts) and rows[2].text is None and rows[3].text == "none"
    first, second = rows[0].text, rows[1].text
    assert "Smith" not in first + second and "a.b@" not in first + second and "10.0.0.1" not in first
    assert first.split()[2] == second.split()[1].rstrip(",") and first.split()[5] == second.split()[2]
    numbers = {rows[i].text for i in range(4, len(texts))}
    assert len(numbers) == 300 and not numbers & set(texts) and all(t.startswith("call +1 (") for t in numbers)


def test_people_with_one_last_name_stay_apart(spark):
    # Invented people.
    given = [a + b + "a" for a in ("Bel", "Cor", "Dal", "Fen", "Gis", "Hol", "Jor", "Kel") for b in ("in", "or", "et", "iv", "ul")]
    people = [f"{title} {name} Smith" for title in ("Mrs.", "Mr") for name in given]
    texts = [form % p for p in people for form in ("then %s came", "and %s, again")]
    new = [r.text for r in replace_personal_data(table(spark, texts), "key").orderBy("doc_id").collect()]
    names = [(a[5:-5], b[4:-7]) for a, b in zip(new[::2], new[1::2], strict=True)]
    assert all(a == b for a, b in names) and len(dict(names)) == len(people) == 80
    parts = [a.split() for a, _ in names]
    assert [p[0] for p in parts] == [p.split()[0] for p in people] and len({p[-1] for p in parts}) == 1
    assert not {p[1] for p in parts} & set(given) and len({p[1] for p in parts}) == 80


def test_usual_forms_of_personal_data_are_found(spark):
    # All invented: numbers, names, accounts and keys of nobody.
    private = ["+4915112345678", "030 1234567", "+33 6 12 34 56 78", "01 23 45 67 89", "0151/12345678", "(030) 1234567", "020 7946 0958",
               "3782 822463 10005", "378282246310005", "4111 1111 1111 1111", "2001:db8::8a2e:370:7334", "2001:db8:0:1:1:1:1:1",
               "DE89 3704 0044 0532 0130 00", "GB82WEST12345698765432", "ghp_" + "aB3d" * 9, "sk-" + "a1B2" * 6,
               "AIza" + "x" * 35, "eyJhbGci.eyJzdWIi.c2ln", "Anna Zorkow", "John Q. Public", "Мария Иванова", "Dr. Blat"]
    texts = [*[f"then {p}, as before" for p in private], "my name is Zork Blat, hello", 'API_KEY="abcdef" set',
             "-----BEGIN PRIVATE KEY-----\nabcd+/\n-----END PRIVATE KEY-----"]
    plain = ["At 12:30:45 on 2024-01-02 or 01.02.2024, version 1.2.3 cost 1,234,567.89", "std::add(x) :: Int", "Dear Sir, the Marked Road"]
    rows = {r.doc_id: r for r in replace_personal_data(table(spark, texts + plain), "key").collect()}
    for i, text in enumerate(texts):
        assert rows[i].n_replaced == 1 and rows[i].text != text, text
    for i, secret in enumerate([*private, "Zork", "abcdef", "abcd+/"]):
        assert secret not in rows[i].text
    assert all(rows[i].text.endswith(", as before") and rows[i].text.startswith("then ") for i in range(len(private)))
    assert [rows[i].text for i in range(len(texts), len(texts) + len(plain))] == plain
    both = replace_personal_data(table(spark, ["+1 (843) 555-7672 170.10.20.30"]), "key").first()
    assert both.n_replaced == 2 and both.text.startswith("+1 (")


def test_mentions_are_found_right_after_signs_and_words_of_other_scripts(spark):
    # People and secrets made up for this test; each text has one mention, next to something that could hide it.
    held = {"3Mr Smith left": "Smith", "_г-жа Иванова": "Иванова", "éAB12345678901234567": "AB12345678901234567",
            "Dummy name is Quentin": "Quentin", "mypassword=hunter": "hunter", 'TOKEN="abc def"': "abc", "ask\nsk-" + "Zq" * 12: "sk-" + "Zq" * 12,
            "(xoxb-abcdefghijk)": "xoxb-abcdefghijk", "ß" + "eyJab.cd.ef": "eyJab.cd.ef", "PRIVATE KEY-----abc-----END": "abc"}
    free = ["task-force", "xMr Smith", "my name is nobody", "Dear Sir", "password = open", "aeyJab.cd.ef", "", None]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*held, *free])], "id int, text string")
    got = {r.id: r for r in replace_personal_data(docs, "k").collect()}
    for i, (text, value) in enumerate(held.items()):
        before, after = text.split(value)
        assert got[i].n_replaced == 1 and value not in got[i].text, text
        assert got[i].text.startswith(before) and got[i].text.endswith(after), text
    assert [(got[len(held) + i].text, got[len(held) + i].n_replaced) for i in range(len(free))] == [(t, 0) for t in free]


def test_values_without_another_form_get_longer_surrogates(spark):
    # Invented names and passwords.
    texts = ["password=***", "password=+++", *[f"Mr {c}" for c in "YAEIOU"], "г-н Ш"]
    rows = {r.doc_id: r.text for r in replace_personal_data(table(spark, texts), "key").collect()}
    assert len(set(rows.values())) == len(texts) and not set(rows.values()) & set(texts)


def test_url_rules_and_templates(spark):
    urls = ["http://a.NET/x", "https://b.example.net/en/1?q", "http://example.com/de/2#t", "x", None, "http://net", "http://shop.com"]
    urls += [f"http://shop.com/{'spam' if i % 2 else 'good'}/{i}" for i in range(200)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    labels = spark.createDataFrame([(i, bool(urls[i].count("spam"))) for i in range(7, 150)], "page_id bigint, bad boolean")
    rows = {r.page_id: r for r in judge_urls(pages, labels, queries.URL_RULES).collect()}
    assert [(rows[i].host, rows[i].path, rows[i].rule) for i in range(6)] == [
        ("a.net", "/x", "net/"), ("b.example.net", "/en/1", "example.net/en/"), ("example.com", "/de/2", "example.com/de/"),
        ("", "", None), ("", "", None), ("net", "", None)]
    assert all(rows[i].verdict == ("block" if "spam" in urls[i] else "allow") for i in range(7, 207))
    assert Rule("block", "net/").verdict == "block"


def test_frequent_path_segments_keep_their_verdict_among_rare_ones(spark):
    for bad_pages, good_pages in ((40, 60), (60, 40)):
        urls = [f"http://host.com/spam/{i}" for i in range(bad_pages)] + [f"http://host.com/name{i}/{i}" for i in range(good_pages)]
        pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
        labels = spark.createDataFrame([(i, "/spam/" in u) for i, u in enumerate(urls)], "page_id bigint, bad boolean")
        for r in judge_urls(pages, labels, []).collect():
            assert r.verdict == ("block" if "/spam/" in urls[r.page_id] else "allow")


def test_pages_get_the_label_of_the_text_they_hold(spark):
    texts = [prose(n, n) + " R&D <end>" for n in (8, 40, 900, 60, 50)]
    docs = table(spark, [*texts, texts[1], None])
    labels = spark.createDataFrame([(0, True), (1, False), (2, True), (3, False), (5, True), (6, True)], "doc_id bigint, bad boolean")

    def page(text):
        shown = text.replace("&", "&amp;").replace("<", "&lt;").replace(" ", "</b> <b>", 1)
        return f"<html><script>var a = '<p>';</script><a href='/'>Home</a><!-- {texts[0]} --><p><b>{shown}</p><i>{texts[2][:60]}</i>"

    order = [3, 2, 1, 0, 4]  # the text of document 4 has no label
    pages = spark.createDataFrame([*((i, page(texts[k])) for i, k in enumerate(order)), (5, None), (None, page(texts[0]))],
                                  "page_id bigint, html string")
    assert {r.page_id: r.bad for r in label_pages(pages, docs, labels).collect()} == {0: False, 1: True, 2: True, 3: True}


def test_pipeline_stages_leave_extra_columns_alone(spark, odd_dir):
    extra = {"quality": 7, "items": "i", "n_words": 1.5, "spans": "s", "content": 3, "rest": "r", "hit": "h"}
    docs = queries.read_documents(spark, odd_dir).withColumns({k: F.lit(v) for k, v in extra.items()})
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, odd_dir)
        assert out.columns == docs.columns
        assert [tuple(r) for r in out.select(*extra).distinct().collect()] == [tuple(extra.values())]


def test_pipeline_and_queries_on_odd_tables(spark, odd_dir):
    docs = queries.read_documents(spark, odd_dir)
    out = corpus_pipeline.run(spark, odd_dir)
    assert 0 < out.count() < docs.count() and out.filter("not lossless").isEmpty()
    for job in (queries.shard_documents, queries.count_tokens, queries.benchmark_leaks):
        assert job(spark, odd_dir).count() == docs.count()
    leaks = queries.benchmark_leaks(spark, odd_dir).filter("contaminated").count()
    assert leaks > 0 and zlib.crc32(b"") == 0 and os.environ["TOKENIZER_DIR"]
