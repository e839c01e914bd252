"""Documents that share most of their word sequences, found by a chosen-path similarity join.

A document is the set of its runs of SHINGLE words. Each of RUNS independent trees splits the sets by
tokens sampled from them: sets that share the token go on together, so similar sets stay together and
others part. Nodes that have become small are compared member by member. What is near is decided on
the whole sets; the sketches only say which pairs are worth it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from itertools import pairwise
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.llm.decontamination import WORD_BYTES
from aerocast.llm.rows import content_key, keep_documents, settled, utf8

SHINGLE = 5
SIMILARITY = 0.8
TOKENS = 64  # sampled from each set: the smallest under as many hash functions
RUNS = 8  # a pair at the threshold escapes one run with a probability below one half
LIKELY = 38  # common sampled tokens from which a pair is compared; at the threshold fewer occur once in 10,000 pairs
NODE, DEPTH = 256, 3  # a node of more sets is split again, up to DEPTH times
BLOCK = 1024  # sets compared at once in a node that stays large; each set goes to as many places as there are blocks
STRIPE = 256  # sets of a group compared with all of it at a time, which bounds the memory of a task

_rng = np.random.default_rng(5)
FACTORS = _rng.integers(1, 2**63, TOKENS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _rng.integers(0, 2**63, TOKENS, dtype=np.uint64)
POWERS = [np.uint64(pow(0x9E3779B97F4A7C15, k + 1, 2**64)) for k in range(SHINGLE)]


def shingles(text: bytes) -> np.ndarray:
    """Sorted distinct hashes of all runs of SHINGLE words; a shorter text is one run, an empty one none."""
    words = text.translate(WORD_BYTES).split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.zeros(max(len(words), SHINGLE), np.uint64)
    codes[:len(words)] = np.fromiter(map(crc32, words), np.uint64, len(words)) + np.uint64(1)
    n = len(codes) - SHINGLE + 1
    mixed = np.zeros(n, np.uint64)
    for k, power in enumerate(POWERS):
        mixed = (mixed ^ codes[k:k + n]) * power
        mixed ^= mixed >> np.uint64(29)
    return np.unique(mixed)


def sample_tokens(hashes: np.ndarray) -> np.ndarray:
    smallest = np.full(TOKENS, 2**32 - 1, np.uint64)
    for at in range(0, len(hashes), 4096):
        part = hashes[at:at + 4096, None] * FACTORS + OFFSETS
        np.minimum(smallest, (part >> np.uint64(32)).min(axis=0), out=smallest)
    return smallest.astype(np.uint32).view(np.int32)


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingles(t) for t in utf8(batch)]
        tokens = pa.array([sample_tokens(s) if len(s) else None for s in sets], pa.list_(pa.int32()))
        names = pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["content"], names, tokens],
                                         ["doc_id", "content", "set", "tokens"])


def _split(node: Column, tokens: Column) -> Column:
    """The nodes a set moves to from ``node``: by one sampled token, in a quarter of all nodes by two."""
    def child(k: int) -> Column:
        place = F.pmod(F.xxhash64(node, F.lit(k)), F.lit(TOKENS)).cast("int")
        return F.xxhash64(node, place, F.get(tokens, place))

    second = F.when(F.pmod(F.xxhash64(node, F.lit(2)), F.lit(4)) == 0, child(1))
    return F.array_distinct(F.array_compact(F.array(child(0), second)))


def _leaves(sets: DataFrame) -> DataFrame:
    """Rows (set, node, n): the final nodes, of n sets each, in which a set is compared."""
    roots = F.flatten(F.transform(F.sequence(F.lit(1), F.lit(RUNS)), lambda r: _split(r, F.col("tokens"))))
    members = sets.select("set", F.explode(roots).alias("node"))
    done = None
    for depth in range(DEPTH + 1):
        shared = members.groupBy("node").agg(F.count("*").alias("n")).filter("n > 1")
        members = settled(members.join(shared, "node"))
        final = members if depth == DEPTH else members.filter(F.col("n") <= NODE)
        done = final if done is None else done.unionByName(final)
        large = members.filter(F.col("n") > NODE)
        if depth == DEPTH or large.isEmpty():
            return done
        members = large.join(sets, "set").select("set", F.explode(_split(F.col("node"), F.col("tokens"))).alias("node"))


def _in_groups(rows: DataFrame, work: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``work`` on the rows of each (node, low, high), given as Arrow columns."""
    keys = ["node", "low", "high"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def close() -> Iterator[pa.RecordBatch]:
            if held:
                table = pa.Table.from_batches(held).combine_chunks()
                yield from work({c: table[c].chunk(0) for c in table.column_names})
                held.clear()

        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            by = np.stack([batch[k].to_numpy(zero_copy_only=False) for k in keys], axis=1)
            edges = [0, *(np.flatnonzero((by[1:] != by[:-1]).any(axis=1)) + 1).tolist(), len(by)]
            for a, b in pairwise(edges):
                if last is not None and tuple(by[a]) != last:
                    yield from close()
                held.append(batch.slice(a, b - a))
                last = tuple(by[a])
        yield from close()

    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _node_table(group: dict) -> np.ndarray:
    """The nodes of every member, one row each, filled up with the node of the group."""
    nodes = [np.array(x) for x in group["leaves"].to_pylist()]
    width = max(map(len, nodes))
    return np.stack([np.pad(x, (0, width - len(x)), constant_values=group["node"][0].as_py()) for x in nodes])


def _met_first(nodes: np.ndarray, left: np.ndarray, right: np.ndarray, node: int) -> np.ndarray:
    """Which pairs have no smaller common node than ``node``: each pair is judged in one place only."""
    out = np.empty(len(left), bool)
    for at in range(0, len(left), 65536):
        a, b = nodes[left[at:at + 65536]], nodes[right[at:at + 65536]]
        shared = np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, node)
        out[at:at + 65536] = shared.min(axis=1) == node
    return out


def _pairs(group: dict, near: Callable[[slice], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs to judge in this group: near each other, of its two blocks, and met here first.

    ``near`` tells for a stripe of members which of all members are near them.
    """
    block = group["block"].to_numpy() if group["low"][0] != group["high"][0] else None
    nodes = _node_table(group)
    found = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for at in range(0, len(group["set"]), STRIPE):
        rows = slice(at, at + STRIPE)
        close = np.triu(near(rows), at + 1)
        if block is not None:
            close &= block[rows, None] != block
        left, right = np.nonzero(close)
        if len(left):
            first = _met_first(nodes, left + at, right, group["node"][0].as_py())
            found.append((left[first] + at, right[first]))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def _likely(group: dict) -> Iterator[pa.RecordBatch]:
    """The members of a group whose sampled tokens agree with another's."""
    tokens = group["tokens"].flatten().to_numpy().reshape(-1, TOKENS)

    def agree(rows: slice) -> np.ndarray:
        common = np.zeros((len(tokens[rows]), len(tokens)), np.uint8)
        for column in tokens.T:
            common += column[rows, None] == column
        return common >= LIKELY

    chosen = np.unique(np.concatenate(_pairs(group, agree)))
    if len(chosen):
        names = ["set", "copies", "node", "low", "high", "block", "leaves"]
        yield pa.RecordBatch.from_arrays([group[c].take(pa.array(chosen)) for c in names], names)


def _overlaps(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all intersections, from products of membership tables of bounded width."""
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    owner = np.repeat(np.arange(len(sets), dtype=np.int32), list(map(len, sets)))
    order = np.argsort(codes, kind="stable")
    codes, owner = codes[order], owner[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(codes[-1]) + 1, 2048):
        a, b = np.searchsorted(codes, [start, start + 2048])
        table = np.zeros((len(sets), 2048), np.float32)
        table[owner[a:b], codes[a:b] - start] = 1
        for at in range(0, len(sets), STRIPE):
            out[at:at + STRIPE] += table[at:at + STRIPE] @ table.T
    return out


def _near(group: dict) -> Iterator[pa.RecordBatch]:
    """For each member with near ones: how many documents they are, and the group's first set it hangs together with."""
    sets = [np.frombuffer(s, np.uint64) for s in group["shingles"].to_pylist()]
    sizes = np.array(list(map(len, sets)), np.float32)
    both = _overlaps(sets)
    left, right = _pairs(group, lambda rows: both[rows] >= SIMILARITY * (sizes[rows, None] + sizes - both[rows]) - 1e-3)
    if not len(left):
        return
    copies = group["copies"].to_numpy()
    links = np.bincount(left, copies[right], len(sets)) + np.bincount(right, copies[left], len(sets))
    names = group["set"].to_pylist()
    root = np.argsort(np.argsort(np.array(names, dtype=object)))
    by_rank = np.argsort(root)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        if (new == root).all():
            break
        root = new
    linked = np.flatnonzero(links)
    yield pa.RecordBatch.from_arrays(
        [group["set"].take(pa.array(linked)), group["set"].take(pa.array(by_rank[root[linked]])),
         pa.array(links[linked].astype(np.int64))], ["set", "root", "links"])


def components(edges: DataFrame) -> DataFrame:
    """Rows (node, root) for edges (a, b): the smallest node of each connected component, for all others.

    Every pass hangs the larger neighbours of a node, then the smaller ones, on the smallest it
    sees, until the edges no longer change.
    """
    def hang(pairs: DataFrame) -> DataFrame:
        smallest = pairs.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        return pairs.join(smallest, "a")

    edges = settled(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a != b").distinct())
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        edges = hang(both).filter("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).filter("a != b").distinct()
        down = hang(edges)
        edges = settled(down.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
                        .filter("a != b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def near_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, class_id, links, content, root.

    ``links`` is the number of other documents whose sets have a Jaccard similarity of SIMILARITY
    or more; documents connected by links form a class, named by its smallest doc_id. A document without
    words, or with a null text, has no links and is a class of its own. Repeated rows are copies.
    ``root`` tells classes apart even where ids are null or repeated; it is null for documents without links.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    sketches = settled(docs.select("doc_id", content_key().alias("content"), "text").mapInArrow(
        _sketch, f"doc_id {id_type}, content bigint, set binary, tokens array<int>"))
    sets = settled(sketches.filter("set is not null").groupBy("set").agg(
        F.count("*").alias("copies"), F.min(F.struct("content", "doc_id")).alias("example"),
        F.first("tokens").alias("tokens")))

    places = _leaves(sets.select("set", "tokens")).groupBy("set").agg(F.collect_list(F.struct("node", "n")).alias("at"))
    rows = places.join(sets.select("set", "copies", "tokens"), "set").select(
        "set", "copies", "tokens", F.col("at.node").alias("leaves"), F.explode("at").alias("at"))
    blocks = F.ceil(F.col("at.n") / BLOCK)
    rows = rows.select("*", F.col("at.node").alias("node"), F.pmod(F.xxhash64("set"), blocks).alias("block"),
                       F.explode(F.sequence(F.lit(0).cast("bigint"), blocks - 1)).alias("other"))
    rows = rows.select("set", "copies", "tokens", "leaves", "node", "block", F.least("block", "other").alias("low"),
                       F.greatest("block", "other").alias("high"))
    likely = settled(_in_groups(
        rows, _likely, "set binary, copies bigint, node bigint, low bigint, high bigint, block bigint, leaves array<bigint>"))

    wanted = likely.select("set").distinct().join(sets.select("set", "example.*"), "set")
    texts = docs.select("doc_id", content_key().alias("content"), "text").alias("d").join(
        wanted.alias("w"), F.expr("d.content = w.content and d.doc_id <=> w.doc_id")).select("set", "text")

    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch["set"], pa.array([shingles(t).tobytes() for t in utf8(batch)], pa.binary())], ["set", "shingles"])

    whole = texts.dropDuplicates(["set"]).mapInArrow(whole_sets, "set binary, shingles binary")
    found = settled(_in_groups(likely.join(whole, "set"), _near, "set binary, root binary, links bigint"))

    roots = components(found.select(F.col("set").alias("a"), F.col("root").alias("b")))
    links = found.groupBy("set").agg(F.sum("links").alias("links"))
    grouped = sets.select("set", "copies").join(links, "set", "left").join(
        roots.withColumnRenamed("node", "set"), "set", "left").filter("copies > 1 or links is not null").select(
        "set", F.coalesce("root", "set").alias("root"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"))
    members = sketches.select("doc_id", "content", "set").join(grouped, "set", "left")
    classes = members.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("class_id"))
    return members.join(classes, "root", "left").select(
        "doc_id", F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "content", "root")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class, the one with the smallest doc_id, with all its columns."""
    found = settled(near_duplicates(docs))
    alone = found.filter("links = 0").select("doc_id", "content")
    first = found.filter("links > 0").groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "content")).alias("first"))
    return keep_documents(docs, alone.unionByName(first.select("first.doc_id", "first.content")))
