"""Uniform shuffle of a table into shards of exact size.

A uniform permutation of all rows can be drawn in three steps that need no global sort: first
how many rows each source block sends to each target cell (a table of counts with fixed row and
column sums, drawn from the multivariate hypergeometric law), then a random order within each
block, which decides the rows that go where, and last a random order within each cell.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRIES = 64  # each succeeds with a probability above one half


def _uniform(*parts: Column | int) -> Column:
    """A number in (0, 1) that depends on ``parts`` alone, so that a repeated task draws it again."""
    bits = F.shiftrightunsigned(F.xxhash64(*[F.lit(p) if isinstance(p, int) else p for p in parts]), 11)
    return (bits.cast("double") + 0.5) / float(2**53)


def _log_factorial(x: Column) -> Column:
    x = x.cast("double")
    series = (x + 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
    return F.when(x <= 20, F.log(F.factorial(x.cast("int")).cast("double"))).otherwise(series)


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), 0)


def hypergeometric(population: Column, marked: Column, drawn: Column, *seed: Column | int) -> Column:
    """How many of ``drawn`` rows are marked when taken at random from ``population`` rows of
    which ``marked`` are. Exact, by the ratio of uniforms, at a cost that doesn't grow with the counts."""
    total = F.greatest(population, F.lit(1)).cast("double")
    mean = drawn * marked / total
    variance = mean * (1 - marked / total) * (population - drawn) / F.greatest(total - 1, F.lit(1.0))
    low, high = F.greatest(F.lit(0), drawn + marked - population), F.least(drawn, marked)
    mode = F.floor((drawn + 1.0) * (marked + 1.0) / (population + 2.0))

    def log_weight(x: Column) -> Column:
        return -(_log_factorial(x) + _log_factorial(marked - x) + _log_factorial(drawn - x)
                 + _log_factorial(population - marked - drawn + x))

    def draw(law: Column) -> Column:
        def judge(point: Column) -> Column:
            inside = (point["x"] >= law["low"]) & (point["x"] < law["high"] + 1)
            return F.when(inside & (2 * F.log(point["u"]) <= log_weight(F.floor(point["x"])) - law["top"]),
                          F.floor(point["x"]).cast("bigint"))

        def attempt(found: Column, t: Column) -> Column:
            def point(u: Column) -> Column:
                x = law["mean"] + 0.5 + law["width"] * (_uniform(*seed, t, 2) - 0.5) / u
                return F.struct(u.alias("u"), x.alias("x"))
            return F.coalesce(found, _bind(_bind(_uniform(*seed, t, 1), point), judge))

        tried = F.aggregate(F.sequence(F.lit(1), F.lit(TRIES)), F.lit(None).cast("bigint"), attempt)
        return F.when(law["low"] == law["high"], law["low"]).otherwise(F.coalesce(tried, law["mode"])).cast("bigint")

    width = 2 * math.sqrt(2 / math.e) * F.sqrt(variance + 0.5) + (3 - 2 * math.sqrt(3 / math.e))
    mode = F.least(high, F.greatest(low, mode))
    return _bind(mode, lambda m: _bind(F.struct(
        low.alias("low"), high.alias("high"), mean.alias("mean"), width.alias("width"), m.alias("mode"),
        log_weight(m).alias("top")), draw))


def _share_out(room: Column, drawn: Column, *seed: Column | int) -> Column:
    """How ``drawn`` rows, taken at random from cells holding ``room`` rows each, spread over the cells."""
    def step(state: Column, cell: Column) -> Column:
        here = F.get(room, cell)
        return _bind(hypergeometric(state["population"], here, state["drawn"], *seed, cell), lambda taken: F.struct(
            (state["population"] - here).alias("population"), (state["drawn"] - taken).alias("drawn"),
            F.concat(state["taken"], F.array(taken)).alias("taken")))

    start = F.struct(F.aggregate(room, F.lit(0).cast("bigint"), lambda a, b: a + b).alias("population"),
                     drawn.cast("bigint").alias("drawn"), F.array().cast("array<bigint>").alias("taken"))
    return F.aggregate(F.sequence(F.lit(0), F.size(room) - 1), start, step)["taken"]


def communication_matrix(block_sizes: DataFrame, levels: int, room: Column, seed: int) -> DataFrame:
    """Rows (block, cells): how many rows of each of 2**levels blocks go to each cell.

    Halving the set of blocks again and again keeps every draw a plain split of the cells' room
    in two, and lets all nodes of a level run side by side.
    """
    spark = block_sizes.sparkSession
    every = spark.range(2**levels).select(F.col("id").alias("block")).join(block_sizes, "block", "left")
    nodes = every.agg(F.sort_array(F.collect_list(F.struct("block", F.coalesce("n", F.lit(0)).alias("n"))))["n"]
                      .alias("sizes")).select(F.lit(1).cast("bigint").alias("node"), "sizes", room.alias("room"))
    middle = (F.size("sizes") / 2).cast("int")
    left, right = F.slice("sizes", F.lit(1), middle), F.slice("sizes", middle + 1, middle)
    taken = _share_out(F.col("room"), F.aggregate(left, F.lit(0).cast("bigint"), lambda a, b: a + b),
                       seed, F.col("node"))
    halves = F.explode(F.array(
        F.struct((F.col("node") * 2).alias("node"), left.alias("sizes"), F.col("taken").alias("room")),
        F.struct((F.col("node") * 2 + 1).alias("node"), right.alias("sizes"),
                 F.zip_with("room", "taken", lambda a, b: a - b).alias("room")))).alias("half")
    for level in range(levels):
        nodes = nodes.withColumn("taken", taken).select(halves).select("half.*")
        if level == 5:
            nodes = nodes.repartition("node")
    return nodes.select((F.col("node") - 2**levels).alias("block"), F.col("room").alias("cells"))


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to n_shards - 1) and ``slot`` (0, 1, ... without gaps in each shard).

    All assignments that give the shards equal sizes, up to one row, are equally likely. Every
    value may be null and rows may repeat: repeated rows are separate rows. An empty table gives an
    empty result. Input columns named shard or slot are replaced. The counts pass reads the input
    once, the shuffle reads it a second time; about the square root of the row count over eight is
    the number of blocks, so neither the counts nor a block outgrow a task.
    """
    names = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    total = rows.count()
    levels = max(0, math.ceil(math.log2(math.sqrt(total + 1) / 8)))
    per_shard = max(1, math.ceil(2**levels / n_shards))

    def cut(n: Column, parts: int, i: Column) -> tuple[Column, Column]:
        """Size and start of part i when n rows are cut into near-equal parts."""
        whole, rest = F.floor(n / parts).cast("bigint"), F.pmod(n, F.lit(parts))
        return whole + F.when(i < rest, 1).otherwise(0), i * whole + F.least(i, rest)

    def shard_size(shard: Column) -> Column:
        return cut(F.lit(total).cast("bigint"), n_shards, shard)[0]

    room = F.transform(F.sequence(F.lit(0), F.lit(n_shards * per_shard - 1)), lambda t: cut(
        shard_size(F.floor(t / per_shard)), per_shard, F.pmod(t, F.lit(per_shard)))[0].cast("bigint"))

    mixed = F.xxhash64(F.lit(seed), *[F.col(f"`{c}`") for c in names])
    keyed = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), mixed.alias("mixed")).select(
        "row", "mixed", F.pmod("mixed", F.lit(2**levels)).alias("block"))
    matrix = communication_matrix(keyed.groupBy("block").agg(F.count("*").alias("n")), levels, room, seed)
    ends = F.aggregate("cells", F.array().cast("array<bigint>"), lambda seen, n: F.concat(
        seen, F.array(F.coalesce(F.element_at(F.when(F.size(seen) > 0, seen), -1), F.lit(0)) + n)))

    in_block = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed + 1), "mixed"), "mixed")
    sent = keyed.withColumn("rank", F.row_number().over(in_block)).join(
        matrix.select("block", ends.alias("ends")), "block")
    passed = F.size(F.filter(F.sequence(F.lit(1), F.lit(n_shards)),
                             lambda s: F.get("ends", s * per_shard - 1) < F.col("rank")))
    cell = F.size(F.filter(F.sequence(F.lit(0), F.lit(per_shard - 1)),
                           lambda c: F.get("ends", F.col("shard") * per_shard + c) < F.col("rank")))
    placed = sent.withColumn("shard", passed).withColumn("cell", cell).drop("ends", "block", "rank")

    in_cell = Window.partitionBy("shard", "cell").orderBy(F.xxhash64(F.lit(seed + 2), "mixed"), "mixed")
    start = cut(shard_size(F.col("shard")), per_shard, F.col("cell"))[1]
    return placed.withColumn("slot", (start + F.row_number().over(in_cell) - 1).cast("bigint")).select(
        "row.*", "shard", "slot")
