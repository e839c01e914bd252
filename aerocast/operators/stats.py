"""Column statistics of a wide table, each computed in one distributed pass where possible.

Results are long tables (one row per column or column pair). Exact percentiles, medians
and rank correlations count equal values once and rank the distinct values in many ranges
at a time; the approximate variants use ``percentile_approx`` (bounded memory).
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def _long(values: DataFrame, value_name: str, name_col: str = "column") -> DataFrame:
    return values.unpivot([], values.columns, name_col, value_name)


def rows_below(counts: DataFrame, group: str, value: str, amounts: Sequence[str] = ("c",), ranges: int = 64) -> DataFrame:
    """Adds ``below`` to (group, value, c), which has one row per distinct value: how many of the
    group's rows, c for each value, hold a smaller one. Several ``amounts`` are summed up
    side by side, n as ``below_n``.

    The values of a group are cut at approximate quantiles into ranges that are summed up
    separately; each then adds the total of the ranges before it. Groups are columns, so the
    tables of cuts and totals are as small as the schema.
    """
    cuts = counts.groupBy(group).agg(
        F.percentile_approx(value, [i / ranges for i in range(1, ranges)]).alias("cuts"))
    part = F.size(F.filter("cuts", lambda cut: cut < F.col(value))).alias("part")
    placed = counts.join(F.broadcast(cuts), group).select(*counts.columns, part)
    totals = placed.groupBy(group, "part").agg(*[F.sum(c).alias(f"total_{c}") for c in amounts])

    def up_to_here(total: str, window: WindowSpec) -> Column:
        return F.coalesce(F.sum(total).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    earlier, smaller = Window.partitionBy(group).orderBy("part"), Window.partitionBy(group, "part").orderBy(value)
    before = totals.select(group, "part", *[up_to_here(f"total_{c}", earlier).alias(f"before_{c}") for c in amounts])
    names = {c: "below" if amounts == ("c",) else f"below_{c}" for c in amounts}
    return placed.join(F.broadcast(before), [group, "part"]).select(
        *counts.columns, *[(F.col(f"before_{c}") + up_to_here(c, smaller)).alias(n) for c, n in names.items()])


def exact_percentiles(df: DataFrame, cols: list[str], q: float, name_col: str = "column",
                      value_name: str = "percentile") -> DataFrame:
    """Linear-interpolated percentile at position q * (n - 1) of each column's non-null values."""
    values = _long(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), "x", "name")
    counts = values.where("x is not null").groupBy("name", "x").agg(F.count("*").alias("c")).checkpoint()
    position = q * (F.sum("c") - 1)
    places = counts.groupBy("name").agg(F.floor(position).alias("low"), F.ceil(position).alias("high"),
                                        (position - F.floor(position)).alias("share"))

    def at(place: str):
        return F.max(F.when((F.col("below") <= F.col(place)) & (F.col(place) < F.col("below") + F.col("c")), F.col("x")))

    found = rows_below(counts, "name", "x").join(F.broadcast(places), "name").groupBy("name", "share").agg(
        at("low").alias("a"), at("high").alias("b"))
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "name string")
    return names.join(F.broadcast(found), "name", "left").select(
        F.col("name").alias(name_col),
        F.when(F.col("a") == F.col("b"), F.col("a")).otherwise(F.col("a") + (F.col("b") - F.col("a")) * F.col("share"))
        .alias(value_name))


def approx_percentiles(df: DataFrame, cols: list[str], q: float, accuracy: int = 10000,
                       name_col: str = "column", value_name: str = "percentile") -> DataFrame:
    """A value of each column whose rank is within n / accuracy of q * n."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), q, accuracy).alias(c) for c in cols])
    return _long(row, value_name, name_col)


def exact_medians(df: DataFrame, cols: list[str]) -> DataFrame:
    """(feature, median): the exact interpolated median of each column's non-null values."""
    return exact_percentiles(df, cols, 0.5, "feature", "median")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c) for c in cols])
    return _long(row, "median", "feature")


def population_shift(before: DataFrame, after: DataFrame, cols: list[str], bins: int = 10) -> DataFrame:
    """(feature, n_before, n_after, psi): the population stability index of each column between two tables.

    Bins are cut at the quantiles of ``before``; a share counts as at least 0.0001. Nulls and NaN are left out, and
    psi is null where a side has no values. Each table is reduced to its distinct values first."""
    def counted(df: DataFrame) -> DataFrame:
        values = _long(df.select(*[F.col(c).cast("double").alias(c) for c in cols]), "x", "feature")
        return values.where("x is not null and not isnan(x)").groupBy("feature", "x").agg(F.count("*").alias("c")).checkpoint()

    old, new = counted(before), counted(after)
    sizes = old.groupBy("feature").agg(F.sum("c").alias("n"))
    upto = F.col("below") + F.col("c")
    cuts = rows_below(old, "feature", "x").join(F.broadcast(sizes), "feature").groupBy("feature").agg(
        F.array(*[F.min(F.when(upto * bins >= F.col("n") * i, F.col("x"))) for i in range(1, bins)]).alias("cuts"))
    sides = old.select("*", F.lit(1).alias("old")).unionByName(new.select("*", F.lit(0).alias("old")))
    bin_no = F.size(F.filter("cuts", lambda cut: cut < F.col("x")))
    binned = sides.join(F.broadcast(cuts), "feature", "left").groupBy("feature", bin_no.alias("bin")).agg(
        F.sum(F.col("c") * F.col("old")).alias("a"), F.sum(F.col("c") * (1 - F.col("old"))).alias("b"))
    found = binned.groupBy("feature").agg(F.sum("a").alias("n_before"), F.sum("b").alias("n_after"),
                                          F.collect_list(F.struct("bin", "a", "b")).alias("bins"))  # one entry per bin

    def term(i: int) -> Column:
        held = F.get(F.filter("bins", lambda b: b["bin"] == i), 0)
        t, r = (F.greatest(F.coalesce(held[side], F.lit(0)) / F.col(n), F.lit(0.0001)) for side, n in (("a", "n_before"), ("b", "n_after")))
        return (r - t) * F.ln(r / t)

    psi = F.when((F.col("n_before") > 0) & (F.col("n_after") > 0), sum((term(i) for i in range(1, bins)), term(0)))
    names = before.sparkSession.createDataFrame([(c,) for c in cols], "feature string")
    return names.join(F.broadcast(found), "feature", "left").select(
        "feature", *[F.coalesce(n, F.lit(0)).cast("bigint").alias(n) for n in ("n_before", "n_after")], psi.alias("psi"))


def coverage_profile(df: DataFrame, cols: list[str], pairs: dict[str, str]) -> DataFrame:
    """Per column: total rows, non-null count and, for ``pairs`` (value -> label),
    the rows having both or neither. One aggregation pass over the table."""
    aggs = [F.count("*").alias("__rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"n{i}"))
        if c in pairs:
            a, b = F.col(c), F.col(pairs[c])
            aggs.append(F.count_if(a.isNotNull() & b.isNotNull()).alias(f"w{i}"))
            aggs.append(F.count_if(a.isNull() & b.isNull()).alias(f"z{i}"))
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        w = F.col(f"w{i}") if c in pairs else F.lit(None).cast("bigint")
        z = F.col(f"z{i}") if c in pairs else F.lit(None).cast("bigint")
        structs.append(F.struct(F.lit(c).alias("column"), F.col("__rows").alias("rows"),
                                F.col(f"n{i}").alias("non_null"), w.alias("with_label"), z.alias("neither")))
    return row.select(F.inline(F.array(*structs)))


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram with density of each column's non-null values.

    Bounds come from one aggregate row (min, max, count per column), joined back on
    the column name, so the binning pass is a narrow projection and a count.
    The maximum falls in the last bin; a constant column has width 0, every value in
    bin 0 and null density. All bins are listed, empty ones with count 0.
    """
    stats = df.agg(*[F.struct(F.min(c).cast("double").alias("lo"), F.max(c).cast("double").alias("hi"),
                              F.count(c).alias("n")).alias(c) for c in cols])
    stats = stats.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c + ".*")) for c in cols])))
    stats = stats.where(F.col("n") > 0).withColumn("width", (F.col("hi") - F.col("lo")) / bins)
    values = df.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("x"))
                                           for c in cols])).alias("v")).select("v.*").where(F.col("x").isNotNull())
    lo, width = F.col("lo"), F.col("width")
    guess = F.floor((F.col("x") - lo) / width).cast("int")
    fixed = (F.when(F.col("x") < lo + guess * width, guess - 1)
             .when(F.col("x") >= lo + (guess + 1) * width, guess + 1).otherwise(guess))
    b = F.when(width == 0, F.lit(0)).otherwise(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)))
    counts = values.join(F.broadcast(stats), "column").groupBy("column", b.alias("bin")).agg(
        F.count("*").alias("count"))
    grid = stats.select("column", "lo", "width", "n", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = grid.join(counts, ["column", "bin"], "left").withColumn("count", F.coalesce("count", F.lit(0)))
    return out.select(
        "column", F.col("bin").cast("int").alias("bin"),
        (lo + F.col("bin") * width).alias("lower"), (lo + (F.col("bin") + 1) * width).alias("upper"),
        F.col("count").cast("bigint").alias("count"),
        F.when(width > 0, F.col("count") / (F.col("n") * width)).alias("density"),
    )


ROWS_AT_ONCE = 1024  # whose ranks are multiplied in one step
BLOCK_ROWS = 8 * ROWS_AT_ONCE  # that share one list of the ranks of their values


def _joint_counts(df: DataFrame, cols: list[str]) -> np.ndarray:
    """How many rows hold both of two columns, for every two, from the counts of each pattern of nulls."""
    held = F.array_compact(F.array(*[F.when(F.col(c).isNotNull(), F.lit(i)) for i, c in enumerate(cols)]))
    patterns = df.groupBy(held.alias("held")).agg(F.count("*").alias("n"))
    both = patterns.select("n", "held", F.explode("held").alias("i")).select("n", "i", F.explode("held").alias("j"))
    counts = np.zeros((len(cols), len(cols)), np.int64)
    for r in both.groupBy("i", "j").agg(F.sum("n").alias("n")).collect():
        counts[r.i, r.j] = r.n
    return counts


def _values_by_block(rows: DataFrame, entries: Column) -> DataFrame:
    """Rows (held_in, i, x): each distinct value of each column in a block of rows.

    Rows that are partitioned by block are not moved again.
    """
    return rows.select(F.col("block").alias("held_in"), entries).where("x is not null").distinct()


def _rank_products(counts: np.ndarray, kind: list[int]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Sums of products of centred ranks over a block of rows (c0, c1, ...), given the ranks (i, x, r0, r1, ...) of its values."""
    first, second = np.triu_indices(len(kind), 1)

    def products(rows: pa.Table, ranked: pa.Table) -> pa.Table:
        ranked = ranked.take(np.lexsort((ranked["x"].to_numpy(), ranked["i"].to_numpy())))
        x, starts = ranked["x"].to_numpy(), np.searchsorted(ranked["i"].to_numpy(), range(len(kind) + 1))
        known = np.column_stack([ranked[f"r{k}"].to_numpy() for k in range(max(kind) + 1)])
        squares, across = np.zeros((2, len(kind), len(kind)))
        for start in range(0, rows.num_rows, ROWS_AT_ONCE):
            some = rows.slice(start, ROWS_AT_ONCE)
            ranks = np.zeros((some.num_rows, len(kind), max(kind) + 1))
            held = np.zeros((some.num_rows, len(kind)))
            for i in range(len(kind)):
                column, own = some[f"c{i}"], slice(starts[i], starts[i + 1])
                here = column.is_valid().to_numpy()
                ranks[here, i] = known[own][np.searchsorted(x[own], column.drop_null().to_numpy())]
                held[here, i] = 1
            # [row, i, j]: the rank of the row's value of i among the rows that hold i and j; 0 unless this row does.
            centred = (ranks[:, :, kind] - (counts + 1) / 2) * held[:, :, None] * held[:, None, :]
            squares += np.square(centred).sum(axis=0)
            across += (centred * centred.transpose(0, 2, 1)).sum(axis=0)
        return pa.table({"i": first.astype(np.int32), "j": second.astype(np.int32), "sab": across[first, second],
                         "saa": squares[first, second], "sbb": squares[second, first]})

    return products


def spearman_pairs(df: DataFrame, cols: list[str], strong: float = 0.7) -> DataFrame:
    """Spearman correlation of every column pair on the rows where both are present.

    A value has one mid-rank for each kind of column that may be null beside it: columns that are null in the same
    rows are of one kind. These ranks come from cumulative counts of the distinct values of each column. Each block of
    rows gets the ranks of a value once, however many of its rows hold it, and sums up the products of all pairs.
    rho is the Pearson correlation of the centred ranks (the mean mid-rank is (n + 1) / 2).
    """
    values = df.select(*[F.col(c).cast("double").alias(f"c{i}") for i, c in enumerate(cols)])
    block = F.floor(F.monotonically_increasing_id() / BLOCK_ROWS).alias("block")
    rows = values.select("*", block).checkpoint()  # read more than once, with the same blocks
    both = _joint_counts(rows, values.columns)
    alike = [next(j for j in range(i + 1) if both[i, i] == both[j, j] == both[i, j]) for i in range(len(cols))]
    samples = sorted(set(alike))  # one column of each kind
    kind = [samples.index(j) for j in alike]
    present = F.array(*[F.col(f"c{j}").isNotNull().cast("int") for j in samples]).alias("present")
    entries = F.stack(F.lit(len(cols)), *[e for i in range(len(cols)) for e in (F.lit(i), F.col(f"c{i}"))]).alias("i", "x")
    counts = rows.select(present, entries).where("x is not null").groupBy("i", "x").agg(
        *[F.sum(F.get("present", F.lit(k))).alias(f"n{k}") for k in range(len(samples))])
    ranked = rows_below(counts.checkpoint(), "i", "x", [f"n{k}" for k in range(len(samples))]).select(
        "i", "x", *[(F.col(f"below_n{k}") + (F.col(f"n{k}") + 1) / 2).alias(f"r{k}") for k in range(len(samples))]).checkpoint()
    by_block = rows.repartition("block")
    ranks = _values_by_block(by_block, entries).join(ranked, ["i", "x"])
    sums = by_block.groupBy("block").cogroup(ranks.groupBy("held_in")).applyInArrow(
        _rank_products(both, kind), "i int, j int, sab double, saa double, sbb double")
    moments = sums.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in ("sab", "saa", "sbb")])
    rho = F.when((F.col("n") >= 2) & (F.col("saa") > 0) & (F.col("sbb") > 0),
                 F.col("sab") / F.sqrt(F.col("saa") * F.col("sbb")))
    names = df.sparkSession.createDataFrame(
        [(i, j, cols[i], cols[j], int(both[i, j])) for i, j in itertools.combinations(range(len(cols)), 2)],
        "i int, j int, col_a string, col_b string, n bigint")
    return F.broadcast(names).join(moments, ["i", "j"], "left").select(
        "col_a", "col_b", "n", rho.alias("rho"), F.coalesce(F.abs(rho) > strong, F.lit(False)).alias("strong"))
