"""Seeded, partitioning-independent row selection.

Each row gets a uniform number in [0, 1) from a hash of its key columns and the
seed, so the choice depends only on the row's keys and the seed, never on
partitioning, row order or values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SCALE = 1 << 53


def key_uniform(keys: list[str], seed: int) -> Column:
    """Uniform number in [0, 1) from a 64-bit hash of the keys and the seed."""
    h = F.xxhash64(F.lit(seed).cast("bigint"), *[F.col(k) for k in keys])
    return F.pmod(h, F.lit(_SCALE)).cast("double") / float(_SCALE)


def split_train_test(df: DataFrame, keys: list[str], fraction: float = 0.7, seed: int = 42) -> DataFrame:
    """Add ``is_test``: true for about 1 - fraction of the rows, fixed by keys and seed."""
    return df.withColumn("is_test", key_uniform(keys, seed) >= fraction)


def sample_rows(df: DataFrame, keys: list[str], n: int, seed: int = 42) -> DataFrame:
    """Exactly min(n, rows) distinct rows, the same for the same seed under any partitioning.

    A top-n by hash: each task keeps its n smallest hashes, then one merge (Spark's
    take-ordered plan), so no full sort of the table is needed.
    """
    u = key_uniform(keys, seed)
    return df.withColumn("__u", u).orderBy("__u", *keys).limit(n).drop("__u")
