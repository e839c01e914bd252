"""Serving views kept as "latest row per key" over idempotent batch folders.

Layout under a view folder:

    batches/batch_id=<id>/     rows of one micro-batch (or training run), one per key
    snapshots/upto=<id>/       the whole view as of batch <id>, written by ``compact_view``

Each micro-batch reduces its rows to one per key and overwrites its own batch folder,
so replaying a batch changes nothing. Reading the view takes the newest row per key
over the newest snapshot and the batches after it (partition pruning skips the rest);
the ordering is an explicit total order, so the result does not depend on batch sizes
or arrival. Compaction only writes new folders, never one that is being read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the row greatest in ``order`` (a partial-aggregation friendly max_by)."""
    values = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    best = F.max_by(F.struct(*values), F.struct(*order_cols))
    return df.groupBy(*keys).agg(best.alias("_v")).select(*keys, *[F.col("_v." + v).alias(v) for v in values])


def write_view_batch(df: DataFrame, view_path: str, batch_id: int | str, keys: list[str],
                     order: list[Column | str]) -> None:
    """Reduce a batch to one row per key and (over)write it as batch ``batch_id``."""
    reduced = latest_per_key(df, keys, order)
    reduced.write.mode("overwrite").parquet(f"{view_path.rstrip('/')}/batches/batch_id={batch_id}")


def _newest_snapshot(spark: SparkSession, view_path: str):
    try:
        snaps = spark.read.parquet(f"{view_path.rstrip('/')}/snapshots")
    except AnalysisException:
        return None
    return snaps.agg(F.max("upto")).first()[0]


def _view_rows(spark: SparkSession, view_path: str, columns: list[str]) -> tuple[DataFrame, object]:
    base = view_path.rstrip("/")
    upto = _newest_snapshot(spark, base)
    batches = spark.read.parquet(f"{base}/batches")
    if upto is None:
        return batches.select(*columns), batches.agg(F.max("batch_id")).first()[0]
    recent = batches.where(F.col("batch_id") > F.lit(upto)).select(*columns)
    snapshot = spark.read.parquet(f"{base}/snapshots/upto={upto}").select(*columns)
    newest = batches.agg(F.max("batch_id")).first()[0]
    return snapshot.unionByName(recent), newest


def read_view(spark: SparkSession, view_path: str, keys: list[str], order: list[Column | str],
              columns: list[str], schema: str | None = None) -> DataFrame:
    """The view: newest row per key over the newest snapshot and the batches after it.

    A view nothing has been written to yet reads as empty when ``schema`` (DDL) is given.
    """
    try:
        rows, _ = _view_rows(spark, view_path, columns)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).select(*columns)
    return latest_per_key(rows, keys, order).select(*columns)


def compact_view(spark: SparkSession, view_path: str, keys: list[str], order: list[Column | str],
                 columns: list[str]) -> object:
    """Write the current view as a snapshot up to the newest batch; returns that batch id.

    Later reads start from this snapshot and skip the batch folders it covers.
    """
    rows, newest = _view_rows(spark, view_path, columns)
    view = latest_per_key(rows, keys, order).select(*columns)
    view.write.mode("overwrite").parquet(f"{view_path.rstrip('/')}/snapshots/upto={newest}")
    return newest
