"""Per-series reductions of measurement feeds: one row per time, latest rows, trailing means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def present_first(value: Column) -> Column:
    """Ordering key that ranks a present value above a missing one, then by the value."""
    return F.struct(value.isNotNull(), F.coalesce(value, F.lit(float("-inf"))))


def dedupe_by_time(df: DataFrame, keys: list[str], time_col: str = "date") -> DataFrame:
    """One row per (keys, time): the greatest non-null value, its unit, and the copies count."""
    best = F.max_by(F.struct("value", "unit"),
                    F.struct(present_first(F.col("value")), F.col("unit")))
    return (
        df.groupBy(*keys, time_col)
        .agg(best.alias("b"), F.count("*").alias("copies"))
        .select(*keys, time_col, "b.value", "b.unit", "copies")
    )


def latest_per_key(df: DataFrame, keys: list[str], time_col: str = "date") -> DataFrame:
    """Per key, the newest time and the greatest non-null value at that time, with its unit."""
    order = F.struct(F.col(time_col), present_first(F.col("value")), F.col("unit"))
    best = F.max_by(F.struct(time_col, "value", "unit"), order)
    return df.groupBy(*keys).agg(best.alias("b")).select(
        *keys, F.col(f"b.{time_col}").alias(time_col), "b.value", "b.unit")


def trailing_mean(value: Column, keys: list[str], time_col: str, rows: int) -> Column:
    """Mean of the non-null values among a row and the ``rows - 1`` rows before it by time.

    A null takes a slot but not the divisor. The series is partitioned by its keys
    (a location and pollutant), whose length is bounded by its time span.
    """
    w = Window.partitionBy(*keys).orderBy(time_col).rowsBetween(-(rows - 1), 0)
    return F.avg(value).over(w)


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` with each row's position from 1 in the total ``order``.

    Rows are sorted in ranges side by side and counted within their range; only the sizes of the
    ranges are summed in one place. The sorted rows are checkpointed, so both counts see the same ranges.
    """
    row = F.monotonically_increasing_id()  # the range in the upper bits, the place in it in the lower 33
    placed = df.orderBy(*order).select("*", row.alias("_row")).checkpoint()
    placed = placed.withColumn("_range", F.shiftright("_row", 33))
    before = F.sum("_n").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1))
    starts = placed.groupBy("_range").agg(F.count("*").alias("_n")).select(
        "_range", F.coalesce(before, F.lit(0)).alias("_before"))
    position = F.col("_before") + F.col("_row").bitwiseAND(F.lit(2**33 - 1)) + 1
    return placed.join(starts, "_range").select(*df.columns, position.alias(name))
