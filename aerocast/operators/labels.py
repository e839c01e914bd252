"""Next-hour labels: pair each hourly row with the row of the same series one horizon later."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_label(df: DataFrame, keys: list[str], time_col: str, value_cols: list[str],
                 horizon_seconds: int = 3600, how: str = "left",
                 present_suffix: str = "_present", future_suffix: str = "_future") -> DataFrame:
    """Add, for every value column, the value of the same ``keys`` at ``time + horizon``.

    ``df`` must hold one row per (keys, time), as after an hourly aggregation. The
    match is exact, so a gap is never bridged: 10:00, 11:00 and 13:00 give a label at
    10:00 only; a negative horizon labels with the past. The lookup is a range frame
    of exactly [horizon, horizon] seconds over each series: one shuffle by series and
    no second evaluation of the input. A series holds one row per hour, so its
    partition is bounded by the covered time span, whatever the volume of raw rows.
    ``how="inner"`` keeps only rows whose partner row exists.
    """
    t = F.unix_micros(F.col(time_col).cast("timestamp"))
    h = int(horizon_seconds) * 1_000_000
    frame = Window.partitionBy(*keys).orderBy(t).rangeBetween(h, h)
    out = df.select(
        *[F.col(c).alias(c + present_suffix) if c in value_cols and present_suffix else F.col(c) for c in df.columns],
        *[F.max(F.col(c)).over(frame).alias(c + future_suffix) for c in value_cols],
        F.count(F.lit(1)).over(frame).alias("__partner"),
    )
    if how == "inner":
        out = out.where(F.col("__partner") > 0)
    return out.drop("__partner")
