"""Forecast error measures: relative error and level bands of the prediction."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAND_LOW = 25.0
BAND_HIGH = 50.0
BANDS = [0, 1, 2]

# Display labels of the level bands; the top band includes 50.
BAND_LABELS = {0: "<25", 1: "25-50", 2: ">50"}


def relative_error(prediction: Column, label: Column) -> Column:
    """|prediction - label| / |label|; null when the label is 0 or either side is null."""
    return F.abs(F.try_divide(prediction - label, label))


def level_band(prediction: Column, low: float = BAND_LOW, high: float = BAND_HIGH) -> Column:
    """0 below ``low``, 1 below ``high``, 2 from ``high`` up; null prediction gives null."""
    return (
        F.when(prediction < low, F.lit(0))
        .when(prediction < high, F.lit(1))
        .when(prediction >= high, F.lit(2))
    )


def band_label(band: Column) -> Column:
    expr = None
    for b, text in BAND_LABELS.items():
        expr = (F.when(band == b, F.lit(text)) if expr is None else expr.when(band == b, F.lit(text)))
    return expr


def percent_text(mre: Column) -> Column:
    """Error as a percentage, rounded half up to two places, written like '20.77%'."""
    pct = F.round(mre * 100, 2)
    return F.when(mre.isNotNull(), F.concat(F.format_string("%.2f", pct), F.lit("%")))
