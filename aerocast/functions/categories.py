"""Air-quality categories of a reading and severity colours of a station."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OUT_OF_RANGE = 8

# Upper bounds of categories 1, 2, ... per pollutant. A range starts just above the
# previous bound (above 0 for category 1) and includes its own bound, except a bound
# given as ("<", x), which excludes x. O3 category 5 is everything above 208.82.
CATEGORY_BOUNDS = {
    "PM10": [55, 155, 255, 355, 425, 505, ("<", 604)],
    "PM25": [12.1, 35.5, 55.5, 150.5, 250.5, 350.5, ("<", 500.4)],
    "O3": [108.53, 139.87, 169.42, ("<", 208.82), (">", 208.82)],
    "NO2": [101.52, 189.88, 678.68, 1222, 2350, 3102, ("<", 3852.12)],
}

# Severity colours of a station's highest forecast: (exclusive upper bound, colour).
SEVERITY_BOUNDS = [(15, "green"), (30, "yellow"), (45, "orange"), (60, "red")]
SEVERITY_TOP = "brown"


def _pollutant_category(value: Column, bounds: list) -> Column:
    expr = None
    lower = 0.0
    for category, bound in enumerate(bounds, start=1):
        if isinstance(bound, tuple) and bound[0] == ">":
            cond = value > bound[1]
        elif isinstance(bound, tuple):
            cond = (value > lower) & (value < bound[1])
            lower = bound[1]
        else:
            cond = (value > lower) & (value <= bound)
            lower = bound
        expr = F.when(cond, F.lit(category)) if expr is None else expr.when(cond, F.lit(category))
    return expr


def air_quality_category(pollutant: Column, value: Column) -> Column:
    """Category 1-7 from the breakpoints above; anything else (0, NaN, null, too high) is 8."""
    v = F.when(~F.isnan(value), value)
    expr = None
    for code, bounds in CATEGORY_BOUNDS.items():
        branch = _pollutant_category(v, bounds)
        expr = F.when(pollutant == code, branch) if expr is None else expr.when(pollutant == code, branch)
    return F.coalesce(expr, F.lit(OUT_OF_RANGE))


def severity(worst: Column) -> Column:
    """Colour of the highest forecast; null when the station has no forecast."""
    expr = None
    for bound, colour in SEVERITY_BOUNDS:
        expr = F.when(worst < bound, F.lit(colour)) if expr is None else expr.when(worst < bound, F.lit(colour))
    return expr.when(worst >= SEVERITY_BOUNDS[-1][0], F.lit(SEVERITY_TOP))
