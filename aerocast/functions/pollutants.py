"""Pollutant spellings and the canonical code used throughout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The four pollutants that get a next-hour model, in feature/report order.
FORECAST_POLLUTANTS = ["NO2", "O3", "PM10", "PM25"]

# Grid columns of the international measurements feed, in display order.
GRID_PARAMETERS = ["pm25", "pm10", "o3", "no2", "so2", "co", "bc"]


def canonical_pollutant(col: Column | str, trim: bool = False) -> Column:
    """Upper-case a pollutant spelling and drop '.', so PM2.5, PM25 and pm25 all read PM25."""
    c = F.col(col) if isinstance(col, str) else col
    if trim:
        c = F.trim(c)
    return F.replace(F.upper(c), F.lit("."), F.lit(""))


def grid_parameter(col: Column | str) -> Column:
    """Lower-case a parameter and drop '.', the spelling of the measurement grid columns."""
    c = F.col(col) if isinstance(col, str) else col
    return F.replace(F.lower(c), F.lit("."), F.lit(""))


def display_name(code: Column) -> Column:
    """Display name of a canonical code: PM2.5 for PM25, the code itself otherwise."""
    return F.when(code == "PM25", F.lit("PM2.5")).otherwise(code)
