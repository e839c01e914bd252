"""Place keys: coordinates rounded half up to four decimal places."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

GEO_KEY_PLACES = 4


def geo_key(col: Column | str, places: int = GEO_KEY_PLACES) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c.cast("double"), places)


def parse_coordinate(text: Column | str) -> Column:
    """Decimal text to double; null or unparsable text gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return c.try_cast("double")
