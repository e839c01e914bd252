"""Time handling: wall-clock text to UTC, hour snapping and calendar features.

All functions assume a UTC session time zone (``spark.sql.session.timeZone=UTC``);
every job entry point sets it, because local-time conversion is only exact then.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

READING_FORMAT = "yyyy-MM-dd HH:mm:ss"
FEED_ZONE = "Europe/Warsaw"
SHEET_OFFSET_HOURS = 1  # hourly sheets are written in fixed UTC+01:00


def parse_wall_clock(text: Column | str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' text as a naive wall-clock instant; bad text gives null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.try_to_timestamp(c, F.lit(READING_FORMAT))


def wall_clock_to_utc(text: Column | str, zone: str = FEED_ZONE) -> Column:
    """Read wall-clock text in ``zone`` as a UTC timestamp.

    Null for unparsable text and for local times that do not exist in the zone
    (the spring clock change), detected by converting back and comparing.
    """
    wall = parse_wall_clock(text)
    utc = F.to_utc_timestamp(wall, zone)
    return F.when(F.from_utc_timestamp(utc, zone) == wall, utc)


def snap_to_hour(ts: Column) -> Column:
    """Round to the nearest hour ignoring seconds: minutes 0-30 down, 31-59 up (23:31 -> next day)."""
    return F.date_trunc("hour", F.date_trunc("minute", ts) + F.expr("INTERVAL 29 MINUTES"))


def sheet_hour_utc(text: Column | str) -> Column:
    """Hour of a sheet data row: snapped, then shifted from fixed +01:00 to UTC."""
    return snap_to_hour(parse_wall_clock(text)) - F.make_dt_interval(F.lit(0), F.lit(SHEET_OFFSET_HOURS))


def is_reading_time(text: Column | str) -> Column:
    """True when the text parses as 'yyyy-MM-dd HH:mm:ss' (false, never null, otherwise)."""
    return F.coalesce(parse_wall_clock(text).isNotNull(), F.lit(False))


def local_calendar(ts_utc: Column, zone: str = FEED_ZONE) -> dict[str, Column]:
    """Month, hour and weekday (Monday 0 .. Sunday 6) of a UTC instant seen in ``zone``."""
    local = F.from_utc_timestamp(ts_utc, zone)
    return {"month": F.month(local), "hour": F.hour(local), "weekday": F.weekday(local)}


def wall_calendar(text: Column | str) -> dict[str, Column]:
    """Month, hour and weekday (Monday 0) of wall-clock text, as written."""
    wall = parse_wall_clock(text)
    return {"month": F.month(wall), "hour": F.hour(wall), "weekday": F.weekday(wall)}


def floor_to_hour_epoch(epoch_seconds: Column) -> Column:
    """UTC hour that contains an epoch-seconds instant."""
    return F.date_trunc("hour", F.timestamp_seconds(epoch_seconds))
