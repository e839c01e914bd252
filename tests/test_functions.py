"""Boundary cases of the column expressions, on rows built here."""

from __future__ import annotations

import datetime as dt

import pytest

from pyspark.sql import functions as F

from aerocast.functions.categories import air_quality_category, severity
from aerocast.functions.errors import band_label, level_band, percent_text, relative_error
from aerocast.functions.geo import geo_key
from aerocast.functions.pollutants import canonical_pollutant
from aerocast.functions.timeparse import local_calendar, sheet_hour_utc, snap_to_hour, wall_clock_to_utc
from aerocast.sources.sheets import parse_cell


def test_pollutant_spellings_share_one_code(spark):
    df = spark.createDataFrame([("PM2.5",), ("PM25",), ("pm25",), ("no2",)], "p string")
    assert [r[0] for r in df.select(canonical_pollutant("p")).collect()] == ["PM25", "PM25", "PM25", "NO2"]


def test_snap_to_hour_rounds_half_hour_down_and_rolls_over_midnight(spark):
    df = spark.createDataFrame([("2023-12-18 23:30:59",), ("2023-12-18 23:31:00",), ("2023-12-18 00:59:59",)], "t string")
    got = [r[0] for r in df.select(snap_to_hour(F.to_timestamp("t"))).collect()]
    assert got == [dt.datetime(2023, 12, 18, 23), dt.datetime(2023, 12, 19, 0), dt.datetime(2023, 12, 18, 1)]


def test_local_times_convert_to_utc_by_zone(spark):
    df = spark.createDataFrame([("2023-07-01 12:00:00",), ("2024-03-31 02:30:00",), ("bad",)], "t string")
    warsaw = [r[0] for r in df.select(wall_clock_to_utc("t")).collect()]
    # summer time is UTC+2; 02:30 on the spring change does not exist
    assert warsaw == [dt.datetime(2023, 7, 1, 10), None, None]
    sheet = df.limit(1).select(sheet_hour_utc("t")).first()[0]
    assert sheet == dt.datetime(2023, 7, 1, 11)


def test_calendar_features_use_local_time_monday_zero(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 1, 16, 12),)], "ts timestamp")  # 13:00 in Warsaw
    cal = local_calendar(F.col("ts"))
    row = df.select(cal["month"], cal["hour"], cal["weekday"]).first()
    assert tuple(row) == (1, 13, 0)


def test_relative_error_and_bands(spark):
    df = spark.createDataFrame([(12.0, 10.0), (12.0, 0.0), (None, 3.0)], "p double, l double")
    got = [r[0] for r in df.select(relative_error(F.col("p"), F.col("l"))).collect()]
    assert got[0] == pytest.approx(0.2) and got[1:] == [None, None]
    b = spark.createDataFrame([(24.99,), (25.0,), (49.99,), (50.0,), (None,)], "p double")
    assert [r[0] for r in b.select(level_band(F.col("p"))).collect()] == [0, 1, 1, 2, None]


def test_error_report_formatting(spark):
    df = spark.createDataFrame([(0, 0.20765), (1, 0.1), (2, None)], "band int, mre double")
    rows = df.select(band_label(F.col("band")), percent_text(F.col("mre"))).collect()
    assert [tuple(r) for r in rows] == [("<25", "20.77%"), ("25-50", "10.00%"), (">50", None)]


def test_air_quality_category_breakpoints(spark):
    rows = [("PM10", 0.0), ("PM10", 55.0), ("PM10", 55.1), ("PM10", 604.0), ("PM10", 603.9),
            ("O3", 108.4), ("O3", 208.82), ("O3", 209.0), ("O3", None), ("O3", float("nan")),
            ("PM25", 12.1), ("PM25", 12.11), ("NO2", 3852.12), ("NO2", 101.52), ("SO2", 5.0)]
    df = spark.createDataFrame(rows, "p string, v double")
    got = [r[0] for r in df.select(air_quality_category(F.col("p"), F.col("v"))).collect()]
    assert got == [8, 1, 2, 8, 7, 1, 8, 5, 8, 8, 1, 2, 8, 1, 8]


def test_station_severity_colours(spark):
    df = spark.createDataFrame([(14.9,), (15.0,), (30.0,), (45.0,), (60.0,), (None,)], "w double")
    got = [r[0] for r in df.select(severity(F.col("w"))).collect()]
    assert got == ["green", "yellow", "orange", "red", "brown", None]


def test_sheet_cells_parse_decimal_comma(spark):
    df = spark.createDataFrame([("1,5",), ("2.5",), ("n/a",), ("",), (" 3 ",), (None,)], "c string")
    assert [r[0] for r in df.select(parse_cell(F.col("c"))).collect()] == [1.5, 2.5, None, None, 3.0, None]


def test_geo_key_rounds_half_up(spark):
    df = spark.createDataFrame([(52.65775,), (1.00005,), (None,)], "x double")
    assert [r[0] for r in df.select(geo_key("x")).collect()] == [52.6578, 1.0001, None]


def test_time_rules_match_plain_python_on_random_times(spark):
    import random
    from zoneinfo import ZoneInfo

    rng = random.Random(7)
    start = dt.datetime(2023, 1, 1)
    texts = [(start + dt.timedelta(seconds=rng.randrange(0, 2 * 365 * 86400))).strftime("%Y-%m-%d %H:%M:%S")
             for _ in range(300)]
    texts += ["2024-03-31 02:15:00", "2023-10-29 02:30:00", "2023-12-31 23:45:10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select("t", sheet_hour_utc("t").alias("sheet"), wall_clock_to_utc("t").alias("feed")).collect()
    zone = ZoneInfo("Europe/Warsaw")
    for row in got:
        wall = dt.datetime.strptime(row["t"], "%Y-%m-%d %H:%M:%S")
        minute = wall.replace(second=0)
        snapped = minute.replace(minute=0) + (dt.timedelta(hours=1) if minute.minute > 30 else dt.timedelta(0))
        assert row["sheet"] == snapped - dt.timedelta(hours=1)
        local = wall.replace(tzinfo=zone)
        utc = local.astimezone(dt.timezone.utc).replace(tzinfo=None)
        exists = utc.replace(tzinfo=dt.timezone.utc).astimezone(zone).replace(tzinfo=None) == wall
        if exists:
            assert row["feed"] is not None
            assert row["feed"] in (utc, (wall.replace(tzinfo=zone, fold=1)).astimezone(dt.timezone.utc).replace(tzinfo=None))
        else:
            assert row["feed"] is None
