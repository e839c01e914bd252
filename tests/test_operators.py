"""Boundary cases of the table operators and plans, on small rows built here."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerocast.operators import sampling, stats
from aerocast.operators.labels import attach_label
from aerocast.plans import archive as archive_plans
from aerocast.plans import feed_health, models, reports
from aerocast.sources import registry, sheets
from aerocast.sources.archive import recent_archive
from aerocast.streaming.views import latest_per_key


def H(h, day=16):
    return dt.datetime(2023, 1, day, h)


def test_next_hour_label_never_bridges_a_gap(spark):
    df = spark.createDataFrame([("s", H(10), 1.0), ("s", H(11), 2.0), ("s", H(13), 4.0)], "k string, t timestamp, v double")
    fwd = {r["t"]: r["v_future"] for r in attach_label(df, ["k"], "t", ["v"], 3600).collect()}
    assert fwd == {H(10): 2.0, H(11): None, H(13): None}
    back = {r["t"]: r["v_future"] for r in attach_label(df, ["k"], "t", ["v"], -3600).collect()}
    assert back == {H(10): None, H(11): 1.0, H(13): None}


def test_error_by_band_fills_empty_band_with_mean_of_band_means(spark):
    pairs = spark.createDataFrame([("NO2", 0, 0.1), ("NO2", 0, 0.1), ("NO2", 0, 0.1), ("NO2", 1, 0.5)],
                                  "pollutant string, band int, error double")
    got = {r["band"]: (r["mre"], r["n"]) for r in archive_plans.error_by_band(pairs).collect()}
    assert got[0] == (pytest.approx(0.1), 3) and got[1] == (pytest.approx(0.5), 1)
    assert got[2] == (pytest.approx(0.3), 0)
    overall = archive_plans.error_overall(pairs).first()
    assert overall["mre"] == pytest.approx(0.2)


def test_medians_and_percentiles_skip_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,)], "x double")
    assert stats.exact_medians(df, ["x"]).first()["median"] == pytest.approx(2.5)
    assert stats.exact_percentiles(df, ["x"], 0.9).first()["percentile"] == pytest.approx(3.7)
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.exact_medians(empty, ["x"]).first()["median"] is None


def test_rows_below_match_sorted_values(spark):
    rng = random.Random(4)
    values = {g: [rng.choice([rng.gauss(0, 50), float(rng.randrange(9))]) for _ in range(n)]
              for g, n in (("wide", 900), ("few", 3), ("one", 1))}
    rows = spark.createDataFrame([(g, x) for g, xs in values.items() for x in xs], "g string, x double")
    counts = rows.groupBy("g", "x").agg(F.count("*").alias("c"))
    got = stats.rows_below(counts, "g", "x").collect()
    assert len(got) == sum(len(set(xs)) for xs in values.values())
    for r in got:
        assert r["below"] == sum(x < r["x"] for x in values[r["g"]])
    for q in (0.0, 0.37, 0.9, 1.0):
        found = stats.exact_percentiles(rows.where("g = 'wide'"), ["x"], q).first()["percentile"]
        assert found == pytest.approx(float(np.quantile(values["wide"], q)))


def test_approx_percentile_rank_bound(spark):
    df = spark.range(0, 20000).select((F.col("id") % 997 * 1.5).alias("x"))
    p = stats.approx_percentiles(df, ["x"], 0.9).first()["percentile"]
    n = 20000
    below = df.where(F.col("x") <= p).count()
    above = df.where(F.col("x") >= p).count()
    assert below >= 0.89 * n and above >= 0.09 * n


def test_histogram_puts_maximum_in_last_bin_and_handles_constant_columns(spark):
    df = spark.createDataFrame([(0.0, 5.0), (1.0, 5.0), (3.0, 5.0), (None, None)], "a double, b double")
    rows = {(r["column"], r["bin"]): r for r in stats.histogram(df, ["a", "b"], bins=3).collect()}
    assert [rows[("a", b)]["count"] for b in range(3)] == [1, 1, 1]
    assert rows[("a", 0)]["density"] == pytest.approx(1 / 3)
    assert rows[("b", 0)]["count"] == 3 and rows[("b", 0)]["density"] is None
    assert rows[("b", 1)]["count"] == 0


def test_spearman_with_ties_nulls_and_constant_columns(spark):
    rows = [(1.0, 2.0, 7.0), (2.0, 2.0, 7.0), (3.0, 5.0, 7.0), (4.0, None, 7.0), (None, 1.0, 7.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double")
    got = {(r["col_a"], r["col_b"]): r for r in stats.spearman_pairs(df, ["a", "b", "c"]).collect()}
    # pairwise-complete rows of a, b: (1,2), (2,2), (3,5); ranks a 1,2,3 and b 1.5,1.5,3
    assert got[("a", "b")]["n"] == 3 and got[("a", "b")]["rho"] == pytest.approx(0.8660254, rel=1e-6)
    assert got[("a", "b")]["strong"] is True
    assert got[("a", "c")]["rho"] is None and got[("a", "c")]["strong"] is False


def test_spearman_ranks_among_the_rows_that_hold_both(spark):
    rng = random.Random(5)
    rows = [tuple(None if rng.random() < gap else float(rng.randrange(40)) for gap in (0, 0, 0.3, 0.6)) for _ in range(2500)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double").repartition(3)
    table = pd.DataFrame(rows, columns=list("abcd"))
    got = {(r["col_a"], r["col_b"]): r for r in stats.spearman_pairs(df, list("abcd")).collect()}
    assert len(got) == 6
    for (a, b), r in got.items():
        both = table[[a, b]].dropna()
        assert r["n"] == len(both) and r["rho"] == pytest.approx(both[a].rank().corr(both[b].rank()), abs=1e-9)


def test_spearman_makes_no_row_for_each_pair_of_columns(spark, monkeypatch):
    stacked = []
    monkeypatch.setattr(stats.F, "stack", lambda n, *cells, stack=F.stack: stacked.append(len(cells) // 2) or stack(n, *cells))
    names = [f"c{i}" for i in range(12)]
    df = spark.range(50).select(*[F.pmod(F.xxhash64("id", F.lit(i)), F.lit(9)).cast("double").alias(c) for i, c in enumerate(names)])
    assert stats.spearman_pairs(df, names).count() == 66
    assert sum(stacked) <= len(names)


def test_spearman_ranks_a_value_once_for_each_block_of_rows(spark):
    rows = spark.range(4000).select((F.col("id") % 4).alias("block"), (F.floor(F.col("id") / 4) % 7).cast("double").alias("c0"),
                                    F.when(F.col("id") < 2000, 1.0).alias("c1"))
    entries = F.stack(F.lit(2), F.lit(0), F.col("c0"), F.lit(1), F.col("c1")).alias("i", "x")
    found = stats._values_by_block(rows.repartition("block"), entries)
    assert found.count() == 4 * (7 + 1)  # of 6,000 values that are not null
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1  # the rows move, their values don't


def test_spearman_tells_nan_from_null_and_takes_both_zeros_as_one(spark, monkeypatch):
    monkeypatch.setattr(stats, "BLOCK_ROWS", 3)
    nan = float("nan")
    rows = [(nan, 1.0), (None, 2.0), (0.0, 3.0), (-0.0, 3.0), (5.0, None), (nan, 0.5), (float("inf"), 7.0), (None, None), (2.0, -1.0)] * 2
    df = spark.createDataFrame(rows, "a double, b double").repartition(2)
    table = pd.DataFrame([(1e300 if a == float("inf") else 2e300 if a != a else a + 0.0, b) for a, b in rows if None not in (a, b)])
    got = stats.spearman_pairs(df, ["a", "b"]).first()
    assert got.n == len(table) == 12 and got.rho == pytest.approx(table[0].rank().corr(table[1].rank()), abs=1e-9)
    assert [r.rho for r in stats.spearman_pairs(df.filter("a is null"), ["a", "b"]).collect()] == [None]
    assert [r.n for r in stats.spearman_pairs(df.limit(0), ["a", "b"]).collect()] == [0]


def test_split_depends_only_on_keys_and_seed(spark):
    df = spark.range(0, 5000).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v"))
    a = {r["k"]: r["is_test"] for r in sampling.split_train_test(df, ["k"], 0.7, 7).collect()}
    b = {r["k"]: r["is_test"] for r in sampling.split_train_test(df.repartition(13), ["k"], 0.7, 7).collect()}
    assert a == b
    share = sum(a.values()) / len(a)
    assert abs(share - 0.3) <= 3 * (0.21 / len(a)) ** 0.5


def test_sample_is_exact_and_partitioning_independent(spark):
    df = spark.range(0, 3000).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("v"))
    a = sampling.sample_rows(df, ["k"], 100, 3).collect()
    b = sampling.sample_rows(df.repartition(7), ["k"], 100, 3).collect()
    assert len(a) == 100 and len({r["k"] for r in a}) == 100
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert len(sampling.sample_rows(df, ["k"], 5000, 3).collect()) == 3000


def test_alias_table_prefers_old_code(spark):
    reg = spark.createDataFrame([("A", None, 1.0, 1.0), ("B", "A", 2.0, 2.0), ("C", "X", 3.0, 3.0), ("D", "X", 4.0, 4.0)],
                                "station_code string, old_station_code string, lat double, lng double")
    got = {r["code"]: (r["station_code"], r["is_old"]) for r in registry.resolve_stations(reg).collect()}
    assert got == {"A": ("B", True), "B": ("B", False), "C": ("C", False), "D": ("D", False), "X": ("D", True)}


def _sheet_rows(layout):
    """Made-up sheet content written in one of the three header layouts."""
    data = [["2023-12-18 00:59:59", "1,5", "n/a"], ["2023-12-18 02:00:00", "2.5", ""]]
    if layout == "coded":
        head = [["Kod stacji", "S1", "S2"], ["Wskaźnik", "NO2", "NO2"], ["Czas uśredniania", "1g", "1g"]]
    elif layout == "numbered":
        head = [["Nr", "1", "2"], ["Kod stacji", "S1", "S2"], ["Wskaźnik", "NO2", "NO2"], ["Kod stanowiska", "a", "b"]]
    else:
        head = [["", "S1", "S2"], ["", "NO2", "NO2"], ["Czas pomiaru", "ug", "ug"]]
    return [(f"2023_NO2_1g_{layout}.xlsx", i, cells) for i, cells in enumerate(head + data)]


def test_three_sheet_layouts_give_the_same_rows(spark):
    results = []
    for layout in ("coded", "numbered", "unlabelled"):
        df = spark.createDataFrame(_sheet_rows(layout), "sheet string, row_no int, cells array<string>")
        rows = sheets.read_hourly_sheets(df).drop("sheet").collect()
        results.append(sorted(map(tuple, rows), key=repr))
    assert results[0] == results[1] == results[2]
    assert (("NO2", "S1", dt.datetime(2023, 12, 18, 0), 1.5)) in results[0]
    assert len(results[0]) == 4


def test_recent_archive_keeps_seven_days_before(spark):
    rows = [("parquet_data_2024-03-24-04-00-00", 1), ("parquet_data_2024-03-23-23-59-59", 2), ("junk", 3)]
    df = spark.createDataFrame(rows, "source_file string, v int")
    got = [r["v"] for r in recent_archive(df, "2024-03-31").collect()]
    assert got == [1]


def test_conflicting_readings_resolve_the_same_under_any_partitioning(spark):
    rows = [("1", 5, "NO2", "2024-03-30 10:00:00", v, 50.0, 19.0) for v in (3.0, None, 2.0)]
    df = spark.createDataFrame(rows, "station_id string, sensor_id long, sensor_param_code string, measurement_date string, "
                                     "measurement_value double, station_gegrLat double, station_gegrLon double")
    a = archive_plans.hourly_pollutant_pivot(df).collect()
    b = archive_plans.hourly_pollutant_pivot(df.repartition(3)).collect()
    assert a == b and len(a) == 1 and a[0]["NO2"] == 2.0


def test_latest_row_per_key_ignores_replays_and_older_rows(spark):
    rows = [("k", dt.datetime(2024, 1, 1, 10), 1.0), ("k", dt.datetime(2024, 1, 1, 9), 2.0),
            ("k", dt.datetime(2024, 1, 1, 10), 1.0)]
    df = spark.createDataFrame(rows, "key string, ts timestamp, v double")
    got = latest_per_key(df, ["key"], ["ts", "v"]).collect()
    assert len(got) == 1 and got[0]["v"] == 1.0


def test_trailing_average_slots_nulls_without_dividing(spark):
    base = dt.datetime(2024, 3, 31, 0)
    rows = [("L", "o3", base + dt.timedelta(hours=h), v) for h, v in enumerate([90.0, 20.0, None, 10.0])]
    m = spark.createDataFrame(rows, "location string, parameter string, date timestamp, value double") \
        .withColumn("unit", F.lit("µg/m³"))
    keys = ["location", "pollutant"]
    from aerocast.operators.series import trailing_mean
    series = m.withColumn("pollutant", F.lit("O3"))
    got = series.select("date", trailing_mean(F.col("value"), keys, "date", 3).alias("a")).orderBy("date").collect()
    assert got[-1]["a"] == pytest.approx(15.0)


def test_pollution_warning_uses_newest_rows_in_window(spark):
    base = dt.datetime(2024, 3, 31, 12)
    rows = [("L", "no2", base - dt.timedelta(hours=h), v) for h, v in enumerate([None, 120.0, 50.0])]
    rows += [("L", "pm10", base - dt.timedelta(hours=h), 60.0) for h in range(30)]
    m = spark.createDataFrame(rows, "location string, parameter string, date timestamp, value double")
    got = {r["pollutant"]: r for r in reports.pollution_warnings(m, F.lit(base)).collect()}
    assert got["NO2"]["average"] is None and got["NO2"]["category"] == 8
    assert got["PM10"]["average"] == pytest.approx(60.0) and got["PM10"]["category"] == 2


def test_filter_measurements_keeps_whole_last_day(spark):
    rows = [("L", "C", "PL", "pm25", 1.0, "u", dt.datetime(2024, 3, 31, 23, 30)),
            ("L", "C", "PL", "PM2.5", 2.0, "u", dt.datetime(2024, 4, 1, 0, 0)),
            ("L", "C", "PL", "pm25", 3.0, "u", dt.datetime(2024, 3, 1, 0, 0))]
    m = spark.createDataFrame(rows, "location string, city string, country string, parameter string, value double, "
                                    "unit string, date timestamp")
    got = sorted(r["value"] for r in reports.filter_measurements(m, "PL", "pm25", "2024-03-01", "2024-03-31").collect())
    assert got == [1.0, 3.0]


def test_freshness_limit_is_total_seconds(spark):
    as_of = dt.datetime(2024, 3, 31, 12, 0, 0)
    ages = [3607, 3608, 24 * 3600 + 600]
    df = spark.createDataFrame([(as_of - dt.timedelta(seconds=a),) for a in ages], "ts timestamp")
    got = [r[0] for r in df.select(feed_health.age_exceeds(F.lit(as_of), F.col("ts"))).collect()]
    assert got == [False, True, True]


def test_newest_reading_of_empty_and_error_documents_is_epoch(spark):
    rows = [(1, dt.datetime(2024, 3, 31, 10), [], None),
            (2, dt.datetime(2024, 3, 31, 10), None, "boom"),
            (3, dt.datetime(2024, 3, 31, 10), [("2024-03-31 11:00:00", None), ("2024-03-31 10:00:00", 1.0)], None)]
    series = spark.createDataFrame(rows, "sensor_id long, fetched_at timestamp, "
                                         "values array<struct<date:string,value:double>>, error string")
    got = {r["sensor_id"]: r["newest_reading"] for r in feed_health.newest_reading_per_sensor(series).collect()}
    assert got[1] == dt.datetime(1970, 1, 1) and got[2] == dt.datetime(1970, 1, 1)
    assert got[3] == dt.datetime(2024, 3, 31, 9)


def test_select_best_model_prefers_lowest_error_unless_pinned(spark):
    metrics = spark.createDataFrame([("NO2", "RF", None, 0.1), ("NO2", "GBT", None, 0.2), ("O3", "RF", None, 0.3),
                                     ("O3", "GBT", None, 0.3)], "pollutant string, model_type string, band int, mre double")
    got = {r["pollutant"]: r["model_type"] for r in models.select_best(metrics).collect()}
    assert got == {"NO2": "RF", "O3": "GBT"}
    pinned = {r["pollutant"]: r["model_type"] for r in models.select_best(metrics, "GBT").collect()}
    assert pinned == {"NO2": "GBT", "O3": "GBT"}


def test_nan_reads_as_missing(spark):
    import os
    import tempfile

    from aerocast.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="nan-")
    rows = [("f", 1, "S", 50.0, 19.0, 5, 1, "NO2", "NO2", "n", "NO2", "2024-03-30 10:00:00", v)
            for v in (float("nan"), 4.0)]
    schema = ("source_file string, station_id long, station_name string, station_gegrLat double, "
              "station_gegrLon double, sensor_id long, sensor_param_id long, sensor_param_code string, "
              "sensor_param_formula string, sensor_param_name string, measurement_key string, "
              "measurement_date string, measurement_value double")
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(folder, "air_archive.parquet"))
    archive = read_table(spark, folder, "air_archive")
    assert sorted((r[0] is None, r[0]) for r in archive.select("measurement_value").collect()) == [(False, 4.0), (True, None)]
    pivot = archive_plans.hourly_pollutant_pivot(archive).first()
    assert pivot["NO2"] == 4.0


def test_live_forecast_error_uses_served_forecast_and_next_hour_reading(spark):
    from aerocast.plans.live_views import forecast_error

    t = dt.datetime(2024, 3, 30, 9, 0, 30)
    scored = spark.createDataFrame(
        [("1", "NO2", "2024-03-30 10:00:00", 10.0, t, t, 5), ("1", "NO2", "2024-03-30 10:00:00", 30.0,
                                                                t + dt.timedelta(seconds=60), t, 5)],
        "station_id string, pollutant string, measurement_date string, prediction double, "
        "weather_timestamp timestamp, air_timestamp timestamp, sensor_id long")
    air = spark.createDataFrame(
        [("1", "NO2", "2024-03-30 11:00:00", 25.0), ("1", "NO2", "2024-03-30 11:00:00", 20.0),
         ("1", "NO2", "2024-03-30 12:00:00", 99.0)],
        "station_id string, sensor_param_code string, measurement_date string, measurement_value double")
    got = {r["band"]: (r["mre"], r["n"]) for r in forecast_error(scored, air).collect()}
    assert got[1] == (pytest.approx(0.5), 1)
    assert got[0] == (pytest.approx(0.5), 0) and got[2] == (pytest.approx(0.5), 0)


def test_station_places_compare_as_numbers(spark):
    from aerocast.sources.feeds import station_locations

    stations = spark.createDataFrame(
        [(1, "A", "51.10", "17.0"), (2, "B", "51.100", "17.000"), (3, "C", "0.000000", "0.0"),
         (4, "D", None, "17.0"), (5, "E", "x", "17.0")],
        "id long, stationName string, gegrLat string, gegrLon string")
    got = [tuple(r) for r in station_locations(stations).collect()]
    assert got == [(51.1, 17.0, 2)]


def test_history_coverage_counts_whole_hours_of_the_span(spark):
    from aerocast.plans.history import history_coverage

    sheet = spark.createDataFrame(_sheet_rows("coded"), "sheet string, row_no int, cells array<string>")
    reg = spark.createDataFrame([("S1", None, 50.0, 19.0), ("S2", None, 51.0, 18.0)],
                                "station_code string, old_station_code string, lat double, lng double")
    first_hour = int(dt.datetime(2023, 12, 18, 0, tzinfo=dt.timezone.utc).timestamp())
    item = ("struct<dt:bigint, main:struct<temp:double,pressure:int,humidity:int>, "
            "wind:struct<speed:double,deg:double>, clouds:struct<all:int>, snow:struct<`1h`:double>, "
            "rain:struct<`1h`:double>>")
    history = spark.createDataFrame(
        [("50.0_19.0.json", None, [(first_hour, (270.0, 1000, 80), (1.0, 90.0), (5,), None, None)]),
         ("51.0_18.0.json", 400000, None)],
        f"source_file string, code int, list array<{item}>")
    got = {(r["lat"], r["lng"]): (r["needed"], r["covered"], r["missing"], r["has_file"])
           for r in history_coverage(sheet, reg, history).collect()}
    # S1 holds values at 00:00 and 01:00 UTC; S2's cells are n/a and empty, so it has no span
    assert got == {(50.0, 19.0): (2, 1, 1, True)}


def test_backfill_ranges_step_thirty_days_while_before_the_end(spark):
    from aerocast.plans.history import backfill_ranges

    spans = spark.createDataFrame(
        [(50.0, 19.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 15)),
         (51.0, 18.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 1, 1)),
         (0.0, 0.0, dt.datetime(2023, 1, 1), dt.datetime(2023, 3, 15))],
        "lat double, lng double, first_ts timestamp, last_ts timestamp")
    got = sorted((r["range_no"], r["range_start"], r["range_end"]) for r in backfill_ranges(spans).collect())
    end = dt.datetime(2023, 3, 15)
    assert got == [(0, dt.datetime(2023, 1, 1), end), (1, dt.datetime(2023, 1, 31), end),
                   (2, dt.datetime(2023, 3, 2), end)]


def test_pollutant_spellings_are_counted_once_per_field(spark):
    sensors = spark.createDataFrame(
        [(1, 10, (1, "PM2.5", "PM25", "pył")), (2, 10, (2, "NO2", "NO2", "dwutlenek"))],
        "id long, station_id long, param struct<idParam:int,paramCode:string,paramFormula:string,paramName:string>")
    measurements = spark.createDataFrame([("pm25",), (" PM2.5",), (None,)], "parameter string")
    got = {r["raw"]: (r["code"], r["display"], r["forecast"], r["rows"])
           for r in feed_health.normalize_pollutant_codes(sensors, measurements).collect()}
    assert got == {"PM2.5": ("PM25", "PM2.5", True, 1), "PM25": ("PM25", "PM2.5", True, 1),
                   "NO2": ("NO2", "NO2", True, 2), "pm25": ("PM25", "PM2.5", True, 1),
                   " PM2.5": ("PM25", "PM2.5", True, 1)}


def test_refused_history_files_count_as_saved(spark):
    from aerocast.plans.history import pending_locations

    reg = spark.createDataFrame([("A", None, 50.0, 19.0), ("B", None, 51.0, 18.0), ("C", None, 0.0, 0.0)],
                                "station_code string, old_station_code string, lat double, lng double")
    history = spark.createDataFrame([("50.0_19.0.json", 400000)], "source_file string, code int")
    assert [tuple(r) for r in pending_locations(reg, history).collect()] == [("B", 51.0, 18.0)]
