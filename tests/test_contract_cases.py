"""Hand-built cases for what readers, parsers and reports promise; all input is made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

from pyspark.sql import Observation
from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.plans import models, reports
from aerocast.sources import archive, landing, messages, sheets


def test_feed_files_of_every_form_give_all_documents(spark):
    one = '{"id": %d, "stationName": "A}\\\\n{", "gegrLat": "50.1"}'
    forms = {"lines": "\n".join(one % i for i in range(5)) + "\n", "single": (one % 0).replace(", ", ",\n "),
             "array": "[" + ",\n".join(one % i for i in range(3)) + "]"}
    for form, count in zip(forms, (5, 1, 3), strict=True):
        folder = tempfile.mkdtemp(prefix="feed-")
        with open(os.path.join(folder, "a.json"), "w") as f:
            f.write(forms[form])
        ids = [r.id for r in landing.read_feed_documents(spark, folder, "stations").collect()]
        assert sorted(ids) == list(range(count)), form


def test_archive_write_is_not_limited_to_a_few_tasks(spark):
    days = spark.range(60).withColumn("day", F.expr("date '2024-01-01' + cast(id % 30 as int)"))
    path = f"{tempfile.mkdtemp(prefix='archive-')}/out"
    archive.write_archive(days, path, F.col("day"), files_per_date=2)
    assert spark.read.parquet(path).count() == 60
    assert all(len([n for n in os.listdir(f"{path}/{d}") if n.endswith(".parquet")]) <= 2
               for d in os.listdir(path) if d.startswith("date="))


def test_fields_of_another_json_type_are_null(spark):
    values = ['{"station_id": "600", "sensor_id": 7, "measurement_value": 1.5}', '{"station_id": 600, "station_name": {"a": 1}}',
              '{"station_id": "1", "measurement_value": "Infinity"}', '{"station_id": "1"} junk', "[1]", None]
    rows = spark.createDataFrame([(None, v, dt.datetime(2024, 1, 1)) for v in values], messages.ENVELOPE_SCHEMA)
    got = [(r.station_id, r.station_name, r.measurement_value) for r in messages.parse_air_messages(rows).collect()]
    assert got == [("600", None, 1.5), (None, None, None), ("1", None, None), *[(None, None, None)] * 3]
    assert rows.filter(messages.is_json_object(F.col("value"))).count() == 3


def test_rows_shorter_than_the_header_keep_all_codes(spark):
    cells = [["Kod stacji", "S1", "S2"], ["Czas uśredniania", "1g", "1g"], ["2023-01-01 01:00:00", "1,5"]]
    table = spark.createDataFrame([("2023_NO2_1g_x.xlsx", i, c) for i, c in enumerate(cells)],
                                  "sheet string, row_no int, cells array<string>")
    got = {r.station_code: r.value for r in sheets.read_hourly_sheets(table).collect()}
    assert got == {"S1": 1.5, "S2": None}


def test_results_follow_changed_files(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in os.listdir(small_dir):
        shutil.copyfile(os.path.join(small_dir, name), os.path.join(folder, name))
    before = jobs.stream_air_weather_join(spark, folder).count()
    table = spark.read.parquet(f"{small_dir}/air_messages.parquet")
    half = f"{tempfile.mkdtemp(prefix='half-')}/t"
    table.filter(F.pmod(F.xxhash64("value"), F.lit(2)) == 0).coalesce(1).write.parquet(half)
    part = next(n for n in os.listdir(half) if n.startswith("part-"))
    shutil.copyfile(os.path.join(half, part), os.path.join(folder, "air_messages.parquet"))
    assert 0 < jobs.stream_air_weather_join(spark, folder).count() < before


def _measurements(spark, rows):
    return spark.createDataFrame([("L", "C", "PL", p, v, "µg/m³", dt.datetime(2024, 1, 1) + dt.timedelta(hours=h))
                                  for p, v, h in rows],
                                 "location string, city string, country string, parameter string, value double, unit string, date timestamp")


def test_episodes_end_at_missing_or_clean_hours(spark):
    rows = [("pm10", 500.0, h) for h in (0, 1, 1, 2, 4, 30)] + [("pm10", 1.0, 3), ("pm10", None, 5)]
    got = reports.pollution_episodes(_measurements(spark, rows)).orderBy("start_hour").collect()
    assert [(r.start_hour.day, r.start_hour.hour, r.end_hour.hour, r.hours) for r in got] == [
        (1, 0, 2, 3), (1, 4, 4, 1), (2, 6, 6, 1)]
    assert all(r.peak == 500.0 for r in got)


def test_location_day_leaves_out_the_latest_hour(spark):
    table = _measurements(spark, [("pm10", float(h), h) for h in range(30)])
    assert sorted(r.value for r in reports.location_day(table, "L").collect()) == [float(h) for h in range(5, 29)]


def test_reconciled_rows_add_up(spark, small_dir):
    seen = Observation()
    rows = jobs.reconcile_archive(spark, small_dir, seen).collect()
    topic = spark.read.parquet(f"{small_dir}/air_messages.parquet").count()
    stored = spark.read.parquet(f"{small_dir}/air_archive.parquet").count()
    assert sum(r.topic_rows - r.archive_rows for r in rows) == topic - seen.get["messages"] - stored


def test_scoring_without_models_gives_no_rows(spark):
    table = spark.createDataFrame([("a", 1)], "station_code string, hour_ts int")
    assert models.score_rows(table, {}, ["station_code", "hour_ts"]).count() == 0


def test_cities_follow_the_polish_alphabet(spark):
    names = ["Zabrze", "Łeba", "Żary", "Lwów", "malbork", "Malbork", "Źródła", "Ćmielów", "Cz", "Lwów "]
    table = spark.createDataFrame([("L", c, "PL", "pm25", 1.0, "µg/m³", dt.datetime(2024, 1, 1)) for c in names],
                                  _measurements(spark, [("pm25", 1.0, 0)]).schema).repartition(5)
    expected = ["Cz", "Ćmielów", "Lwów", "Lwów ", "Łeba", "malbork", "Malbork", "Zabrze", "Źródła", "Żary"]
    for ascending, cities in ((True, expected), (False, expected[::-1])):
        got = {r.position: r.city for r in reports.city_grid_by_name(table, ascending=ascending).collect()}
        assert got == dict(enumerate(cities, 1))


def test_overall_error_weighs_all_test_rows(spark):
    rows = [("NO2", "GBT", p, label) for p, label in ((10.0, 20.0), (10.0, 10.0), (10.0, 5.0), (60.0, 50.0), (60.0, 0.0))]
    got = {r.band: (round(r.mre, 9), r.n_test) for r in models.evaluate(
        spark.createDataFrame(rows, "pollutant string, model_type string, prediction double, label double")).collect()}
    assert got == {None: (0.425, 4), 0: (0.5, 3), 1: (0.35, 0), 2: (0.2, 1)}


def test_only_one_whole_json_object_is_a_message(spark):
    # Made-up broken messages beside sound ones.
    broken = ['{"station_id": "1"} {"station_id": "2"}', '{"station_id": "1"}}', "{'station_id': '1'}", '{"station_id": "1"', "1", "null",
              '"a"', "", None, '[{"station_id": "1"}]', '{"station_id": "1"}, {"station_id": "2"}', '{"station_id": "1"} x', "{}{}"]
    sound = [('{"station_id": "1"}', "1"), (' {"station_id" : "a\\"b", "x": {"station_id": 5}} \n', 'a"b'), ("{}", None),
             ('{"station_id": 5}', None), ('{"station_id": {"a": 1}}', None), ('{"station_id": null}', None), ('{"station\\u005fid": 7}', None),
             ('{"station_id": "5", "station_name": 7, "sensor_id": "8"}', "5"), ('{"station_id": true}', None), ('{"station_id": "ł"}', "ł")]
    rows = spark.createDataFrame([(i, v) for i, v in enumerate([*broken, *(s for s, _ in sound)])], "i int, value string")
    whole = {r.i: r.ok for r in rows.select("i", messages.is_json_object(F.col("value")).alias("ok")).collect()}
    assert whole == {i: i >= len(broken) for i in range(len(broken) + len(sound))}
    parsed = sorted(messages.parse_messages(rows, messages.AIR_RECORD_SCHEMA, ["i"]).collect(), key=lambda r: r.i)
    assert all(v is None for r in parsed[:len(broken)] for v in r[:-1])
    assert [r.station_id for r in parsed[len(broken):]] == [want for _, want in sound]
    assert parsed[-3].station_name is None and parsed[-3].sensor_id is None
