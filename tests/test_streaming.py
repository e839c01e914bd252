"""Streaming jobs: restart without loss or duplicates, stream equals batch, idempotent views."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.sources.messages import parse_air_messages, parse_weather_messages
from aerocast.streaming import jobs as streams
from aerocast.streaming import gaps, live
from aerocast.streaming.sources import landed_messages, message_stream
from aerocast.streaming.views import read_view, write_view_batch
from tests.oracle_support import normalise


def _chunked_topic(src: str, parts: int, sort_by_time: bool = False) -> tuple[str, list[str]]:
    """Copy a topic table into a fresh folder as several files; returns the folder and
    the file paths in order (only the first is placed in the folder)."""
    table = pq.read_table(src)
    if sort_by_time:
        table = table.sort_by("timestamp")
    folder = tempfile.mkdtemp(prefix="topic-")
    staged = tempfile.mkdtemp(prefix="staged-")
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(staged, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    os.replace(files[0], os.path.join(folder, os.path.basename(files[0])))
    return folder, files


def _land(folder: str, path: str) -> None:
    os.replace(path, os.path.join(folder, os.path.basename(path)))


def test_archive_restart_loses_and_duplicates_nothing(spark, small_dir):
    folder, files = _chunked_topic(os.path.join(small_dir, "air_messages.parquet"), 3)
    out = tempfile.mkdtemp(prefix="archive-")
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "air", out))
    _land(folder, files[1])
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "air", out))
    _land(folder, files[2])
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "air", out))
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "air", out))
    archived = spark.read.parquet(f"{out}/air_archive")
    batch = streams.archive_records(spark.read.parquet(os.path.join(small_dir, "air_messages.parquet")), "air")
    assert normalise(archived.select(*batch.columns).collect()) == normalise(batch.collect())
    quarantined = spark.read.parquet(f"{out}/air_quarantine").count()
    all_rows = spark.read.parquet(os.path.join(small_dir, "air_messages.parquet")).count()
    assert quarantined + batch.count() == all_rows


def test_window_counts_survive_restart(spark, small_dir):
    src = os.path.join(small_dir, "air_messages.parquet")
    folder, files = _chunked_topic(src, 2)
    out = tempfile.mkdtemp(prefix="windows-")
    streams.run_to_end(streams.start_window_counts(message_stream(spark, folder, 1), out))
    assert streams.compact_window_counts(spark, out) == 0
    _land(folder, files[1])
    streams.run_to_end(streams.start_window_counts(message_stream(spark, folder, 1), out))
    streamed = streams.read_window_counts(spark, out)
    batch = streams.window_partials(spark.read.parquet(src))
    expected = batch.groupBy("window_start", "window_end").agg(
        F.sum("messages"), F.sum("parsed"), F.count_distinct("sensor_id"))
    assert normalise(streamed.collect()) == normalise(expected.collect())


def test_stream_pairs_equal_batch_pairs_when_nothing_is_late(spark, small_dir):
    air_folder, air_files = _chunked_topic(os.path.join(small_dir, "air_messages.parquet"), 1, sort_by_time=True)
    w_folder, _ = _chunked_topic(os.path.join(small_dir, "weather_messages.parquet"), 1, sort_by_time=True)
    out = tempfile.mkdtemp(prefix="pairs-")
    streams.run_to_end(streams.start_pairs(message_stream(spark, air_folder), message_stream(spark, w_folder), out))
    streamed = live.stream_join_columns(spark.read.parquet(f"{out}/pairs"))
    batch = live.stream_join_columns(live.pair_air_weather(
        parse_air_messages(spark.read.parquet(os.path.join(small_dir, "air_messages.parquet"))),
        parse_weather_messages(spark.read.parquet(os.path.join(small_dir, "weather_messages.parquet")))))
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_pairing_respects_the_time_tolerance(spark):
    import datetime as dt
    base = dt.datetime(2024, 3, 30, 10, 0, 0)
    air = spark.createDataFrame(
        [(50.0, 19.0, "1", "S", 5, "NO2", "2024-03-30 10:00:00", 1.0, base + dt.timedelta(minutes=10 * i)) for i in range(4)],
        "station_gegrLat double, station_gegrLon double, station_id string, station_name string, sensor_id long, "
        "sensor_param_code string, measurement_date string, measurement_value double, timestamp timestamp")
    weather = spark.createDataFrame(
        [(50.0, 19.0, 270.0, 1000, 80, 1.0, 10.0, 5, 0.0, 0.0, base + dt.timedelta(minutes=10 * i, seconds=90)) for i in range(4)],
        "coord_lat double, coord_lon double, main_temp double, main_pressure int, main_humidity int, wind_speed double, "
        "wind_deg double, clouds_all int, snow_1h double, rain_1h double, timestamp timestamp")
    assert live.pair_air_weather(air, weather).count() == 4
    assert live.pair_air_weather(air, weather, tolerance_seconds=10 ** 6).count() == 16


def test_replayed_view_batch_changes_nothing(spark):
    import datetime as dt
    view = tempfile.mkdtemp(prefix="view-")
    newer = spark.createDataFrame([(19.0, 50.0, "NO2", "S", dt.datetime(2024, 1, 1, 11), 3.0, dt.datetime(2024, 1, 1, 11), 1, 3.0)],
                                  "longitude double, latitude double, pollutant string, station_name string, timestamp timestamp, "
                                  "prediction double, air_timestamp timestamp, sensor_id long, measurement_value double")
    older = newer.withColumn("timestamp", F.lit(dt.datetime(2024, 1, 1, 9))).withColumn("prediction", F.lit(9.0))
    write_view_batch(newer, view, 0, live.FORECAST_KEYS, live.FORECAST_ORDER)
    write_view_batch(older, view, 1, live.FORECAST_KEYS, live.FORECAST_ORDER)
    write_view_batch(older, view, 1, live.FORECAST_KEYS, live.FORECAST_ORDER)
    columns = live.FORECAST_COLUMNS + ["air_timestamp", "sensor_id", "measurement_value"]
    got = read_view(spark, view, live.FORECAST_KEYS, live.FORECAST_ORDER, columns).collect()
    assert len(got) == 1 and got[0]["prediction"] == 3.0


def _split_by_time(src: str, cut, folder: str, staged: str) -> str:
    """Write rows before ``cut`` into ``folder`` and the rest into ``staged``; returns the staged file."""
    import pyarrow.compute as pc

    table = pq.read_table(src).sort_by("timestamp")
    early = pc.less(table["timestamp"], cut)
    pq.write_table(table.filter(early), os.path.join(folder, "part-000.parquet"))
    late_path = os.path.join(staged, "part-001.parquet")
    pq.write_table(table.filter(pc.invert(early)), late_path)
    return late_path


def test_forecast_view_survives_restart_and_equals_batch(spark, small_dir):
    import pyarrow.compute as pc

    air_src = os.path.join(small_dir, "air_messages.parquet")
    w_src = os.path.join(small_dir, "weather_messages.parquet")
    times = pq.read_table(air_src)["timestamp"]
    cut = pc.min(times).as_py() + (pc.max(times).as_py() - pc.min(times).as_py()) / 2
    air_dir, w_dir, staged = (tempfile.mkdtemp(prefix=p) for p in ("air-", "weather-", "staged-"))
    air_late = _split_by_time(air_src, cut, air_dir, staged)
    os.makedirs(os.path.join(staged, "w"))
    w_late = _split_by_time(w_src, cut, w_dir, os.path.join(staged, "w"))
    work = tempfile.mkdtemp(prefix="view-")

    def run():
        streams.run_to_end(streams.start_pairs(message_stream(spark, air_dir), message_stream(spark, w_dir), work))
        streams.run_to_end(streams.start_forecast_view(spark, work, f"{work}/view", f"{work}/checkpoint"))

    run()
    _land(air_dir, air_late)
    _land(w_dir, w_late)
    run()
    run()
    columns = live.FORECAST_COLUMNS + ["air_timestamp", "sensor_id", "measurement_value"]
    streamed = read_view(spark, f"{work}/view", live.FORECAST_KEYS, live.FORECAST_ORDER, columns)
    pairs = live.pair_air_weather(parse_air_messages(spark.read.parquet(air_src)),
                                  parse_weather_messages(spark.read.parquet(w_src)))
    from aerocast.streaming.views import latest_per_key
    batch = latest_per_key(live.forecast_rows(live.persistence_scores(pairs)), live.FORECAST_KEYS,
                           live.FORECAST_ORDER).select(*columns)
    assert normalise(streamed.collect()) == normalise(batch.collect())


def test_compacted_view_reads_the_same(spark):
    import datetime as dt

    from aerocast.streaming.views import compact_view

    view = tempfile.mkdtemp(prefix="view-")
    columns = live.FORECAST_COLUMNS + ["air_timestamp", "sensor_id", "measurement_value"]
    schema = ("longitude double, latitude double, pollutant string, station_name string, timestamp timestamp, "
              "prediction double, air_timestamp timestamp, sensor_id long, measurement_value double")

    def batch(hour, pollutant, value):
        t = dt.datetime(2024, 1, 1, hour)
        return spark.createDataFrame([(19.0, 50.0, pollutant, "S", t, value, t, 1, value)], schema)

    for i, (hour, pollutant, value) in enumerate([(1, "NO2", 1.0), (3, "O3", 2.0), (2, "NO2", 5.0)]):
        write_view_batch(batch(hour, pollutant, value), view, i, live.FORECAST_KEYS, live.FORECAST_ORDER)
    before = read_view(spark, view, live.FORECAST_KEYS, live.FORECAST_ORDER, columns).collect()
    assert compact_view(spark, view, live.FORECAST_KEYS, live.FORECAST_ORDER, columns) == 2
    write_view_batch(batch(4, "NO2", 7.0), view, 3, live.FORECAST_KEYS, live.FORECAST_ORDER)
    after = {r["pollutant"]: r["prediction"] for r in
             read_view(spark, view, live.FORECAST_KEYS, live.FORECAST_ORDER, columns).collect()}
    assert {r["pollutant"]: r["prediction"] for r in before} == {"NO2": 5.0, "O3": 2.0}
    assert after == {"NO2": 7.0, "O3": 2.0}


def test_late_rows_are_dropped_and_join_state_stays_bounded(spark):
    import datetime as dt
    import json as _json

    import pyarrow as pa

    base = dt.datetime(2024, 3, 30, 10, 0, 0)

    def air(i, t):
        # made-up air message of one station
        return {"key": None, "timestamp": t, "value": _json.dumps({
            "station_id": "1", "station_name": "S", "station_gegrLat": 50.0, "station_gegrLon": 19.0,
            "sensor_id": i, "sensor_param_code": "NO2", "measurement_date": "2024-03-30 11:00:00",
            "measurement_value": 1.0})}

    def weather(t):
        # made-up weather message at the same place
        return {"key": None, "timestamp": t, "value": _json.dumps({"coord_lat": 50.0, "coord_lon": 19.0, "main_temp": 270.0})}

    schema = pa.schema([("key", pa.string()), ("value", pa.string()), ("timestamp", pa.timestamp("us", tz="UTC"))])

    def land(folder, name, rows):
        pq.write_table(pa.Table.from_pylist(rows, schema), os.path.join(folder, name))

    air_dir, w_dir, out = (tempfile.mkdtemp(prefix=p) for p in ("air-", "weather-", "pairs-"))
    minutes = [base + dt.timedelta(minutes=10 * k) for k in range(6)]
    land(air_dir, "a0.parquet", [air(k, t) for k, t in enumerate(minutes)])
    land(w_dir, "w0.parquet", [weather(t + dt.timedelta(seconds=30)) for t in minutes])
    first = streams.start_pairs(message_stream(spark, air_dir), message_stream(spark, w_dir), out)
    streams.run_to_end(first)
    # a second run brings one on-time pair and one pair far behind the watermark
    late_t, new_t = base + dt.timedelta(minutes=5), base + dt.timedelta(minutes=70)
    land(air_dir, "a1.parquet", [air(100, late_t), air(101, new_t)])
    land(w_dir, "w1.parquet", [weather(late_t + dt.timedelta(seconds=10)), weather(new_t + dt.timedelta(seconds=10))])
    second = streams.start_pairs(message_stream(spark, air_dir), message_stream(spark, w_dir), out)
    streams.run_to_end(second)
    sensors = sorted(r["sensor_id"] for r in spark.read.parquet(f"{out}/pairs").collect())
    assert sensors == [0, 1, 2, 3, 4, 5, 101]
    state = second.lastProgress["stateOperators"][0]
    assert state["numRowsTotal"] <= 4


def test_only_the_newest_landed_messages_enter_the_streaming_join(spark, tmp_path):
    # Made-up messages: an air message every 10 minutes, each with weather 30 s later.
    start = dt.datetime(2024, 3, 30, 10, tzinfo=dt.timezone.utc)

    def land(air_rows, weather_rows):
        for kind, rows in (("air", air_rows), ("weather", weather_rows)):
            spark.createDataFrame([(None, json.dumps(r), start + dt.timedelta(seconds=s)) for s, r in rows],
                                  "key string, value string, timestamp timestamp").coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{kind}_messages.parquet")

    def air(second, sensor, place=50.0):
        return second, {"station_gegrLat": place, "station_gegrLon": 19.0, "sensor_id": sensor, "measurement_value": 1.0}

    def weather(second, place=50.0):
        return second, {"coord_lat": place, "coord_lon": 19.0, "main_temp": 270.0}

    def run():
        topics = [f"{tmp_path}/{kind}_messages.parquet" for kind in ("air", "weather")]
        query = streams.start_pairs(*[message_stream(spark, t) for t in topics], str(tmp_path / "out"),
                                    landed=[landed_messages(spark, t) for t in topics])
        streams.run_to_end(query)
        held = max([op["numRowsTotal"] for p in query.recentProgress for op in p["stateOperators"]], default=0)
        return held, sorted(r.sensor_id for r in streams.read_pairs(spark, str(tmp_path / "out")).collect())

    # The message without a place is the newest, but no stream could know the time from it: sensor 59 still waits.
    land([air(600 * k, k) for k in range(60)] + [air(99_999, -1, None)], [weather(600 * k + 30) for k in range(59)])
    held, sensors = run()
    assert held <= 10 and sensors == list(range(59))
    # Late ones (300 s) pair no more; of those in time, one meets a message that landed before.
    land([air(300, 100), air(40_000, 101)], [weather(305), weather(35_460), weather(40_010)])
    assert run()[1] == [*range(60), 101] == run()[1]


def test_unwritten_view_reads_empty(spark):
    view = os.path.join(tempfile.mkdtemp(prefix="view-"), "never-written")
    columns = live.FORECAST_COLUMNS + ["air_timestamp", "sensor_id", "measurement_value"]
    got = read_view(spark, view, live.FORECAST_KEYS, live.FORECAST_ORDER, columns, live.FORECAST_VIEW_SCHEMA)
    assert got.count() == 0 and got.columns == columns


def test_weather_topic_archives_like_the_batch_rules(spark, small_dir):
    src = os.path.join(small_dir, "weather_messages.parquet")
    folder, files = _chunked_topic(src, 2)
    out = tempfile.mkdtemp(prefix="weather-archive-")
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "weather", out))
    _land(folder, files[1])
    streams.run_to_end(streams.start_archive(message_stream(spark, folder, 1), "weather", out))
    archived = spark.read.parquet(f"{out}/weather_archive")
    batch = streams.archive_records(spark.read.parquet(src), "weather")
    assert "date" in archived.columns
    assert normalise(archived.select(*batch.columns).collect()) == normalise(batch.collect())


def _landed(spark, folder, **tables):
    for name, rows in tables.items():
        rows.write.mode("append").parquet(f"{folder}/{name}.parquet")


def test_a_document_before_its_sensor_is_published_once_later(spark, small_dir, tmp_path):
    data_dir, out = str(tmp_path / "landed"), str(tmp_path / "out")
    stations, sensors, series = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("stations", "sensors", "sensor_series"))
    late = sensors.where("id % 2 = 1")

    def published():
        streams.run_to_end(jobs.start_air_publishing(spark, data_dir, out))
        archive = spark.read.parquet(f"{out}/air_archive")
        assert spark.read.json(f"{out}/air_topic").count() == archive.count() == archive.select("document").distinct().count()
        return archive.count()

    _landed(spark, data_dir, stations=stations, sensors=sensors.exceptAll(late), sensor_series=series)
    first = published()
    waiting = jobs.publication_status(spark, out).where("batch_id is null").count()
    _landed(spark, data_dir, sensors=late)  # no new document: the sensors alone bring the waiting ones out
    whole = jobs.ingest_feeds(spark, small_dir).count()
    assert published() == whole == first + waiting > first > 0
    _landed(spark, data_dir, sensor_series=series)
    _landed(spark, data_dir, sensor_series=series.limit(5))
    assert published() == whole
    unknown = series.where("error is null").join(sensors, F.col("id") == F.col("sensor_id"), "left_anti").distinct().count()
    for _ in range(2):  # what is kept between runs is what waits, however often documents land again
        _landed(spark, data_dir, sensor_series=series)
        assert published() == whole
        newest = spark.read.parquet(f"{out}/air_waiting").groupBy("batch_id").count().orderBy(F.desc("batch_id")).first()
        assert (newest["count"] if newest and unknown else 0) == unknown


def test_every_message_has_one_outcome_across_restarts(spark, tmp_path):
    # Made-up stations and readings.
    def air(second, station, place=50.0, value=1.0, code="PM2.5"):
        record = {"station_id": station, "station_gegrLat": place, "station_gegrLon": 20.0, "sensor_param_code": code,
                  "measurement_value": value}
        return json.dumps(record), dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=second)

    def weather(second, place=50.0):
        return json.dumps({"coord_lat": place, "coord_lon": 20.0}), air(second, "")[1]

    def run(ended, air_rows, weather_rows):
        for name, rows in (("air_messages", air_rows), ("weather_messages", weather_rows)):
            spark.createDataFrame([(None, *r) for r in rows], "key string, value string, timestamp timestamp").coalesce(1).write.mode(
                "append").parquet(f"{tmp_path}/{name}.parquet")
        found = jobs.live_forecast_gaps(spark, str(tmp_path), str(tmp_path / "service"), ended).collect()
        return {(r.station_id, r.outcome): r.messages for r in found}

    first = [air(0, "a"), air(0, "a"), air(10, "a", value=None), air(20, "b", place=None), air(30, "b", code="SO2"),
             air(30, "c", code=None), ("{", air(40, "")[1]), air(50, "d", place=51.0), air(600, "e", place=52.0)]
    known = {("a", "forecast"): 2, ("a", "no_value"): 1, ("b", "no_place"): 1, ("b", "other_pollutant"): 1,
             ("c", "other_pollutant"): 1, (None, "unparsable"): 1}
    # d has had no weather for too long; for e it may still come.
    got = run(False, first, [weather(5), weather(80), weather(600, 59.0)])
    assert got == known | {("d", "no_weather"): 1}
    later = run(False, [air(9000, "f")], [weather(610, 52.0), weather(9000, 58.0)])
    assert later == known | {("d", "no_weather"): 1, ("e", "forecast"): 1}
    assert run(True, [], []) == later | {("f", "no_weather"): 1}


def test_outcomes_agree_with_the_join_of_whole_topics(spark, small_dir):
    air = spark.read.parquet(f"{small_dir}/air_messages.parquet").withColumn("message", F.monotonically_increasing_id())
    ready = gaps.judged(air).where("outcome is null")
    weather = parse_weather_messages(spark.read.parquet(f"{small_dir}/weather_messages.parquet"))
    matched = live.pair_air_weather(ready, weather, keep=("message",)).select("message").distinct().count()
    counts = {r.outcome: r.n for r in jobs.live_forecast_gaps(spark, small_dir).groupBy("outcome").agg(F.sum("messages").alias("n")).collect()}
    assert sum(counts.values()) == air.count() and counts["forecast"] == matched > 0 and counts["no_weather"] == ready.count() - matched


def test_archives_continue_in_a_lasting_folder(spark, small_dir, tmp_path):
    folder, files = _chunked_topic(os.path.join(small_dir, "air_messages.parquet"), 2)
    data_dir, out = str(tmp_path / "landed"), str(tmp_path / "service")
    os.makedirs(data_dir)
    os.symlink(folder, f"{data_dir}/air_messages.parquet")
    os.symlink(os.path.join(small_dir, "weather_messages.parquet"), f"{data_dir}/weather_messages.parquet")
    jobs_of = {"archive": jobs.archive_feed_stream, "windows": jobs.archive_windows}
    first = {name: job(spark, data_dir, f"{out}/{name}").count() for name, job in jobs_of.items()}
    _land(folder, files[1])
    for name, job in jobs_of.items():
        again = job(spark, data_dir, f"{out}/{name}")
        assert normalise(again.collect()) == normalise(job(spark, small_dir).collect()) and again.count() >= first[name]


def test_scoring_keeps_no_copy_of_the_pairs_in_memory(spark, small_dir):
    work, plans = tempfile.mkdtemp(prefix="scored-"), []

    class Constant:
        def transform(self, rows):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            return rows.withColumn("prediction", F.lit(1.0))

    topics = [message_stream(spark, os.path.join(small_dir, f"{kind}_messages.parquet")) for kind in ("air", "weather")]
    streams.run_to_end(streams.start_pairs(*topics, work))
    streams.run_to_end(streams.start_forecast_view(spark, work, f"{work}/view", f"{work}/checkpoint", {"NO2": Constant(), "O3": Constant()}))
    assert len(plans) >= 2 and not any("InMemoryTableScan" in plan for plan in plans)
    assert {r.prediction for r in spark.read.parquet(f"{work}/view/batches").collect()} == {1.0}
