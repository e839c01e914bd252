"""Readers of landed files: CSV sheet exports, registry and training CSV, JSON documents."""

from __future__ import annotations

import json
import os
import tempfile

from aerocast.sources import landing, sheets
from aerocast.sources.feeds import flatten_current_weather, ingest_air_records


def test_sheet_exports_read_like_cell_rows(spark):
    folder = tempfile.mkdtemp(prefix="sheets-")
    # made-up sheet content in the numbered layout, exported with ';'
    lines = ["Nr;1;2", "Kod stacji;S1;S2", "Wskaźnik;NO2;NO2", "Kod stanowiska;a;b",
             "2023-12-18 01:00:00;1,5;n/a", "2023-12-18 02:00:00;2.5;"]
    with open(os.path.join(folder, "2023_NO2_1g_x.csv"), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    cells = landing.read_sheet_exports(spark, folder)
    assert cells.count() == 6
    long = {(r["station_code"], r["hour_ts"].hour): r["value"] for r in sheets.read_hourly_sheets(cells).collect()}
    assert long == {("S1", 0): 1.5, ("S2", 0): None, ("S1", 1): 2.5, ("S2", 1): None}


def test_registry_and_training_csv(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    with open(os.path.join(folder, "registry.csv"), "w") as f:
        f.write("Kod,Stary,Szer,Dl\nA,,50.1,19.2\nB,A,bad,19.3\n")
    reg = landing.read_station_registry(spark, os.path.join(folder, "registry.csv"),
                                        {"Kod": "station_code", "Stary": "old_station_code", "Szer": "lat", "Dl": "lng"})
    assert [tuple(r) for r in reg.orderBy("station_code").collect()] == [("A", None, 50.1, 19.2), ("B", "A", None, 19.3)]
    cols = [f.name for f in landing.TRAINING_CSV_SCHEMA.fields]
    with open(os.path.join(folder, "training.csv"), "w") as f:
        f.write(",".join(cols) + "\n" + ",".join(["1"] * 16 + ["3", "12", "0"]) + "\n")
    t = landing.read_training_csv(spark, os.path.join(folder, "training.csv"))
    assert t.first()["month"] == 3 and t.first()["NO2_present"] == 1.0


def test_json_documents_flatten_and_enrich(spark):
    folder = tempfile.mkdtemp(prefix="docs-")
    # made-up feed documents
    docs = {
        "stations": [{"id": 1, "stationName": "A", "gegrLat": "50.1", "gegrLon": "19.2"}],
        "sensors": [{"id": 11, "station_id": 1, "param": {"idParam": 3, "paramCode": "NO2", "paramFormula": "NO2",
                                                           "paramName": "n"}}],
        "sensor_series": [{"sensor_id": 11, "fetched_at": "2024-03-31T10:00:00Z", "key": "NO2",
                           "values": [{"date": "2024-03-31 12:00:00", "value": None},
                                      {"date": "2024-03-31 11:00:00", "value": 4.0}], "error": None}],
        "current_weather": [{"station_id": 1, "fetched_at": "2024-03-31T10:00:00Z", "coord": {"lon": 19.2, "lat": 50.1},
                             "main": {"temp": 270.0}, "cod": 200}],
    }
    frames = {}
    for kind, rows in docs.items():
        os.makedirs(os.path.join(folder, kind))
        for i, row in enumerate(rows):
            with open(os.path.join(folder, kind, f"{i}.json"), "w") as f:
                json.dump(row, f)
        frames[kind] = landing.read_feed_documents(spark, os.path.join(folder, kind), kind)
    air = ingest_air_records(frames["stations"], frames["sensors"], frames["sensor_series"]).first()
    assert air["measurement_date"] == "2024-03-31 12:00:00" and air["measurement_value"] is None
    weather = flatten_current_weather(frames["current_weather"]).first()
    assert weather["main_temp"] == 270.0 and weather["snow_1h"] == 0.0 and weather["rain_1h"] == 0.0
    exploded = landing.explode_documents(frames["sensor_series"], "values")
    assert exploded.count() == 2


def test_publish_writes_topics_and_date_partitioned_archives(spark, small_dir):
    import json as _json

    from aerocast import jobs

    out = tempfile.mkdtemp(prefix="publish-")
    jobs.publish_feeds(spark, small_dir, out)
    archived = spark.read.parquet(os.path.join(out, "air_archive"))
    assert "date" in archived.columns
    assert archived.count() == jobs.ingest_feeds(spark, small_dir).count()
    messages = spark.read.json(os.path.join(out, "weather_topic"))
    first = messages.first()
    assert "key" not in messages.columns or first["key"] is None
    assert "main_temp" in _json.loads(first["value"]) and first["timestamp"] is not None


def test_continuous_ingestion_takes_up_only_new_documents(spark, small_dir):
    from aerocast import jobs

    data_dir, out = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="ingest-")
    for name in ("stations", "sensors", "current_weather"):
        os.symlink(f"{small_dir}/{name}.parquet", f"{data_dir}/{name}.parquet")
    series = spark.read.parquet(f"{small_dir}/sensor_series.parquet")
    early = series.where("sensor_id % 2 = 0")

    def run():
        rows = sorted(map(tuple, jobs.ingest_continuously(spark, data_dir, out).collect()), key=str)
        return rows, [spark.read.format(kind).load(f"{out}/{name}").count() for kind, name in (
            ("json", "air_topic"), ("parquet", "air_archive"), ("json", "weather_topic"), ("parquet", "weather_archive"))]

    early.write.parquet(f"{data_dir}/sensor_series.parquet")
    first = run()
    assert run() == first
    series.write.mode("append").parquet(f"{data_dir}/sensor_series.parquet")  # the early ones land again
    rows, (topic, archive, *weather) = run()
    assert weather == first[1][2:]
    assert topic == archive == jobs.ingest_feeds(spark, small_dir).distinct().count() > first[1][0]
    assert rows == sorted(map(tuple, jobs.ingest_continuously(spark, small_dir).collect()), key=str)


def test_command_line_runner_writes_a_query(spark, small_dir):
    from aerocast.__main__ import available, main

    assert {"city_ranking", "persistence_error_by_band", "forecast_live"} <= set(available())
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "ranking")
    main(["city_ranking", small_dir, "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["rank", "city", "country", "peak", "location", "date"]
    assert written.count() > 0


def test_a_large_file_of_one_document_per_line_is_read_by_several_tasks(spark, tmp_path):
    # made-up sensors
    rows = [{"id": i, "station_id": i % 7, "param": {"paramCode": "NO2"}} for i in range(5000)]
    (tmp_path / "sensors.json").write_text("\n".join(map(json.dumps, rows)) + "\n\n")
    usual = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "50k")
    try:
        split = landing.read_feed_documents(spark, str(tmp_path), "sensors", one_per_line=True)
        parts = {r[0] for r in split.selectExpr("spark_partition_id()").distinct().collect()}
        assert len(parts) > 3
        found = split.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", usual)
    assert sorted(r.id for r in found) == list(range(5000))
    assert sorted(found) == sorted(landing.read_feed_documents(spark, str(tmp_path), "sensors").collect())
