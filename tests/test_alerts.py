"""Category alerts from a topic that is read in several runs, with readings out of order."""

from __future__ import annotations

import datetime as dt
import json

from aerocast import jobs

START = dt.datetime(2024, 3, 1, 12, tzinfo=dt.timezone.utc)


def test_alerts_are_raised_once_and_in_order_across_restarts(spark, tmp_path):
    # Made-up readings of PM10: 10 is category 1, 100 is 2, 200 is 3.
    def message(second, value, station="a", code="PM10"):
        record = {"station_id": station, "sensor_param_code": code, "measurement_value": value}
        return json.dumps(record), START + dt.timedelta(seconds=second)

    def run(rows, ended=False):
        spark.createDataFrame([(None, *r) for r in rows], "key string, value string, timestamp timestamp").coalesce(1).write.mode(
            "append").parquet(f"{tmp_path}/air_messages.parquet")
        found = jobs.category_alerts(spark, str(tmp_path), str(tmp_path / "service"), ended).collect()
        at = sorted((r.station_id, int(r.timestamp.timestamp() - START.timestamp()), r.from_category, r.to_category) for r in found)
        assert len(set(at)) == len(at)
        return at

    spark.createDataFrame([], "key string, value string, timestamp timestamp").write.parquet(f"{tmp_path}/weather_messages.parquet")
    # At second 60 the higher value counts; what has no station, category or known pollutant is skipped.
    first = [message(0, 10.0), message(60, 100.0), message(60, 10.0), message(90, None), message(95, 0.0), message(100, 200.0, None),
             message(100, 200.0, code="SO2"), ("{", START), message(120, 200.0), message(140, 10.0, "b")]
    assert run(first) == []
    assert run([], ended=True) == [("a", 60, 1, 2), ("a", 120, 2, 3)]
    # A reading from between the two arrives in time; once it is settled, another one is too late.
    known = [("a", 60, 1, 2), ("a", 100, 2, 1), ("a", 120, 1, 3)]
    assert run([message(100, 10.0), message(400, 200.0)]) == known
    assert run([message(110, 100.0), message(500, 10.0, "b"), message(600, 10.0)]) == known
    assert run([], ended=True) == [*known, ("a", 600, 3, 1)]
    kept = spark.read.parquet(f"{tmp_path}/service/open_readings")
    assert kept.groupBy("batch_id").count().agg({"count": "max"}).first()[0] <= 8
