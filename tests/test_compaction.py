"""A compacted archive holds the same rows in fewer files, also for those who read it meanwhile."""

from __future__ import annotations

from collections import Counter

import pytest

from aerocast.sources import compaction
from aerocast.sources.compaction import compact, read_compacted

SCHEMA = "id bigint, name string, date date"


def land(spark, folder, start, days=("2024-03-30", "2024-03-31")):
    rows = spark.createDataFrame([(i // 2, None if i % 5 == 0 else f"n{i // 2}", days[i % len(days)]) for i in range(start, start + 40)],
                                 "id bigint, name string, date string").selectExpr("id", "name", "date(date) date")
    rows.repartition(4).write.mode("append").partitionBy("date").parquet(folder)


def contents(rows):
    return Counter(map(tuple, rows.select("id", "name", "date").collect()))


def test_rows_stay_while_files_get_fewer(spark, tmp_path):
    folder = str(tmp_path / "archive")
    land(spark, folder, 0)
    land(spark, folder, 20)
    before = contents(spark.read.parquet(folder))
    early = read_compacted(spark, folder)
    report = {r.day: r for r in compact(spark, folder, "2024-03-30").collect()}
    assert set(report) == {"date=2024-03-30"} and report["date=2024-03-30"].files_before > 1 == report["date=2024-03-30"].files_after
    assert contents(read_compacted(spark, folder)) == contents(early) == contents(spark.read.parquet(folder)) == before
    assert read_compacted(spark, folder).schema == spark.read.parquet(folder).schema

    land(spark, folder, 100)  # lands after the first run
    whole = contents(spark.read.parquet(folder))
    assert contents(read_compacted(spark, folder)) == whole
    assert {r.files_after for r in compact(spark, folder).collect()} == {1}
    assert [r.rows for r in compact(spark, folder).collect()] == [None, None]  # nothing left to do
    assert contents(read_compacted(spark, folder)) == whole


def test_large_dates_keep_several_files(spark, tmp_path):
    folder = str(tmp_path / "archive")
    for start in range(0, 200, 40):
        land(spark, folder, start, ("2024-03-30",))
    size = sum(f.length for f in compaction._files(spark, folder).collect())
    report = compact(spark, folder, target_bytes=size // 3).first()
    assert report.files_before > report.files_after > 1 and report.rows == 200
    assert contents(read_compacted(spark, folder)) == contents(spark.read.parquet(folder))


def test_a_stop_before_the_new_version_changes_nothing(spark, tmp_path, monkeypatch):
    folder = str(tmp_path / "archive")
    land(spark, folder, 0)
    whole = contents(spark.read.parquet(folder))
    answers = iter([{"a": 1}, {"a": 2}])
    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="differs"):
        patch.setattr(compaction, "_contents", lambda rows: next(answers))
        compact(spark, folder)
    assert contents(read_compacted(spark, folder)) == whole
    compact(spark, folder)
    assert contents(read_compacted(spark, folder)) == whole
