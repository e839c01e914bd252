"""Physical plan checks: built-in expressions only, filters and pruning reach the scans."""

from __future__ import annotations

import pytest

from aerocast import jobs

BATCH_QUERIES = [
    "read_hourly_sheets", "align_pollutants", "build_training_table", "next_hour_labels", "hourly_pollutant_pivot",
    "join_air_weather_hourly", "archive_training_rows", "persistence_error_by_band", "pollution_warnings",
    "trailing_average", "measurement_grid", "city_ranking", "parse_air_messages", "ingest_feeds",
    "stale_sensors", "sheet_validation", "history_coverage",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_evaluation(spark, small_dir, name):
    plan = _plan(getattr(jobs, name)(spark, small_dir))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_recent_archive_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.read_recent_archive(spark, small_dir, as_of="2024-03-31"))
    assert "GreaterThanOrEqual(source_file,parquet_data_2024-03-24)" in plan


def test_archive_scans_read_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.persistence_error_by_band(spark, small_dir))
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line]
    assert schemas and all("source_file" not in s and "station_name" not in s for s in schemas)


def test_labels_need_one_pass_over_the_archive(spark, small_dir):
    plan = _plan(jobs.next_hour_labels(spark, small_dir))
    assert plan.count("FileScan parquet") == 1


def test_retraining_reads_only_the_look_back_window(spark, small_dir):
    from aerocast.plans.archive import recent_training_rows
    from aerocast.sources.tables import read_table

    rows = recent_training_rows(read_table(spark, small_dir, "air_archive"),
                                read_table(spark, small_dir, "weather_archive"), "2024-03-31")
    plan = _plan(rows)
    assert "GreaterThanOrEqual(measurement_date,2024-03-24)" in plan
    assert "LessThan(measureme" in plan  # the plan text truncates long filter lists
    assert "GreaterThanOrEqual(dt," in plan
