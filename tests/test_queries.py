"""Registered queries without expected-result SQL, checked for their laws on the sf0.01 tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.plans.history import IMPUTED_FEATURES, PRESENT_COLUMNS
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir():
    return os.path.join(data_root(), "sf0.01")


def _rank_ok(table, column, value, low, high):
    values = table.where(F.col(column).isNotNull()).select(F.col(column).cast("double").alias("x"))
    n = values.count()
    below = values.where(F.col("x") <= value).count()
    above = values.where(F.col("x") >= value).count()
    return below >= low * n and above >= high * n


def test_approximate_percentiles_meet_their_rank_bound(spark, mid_dir):
    table = jobs.materialized_training(spark, mid_dir)
    for r in jobs.approx_pollutant_percentiles(spark, mid_dir).collect():
        assert r["column"] in PRESENT_COLUMNS
        assert _rank_ok(table, r["column"], r["percentile"], 0.89, 0.09)


def test_approximate_medians_meet_their_rank_bound(spark, mid_dir):
    table = jobs.materialized_training(spark, mid_dir)
    rows = jobs.approx_feature_medians(spark, mid_dir).collect()
    assert [r["feature"] for r in rows] == IMPUTED_FEATURES
    for r in rows:
        assert _rank_ok(table, r["feature"], r["median"], 0.49, 0.49)


def test_sample_has_exact_size_and_distinct_keys(spark, mid_dir):
    total = jobs.materialized_training(spark, mid_dir).count()
    rows = jobs.sample_rows(spark, mid_dir, n=100, seed=5).collect()
    assert len(rows) == min(100, total)
    assert len({(r["station_code"], r["hour_ts"]) for r in rows}) == len(rows)
    again = jobs.sample_rows(spark, mid_dir, n=100, seed=5).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again))


def test_split_share_is_within_bounds(spark, mid_dir):
    split = jobs.split_train_test(spark, mid_dir).collect()
    n = len(split)
    share = sum(r["is_test"] for r in split) / n
    assert abs(share - 0.3) <= 3 * (0.21 / n) ** 0.5


def test_serving_views_are_sql_visible(spark, mid_dir):
    rows = jobs.read_serving_views(spark, mid_dir).collect()
    assert rows and all(r["band"] in (0, 1, 2) for r in rows if r["prediction"] is not None)
    assert spark.sql("SELECT count(*) FROM error_view").first()[0] == 12
    keys = spark.sql("SELECT longitude, latitude, pollutant, count(*) c FROM forecast_view GROUP BY 1, 2, 3")
    assert keys.where("c > 1").count() == 0


def test_live_forecast_error_has_every_band_per_pollutant(spark, mid_dir):
    rows = jobs.forecast_error_live(spark, mid_dir).collect()
    by_pollutant = {}
    for r in rows:
        by_pollutant.setdefault(r["pollutant"], []).append(r)
    assert by_pollutant and all(sorted(x["band"] for x in v) == [0, 1, 2] for v in by_pollutant.values())
    assert all(r["n"] >= 0 and (r["mre"] is None or r["mre"] >= 0) for r in rows)
    assert all(sum(x["n"] for x in v) > 0 for v in by_pollutant.values())
