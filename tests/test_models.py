"""Model properties: beats the mean on a planted signal, survives save and load, each
pollutant is scored by its own model, and the quality law holds on the real tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from aerocast import jobs
from aerocast.functions.errors import relative_error
from aerocast.plans import models
from aerocast.plans.history import IMPUTED_FEATURES, PRESENT_COLUMNS
from aerocast.streaming import live
from tests.conftest import data_root


def _planted(spark, n=600):
    """Made-up training rows whose next-hour NO2 follows the current reading."""
    rows = []
    base = dt.datetime(2024, 1, 1)
    for i in range(n):
        present = 10.0 + (i * 37 % 90)
        future = 0.8 * present + 5.0 + ((i * 13) % 7 - 3) * 0.5
        rows.append((f"S{i % 5}", base + dt.timedelta(hours=i), present, future, 270.0 + i % 10, 1000.0, 80.0, 2.0,
                     180.0, 50.0, 0.0, 0.0, 1, i % 24, i % 7))
    schema = ("station_code string, hour_ts timestamp, NO2_present double, NO2_future double, main_temp double, "
              "main_pressure double, main_humidity double, wind_speed double, wind_deg double, clouds_all double, "
              "snow_1h double, rain_1h double, month int, hour int, weekday int")
    return spark.createDataFrame(rows, schema)


def _mre(df):
    return df.select(F.avg(relative_error(F.col("prediction"), F.col("label")))).first()[0]


def test_models_beat_the_mean_on_a_planted_signal_and_survive_save_load(spark):
    table = _planted(spark)
    run = models.fit_models(table, ["station_code", "hour_ts"], pollutants=["NO2"], seed=1)
    for algo in ("GBT", "RF"):
        scored = run.scored.where(F.col("model_type") == algo)
        assert _mre(scored) < _mre(run.baseline)
    folder = tempfile.mkdtemp(prefix="models-")
    medians = spark.createDataFrame([(f, 1.0) for f in IMPUTED_FEATURES], "feature string, median double")
    saved = models.save_run(run, {"NO2": "GBT"}, folder, medians)
    loaded, loaded_medians = models.load_run(spark, saved)
    rows = models.complete_rows(table, "NO2")
    before = run.models[("NO2", "GBT")].transform(rows).select("prediction").collect()
    after = loaded["NO2"].transform(rows).select("prediction").collect()
    assert before == after and loaded_medians.count() == 11


class _Constant:
    """A stand-in model that predicts one constant."""

    def __init__(self, value):
        self.value = value

    def transform(self, df):
        return df.withColumn("prediction", F.lit(self.value))


def test_each_pollutant_is_scored_by_its_own_model(spark):
    feats = spark.createDataFrame([("PM10", 1.0), ("PM25", 2.0), ("NO2", 3.0)], "pollutant string, measurement_value double")
    fake = {"PM10": _Constant(10.0), "PM25": _Constant(25.0), "NO2": _Constant(2.0)}
    got = {r["pollutant"]: r["prediction"] for r in live.score_with_models(feats, fake).collect()}
    assert got == {"PM10": 10.0, "PM25": 25.0, "NO2": 2.0}


def test_quality_law_on_history_tables(spark):
    data_dir = os.path.join(data_root(), "sf0.01")
    run = jobs._training_run(spark, data_dir)
    metrics = {(r["pollutant"], r["model_type"]): r["mre"]
               for r in run["metrics"].where(F.col("band").isNull()).collect()}
    base = run["run"].baseline
    for (pollutant, algo), mre in metrics.items():
        baseline = _mre(base.where(F.col("pollutant") == pollutant))
        assert mre <= baseline, (pollutant, algo, mre, baseline)
    bands = run["metrics"].where(F.col("band").isNotNull()).groupBy("pollutant", "model_type").count().collect()
    assert all(r["count"] == 3 for r in bands)


def test_backtest_learns_only_from_the_past(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # The reading doubles every hour within a day, up to the last quarter, in which it stays the same.
    rows = [(start + dt.timedelta(hours=h), float(2 ** (h % 5)), float(2 ** (h % 5)) * (2 if h < 75 else 1)) for h in range(100)]
    table = spark.createDataFrame(rows, "hour_ts timestamp, NO2_present double, NO2_future double")
    others = {c: F.lit(1.0) for c in [*IMPUTED_FEATURES, *PRESENT_COLUMNS] if c != "NO2_present"}
    others |= {f"{p}_future": F.lit(None).cast("double") for p in ("O3", "PM10", "PM25")}
    table = table.withColumns(others).withColumn("NO2_future", F.when(F.col("hour_ts") > F.lit(start), F.col("NO2_future")))
    got = {(r.pollutant, r.slice): r for r in models.backtest(table).collect()}
    assert len(got) == 12
    no2 = [got["NO2", k] for k in (2, 3, 4)]
    assert [r.n_train for r in no2] == [23, 48, 73] and [r.n_test for r in no2] == [25, 25, 25]
    assert [round(r.persistence_mre, 6) for r in no2] == [0.5, 0.5, 0.0]
    assert no2[1].mre < 0.2 and no2[2].mre > 0.5  # what is only true later has not been learned
    assert all(got["O3", k].mre is None and got["O3", k].n_test == 0 for k in (2, 3, 4))
    assert len(models.backtest(table.limit(0)).collect()) == 12
