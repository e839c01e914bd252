"""The live service outlives its process: models, views and stream position stay in one folder."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from aerocast import jobs
from tests.conftest import data_root


def test_service_resumes_with_new_messages_and_newer_models(spark):
    source = os.path.join(data_root(), "sf0.01")
    data_dir, service = tempfile.mkdtemp(prefix="feeds-"), tempfile.mkdtemp(prefix="service-")
    for path in glob.glob(f"{source}/*.parquet"):
        if not path.endswith("_messages.parquet"):
            os.symlink(path, os.path.join(data_dir, os.path.basename(path)))
    topics = {t: spark.read.parquet(f"{source}/{t}.parquet") for t in ("air_messages", "weather_messages")}
    low, high = topics["air_messages"].agg(F.min("timestamp"), F.max("timestamp")).first()
    middle = F.lit(low + (high - low) / 2)

    def land(later: bool) -> None:
        for name, rows in topics.items():
            part = rows.where((F.col("timestamp") > middle) == F.lit(later))
            part.coalesce(1).write.mode("append").parquet(f"{data_dir}/{name}.parquet")

    def newest(forecasts):
        return forecasts.agg(F.max("timestamp"), F.count("*")).first()

    land(later=False)
    jobs.train_models(spark, source, service_dir=service)
    first_time, first_count = newest(jobs.forecast_live(spark, data_dir, service))
    assert first_count > 0
    first_run = jobs.read_serving_views(spark, data_dir, service).agg(F.max("error_run_ts")).first()[0]

    jobs.retrain_recent(spark, source, service_dir=service)
    land(later=True)
    views = jobs.read_serving_views(spark, data_dir, service).collect()
    assert max(r["timestamp"] for r in views) > first_time
    assert len({(r["longitude"], r["latitude"], r["pollutant"]) for r in views}) == len(views) >= first_count
    assert {r["error_run_ts"] > first_run for r in views if r["error_run_ts"]} == {True}
    whole = jobs.stream_air_weather_join(spark, source).agg(F.max("weather_timestamp")).first()[0]
    assert max(r["timestamp"] for r in views) == whole
