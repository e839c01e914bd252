"""Archives whose files differ in columns and number types."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from aerocast import jobs
from aerocast.sources.drifting import read_drifting
from aerocast.sources.tables import read_table

SCHEMA = "name string, temp double, rain double, n bigint"


def test_files_of_any_types_are_one_table(spark, tmp_path):
    files = [("name string, temp double, n int", [("a", 1.5, 1)]), ("name string, temp bigint", [("b", 2), ("b", 2)]),
             ("temp int, extra string", [(3, "x")]), ("name string, temp double, rain double", [("c", None, 0.25)]),
             ("name string, n bigint", [("d", 1 << 40)])]
    want = [("a", 1.5, None, 1), ("b", 2.0, None, None), ("b", 2.0, None, None), (None, 3.0, None, None),
            ("c", None, 0.25, None), ("d", None, None, 1 << 40)]
    for order in (files, files[::-1]):
        folder = str(tmp_path / f"archive{order is files}")
        for i, (schema, rows) in enumerate(order):
            spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/batch={i}")
        table = read_drifting(spark, folder, SCHEMA)
        assert table.schema == T.StructType.fromDDL(SCHEMA)
        assert sorted(map(tuple, table.collect()), key=str) == sorted(want, key=str)


def test_a_number_that_does_not_fit_is_an_error(spark, tmp_path):
    spark.createDataFrame([("1e400",)], "n string").write.parquet(str(tmp_path / "a"))
    with pytest.raises(Exception, match="CAST"):
        read_drifting(spark, str(tmp_path / "a"), "n bigint").collect()


def test_an_archive_without_rain_and_snow_still_joins(spark, small_dir, tmp_path):
    air, weather = (spark.read.parquet(f"{small_dir}/{t}.parquet") for t in ("air_archive", "weather_archive"))
    air.write.parquet(str(tmp_path / "air_archive.parquet"))
    dry = weather.drop("snow_1h", "rain_1h")
    dry.where("dt % 2 = 0").withColumn("main_pressure", F.col("main_pressure").cast("double")).write.parquet(
        str(tmp_path / "weather_archive.parquet/a=1"))
    dry.where("dt % 2 = 1").write.parquet(str(tmp_path / "weather_archive.parquet/a=2"))
    assert read_table(spark, str(tmp_path), "weather_archive").count() == weather.count()
    joined = jobs.join_air_weather_hourly(spark, str(tmp_path))
    assert joined.count() == jobs.join_air_weather_hourly(spark, small_dir).count() > 0
    assert joined.where("snow_1h != 0 or rain_1h != 0").isEmpty()
    assert jobs.archive_training_rows(spark, str(tmp_path)).count() > 0
