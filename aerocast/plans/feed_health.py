"""Freshness of the landed sensor feed and the catalogue of pollutant spellings."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant, display_name
from aerocast.functions.timeparse import FEED_ZONE, wall_clock_to_utc
from aerocast.operators.nearest import chord, in_touching_cubes

# A reading counts as fresh for one hour plus 0.2% (3607.2 s).
FRESHNESS_LIMIT_SECONDS = 3607.2
EPOCH = "1970-01-01 00:00:00"


def newest_reading_per_sensor(series: DataFrame) -> DataFrame:
    """Per sensor, the newest reading time of its latest document.

    The newest time is the greatest date among the values, whatever the value; an
    empty or null series, or an error document, gives 1970-01-01 UTC. The latest
    document is the one fetched last (on a tie, the one with the newer date).
    """
    dates = F.transform("values", lambda e: e.getField("date"))
    newest_text = F.array_max(F.filter(dates, lambda d: d.isNotNull()))
    newest = F.coalesce(
        F.when(F.col("error").isNull(), wall_clock_to_utc(newest_text, FEED_ZONE)),
        F.to_timestamp(F.lit(EPOCH)),
    )
    docs = series.select("sensor_id", "fetched_at", newest.alias("newest"))
    return docs.groupBy("sensor_id").agg(
        F.max_by("newest", F.struct("fetched_at", "newest")).alias("newest_reading"))


def age_exceeds(as_of: Column, ts: Column, limit: float = FRESHNESS_LIMIT_SECONDS) -> Column:
    """True when ``as_of - ts`` exceeds ``limit`` seconds in total (not modulo a day)."""
    return (F.unix_micros(as_of) - F.unix_micros(ts)) > F.lit(int(limit * 1_000_000))


def stale_sensors(sensors: DataFrame, series: DataFrame, as_of: Column) -> DataFrame:
    """Every known sensor with its newest reading and whether it is stale at ``as_of``."""
    newest = newest_reading_per_sensor(series)
    known = sensors.select(F.col("id").alias("sensor_id"))
    rows = known.join(newest, "sensor_id", "left")
    stale = F.col("newest_reading").isNull() | age_exceeds(as_of, F.col("newest_reading"))
    return rows.select("sensor_id", "newest_reading", stale.alias("stale"))


def feed_freshness(series: DataFrame, as_of: Column) -> DataFrame:
    """The newest-reading time shared by most sensors (earliest on ties), its sensor
    count, and whether it is older than the freshness limit. Exactly one row."""
    counts = newest_reading_per_sensor(series).groupBy("newest_reading").agg(F.count("*").alias("sensors"))
    common = counts.agg(F.min_by(F.struct("newest_reading", "sensors"),
                                 F.struct(-F.col("sensors"), F.col("newest_reading"))).alias("c"))
    return common.select(
        F.col("c.newest_reading").alias("common_newest"),
        F.col("c.sensors").alias("sensors"),
        age_exceeds(as_of, F.col("c.newest_reading")).alias("stale"),
    )


def normalize_pollutant_codes(sensors: DataFrame, measurements: DataFrame) -> DataFrame:
    """Every raw pollutant spelling with its canonical code, display name and row count."""
    raw = (
        sensors.select(F.col("param.paramCode").alias("raw"))
        .unionByName(sensors.select(F.col("param.paramFormula").alias("raw")))
        .unionByName(measurements.select(F.col("parameter").alias("raw")))
        .where(F.col("raw").isNotNull())
    )
    counted = raw.groupBy("raw").agg(F.count("*").alias("rows"))
    code = canonical_pollutant(F.col("raw"), trim=True)
    return counted.select(
        "raw", code.alias("code"), display_name(code).alias("display"),
        code.isin(*FORECAST_POLLUTANTS).alias("forecast"), "rows",
    )


def _archived_values(archive: DataFrame) -> DataFrame:
    """sensor_id, hour and value of the archived readings that have one; NaN counts as none."""
    value = F.when(~F.isnan("measurement_value"), F.col("measurement_value"))
    return archive.select("sensor_id", wall_clock_to_utc("measurement_date", FEED_ZONE).alias("hour"), value.alias("value")).where(
        "hour is not null and value is not null")


def _findings(sensors: DataFrame, known: DataFrame, compared: DataFrame) -> DataFrame:
    """Every sensor with its number of neighbours and a summary of its compared hours (sensor_id, away, beyond)."""
    found = compared.groupBy("sensor_id").agg(
        F.count("*").alias("hours"), F.median("away").alias("bias"), F.count_if("beyond").alias("outside"))
    return sensors.join(known, "sensor_id", "left").join(found, "sensor_id", "left").select(
        "sensor_id", "pollutant", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("neighbours", "hours")], "bias",
        F.coalesce("outside", F.lit(0)).alias("outside"))


def neighbour_check(sensors: DataFrame, near: DataFrame, archive: DataFrame) -> DataFrame:
    """Each sensor's values beside those of its neighbours in the same hour, for chosen pairs of stations.

    ``sensors`` has sensor_id, pollutant and station_id, ``near`` the pairs (id, near_id) of stations that are close.
    ``bias`` is the median distance from the neighbours' median, ``outside`` counts the hours beyond all of two or
    more neighbours. Sensors without values or neighbours are listed too. NaN counts as no value. Every value is
    sent to each neighbour: where they are many, use ``neighbour_check_within``."""
    others = sensors.select("pollutant", F.col("sensor_id").alias("near_sensor"), F.col("station_id").alias("near_id"))
    pairs = sensors.join(near, F.col("station_id") == F.col("id")).join(others, ["pollutant", "near_id"]).select(
        "sensor_id", "near_sensor")
    hourly = _archived_values(archive).groupBy("sensor_id", "hour").agg(F.min("value").alias("value"))
    around = hourly.withColumnRenamed("sensor_id", "near_sensor").join(pairs, "near_sensor").groupBy("sensor_id", "hour").agg(
        F.median("value").alias("middle"), F.min("value").alias("low"), F.max("value").alias("high"), F.count("*").alias("n"))
    beyond = (F.col("n") >= 2) & ~F.col("value").between(F.col("low"), F.col("high"))
    compared = hourly.join(around, ["sensor_id", "hour"]).select(
        "sensor_id", (F.col("value") - F.col("middle")).alias("away"), beyond.alias("beyond"))
    return _findings(sensors, pairs.groupBy("sensor_id").agg(F.count("*").alias("neighbours")), compared)


HOURS = [f"h{i}" for i in range(24)]


def _neighbours(points: np.ndarray, station: np.ndarray, own: np.ndarray, reach: float) -> Iterator[tuple[int, np.ndarray]]:
    """The places in the arrays of each ``own`` sensor and of its neighbours."""
    for i in np.flatnonzero(own):
        close = np.square(points - points[i]).sum(axis=1) <= reach * reach
        yield i, np.flatnonzero(close & (station != station[i]))


def _arrays(block: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return block[["px", "py", "pz"]].to_numpy(), block["station_id"].to_numpy(), block["own"].to_numpy()


def _count_neighbours(reach: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(block: pd.DataFrame) -> pd.DataFrame:
        found = [(i, len(near)) for i, near in _neighbours(*_arrays(block), reach)]
        return pd.DataFrame({"sensor_id": block["sensor_id"].iloc[[i for i, _ in found]].to_numpy(), "neighbours": [n for _, n in found]})

    return count


def _compare_days(reach: float) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Compares the sensors of a cube with their neighbours in each hour, day by day."""
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("day")
        arrays, every_value = _arrays(block), block[HOURS].to_numpy(np.float64)
        starts = np.flatnonzero(np.r_[True, block["day"].to_numpy()[1:] != block["day"].to_numpy()[:-1]])
        rows, aways, outside = [], [], []
        for start, end in zip(starts, [*starts[1:], len(block)], strict=True):
            values = np.ascontiguousarray(every_value[start:end].T)
            for i, near in _neighbours(*[a[start:end] for a in arrays], reach):
                if len(near) == 0:
                    continue
                around = np.sort(values[:, near], axis=1)  # missing ones last
                n = (~np.isnan(around)).sum(axis=1)
                hours = np.flatnonzero((n > 0) & ~np.isnan(values[:, i]))
                value, n = values[hours, i], n[hours]
                rows.append(np.full(len(hours), start + i))
                aways.append(value - (around[hours, (n - 1) // 2] + around[hours, n // 2]) / 2)
                outside.append((n >= 2) & ((value < around[hours, 0]) | (value > around[hours, n - 1])))
        ids = block["sensor_id"].to_numpy()[np.concatenate([np.zeros(0, np.int64), *rows])]
        return pd.DataFrame({"sensor_id": ids, "away": np.concatenate([np.zeros(0), *aways]),
                             "beyond": np.concatenate([np.zeros(0, bool), *outside])})

    return compare


def neighbour_check_within(sensors: DataFrame, archive: DataFrame, radius_m: float) -> DataFrame:
    """``neighbour_check`` with all sensors of the same pollutant at other stations at most ``radius_m`` away.

    ``sensors`` also has the lat and lon of its station. The globe is cut into cubes: a sensor's values are
    sent once to each cube that it may have neighbours in, however many they are, and compared there month by month."""
    cubes = in_touching_cubes(sensors, radius_m).drop("lat", "lon")
    cube, reach = ["pollutant", "x", "y", "z"], chord(radius_m)
    slot = F.hour("hour")
    days = _archived_values(archive).groupBy(
        "sensor_id", (F.col("hour") - F.make_dt_interval(F.lit(0), slot)).alias("day")).agg(
        *[F.min(F.when(slot == i, F.col("value"))).alias(h) for i, h in enumerate(HOURS)])
    id_type = sensors.schema["sensor_id"].dataType.simpleString()
    known = cubes.groupBy(*cube).applyInPandas(_count_neighbours(reach), f"sensor_id {id_type}, neighbours bigint")
    compared = cubes.join(days, "sensor_id").groupBy(*cube, F.date_trunc("month", "day").alias("month")).applyInPandas(
        _compare_days(reach), f"sensor_id {id_type}, away double, beyond boolean")
    return _findings(sensors, known, compared)
