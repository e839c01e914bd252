"""Reports over the international measurements feed: grids, warnings, rankings, place lists."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerocast.functions.categories import air_quality_category
from aerocast.functions.pollutants import GRID_PARAMETERS, canonical_pollutant, grid_parameter
from aerocast.operators.series import dedupe_by_time, latest_per_key, number_rows, trailing_mean

WARNING_POLLUTANTS = ["PM10", "PM25", "O3", "NO2"]
# Rows averaged per pollutant (its averaging period, in hourly rows).
AVERAGING_ROWS = {"PM10": 24, "PM25": 24, "O3": 8, "NO2": 1}


def with_pollutant(measurements: DataFrame) -> DataFrame:
    return measurements.withColumn("pollutant", canonical_pollutant("parameter"))


def air_quality_categories(measurements: DataFrame) -> DataFrame:
    """Every forecast-pollutant measurement with its category 1-8."""
    rows = with_pollutant(measurements).where(F.col("pollutant").isin(*WARNING_POLLUTANTS))
    return rows.select("location", "pollutant", "date", "value",
                       air_quality_category(F.col("pollutant"), F.col("value")).alias("category"))


def trailing_average(measurements: DataFrame) -> DataFrame:
    """Trailing mean over each series' newest N rows, N set by the pollutant."""
    rows = with_pollutant(measurements).where(F.col("pollutant").isin(*WARNING_POLLUTANTS))
    series = dedupe_by_time(rows, ["location", "pollutant"])
    keys = ["location", "pollutant"]
    avg = None
    for n in sorted(set(AVERAGING_ROWS.values())):
        codes = [p for p, k in AVERAGING_ROWS.items() if k == n]
        m = trailing_mean(F.col("value"), keys, "date", n)
        cond = F.col("pollutant").isin(*codes)
        avg = F.when(cond, m) if avg is None else avg.when(cond, m)
    return series.select("location", "pollutant", "date", avg.alias("average"))


def pollution_warnings(measurements: DataFrame, as_of: Column) -> DataFrame:
    """Current category per location and pollutant from the trailing mean at ``as_of``.

    Only rows in (as_of - 24 h, as_of] count; per time the highest value is kept;
    the newest N times are averaged (null takes a slot, not the divisor).
    """
    window = (F.col("date") > as_of - F.expr("INTERVAL 24 HOURS")) & (F.col("date") <= as_of)
    rows = with_pollutant(measurements).where(window & F.col("pollutant").isin(*WARNING_POLLUTANTS))
    per_time = rows.groupBy("location", "pollutant", "date").agg(F.max("value").alias("value"))
    newest = Window.partitionBy("location", "pollutant").orderBy(F.col("date").desc())
    n = F.lit(None).cast("int")
    for p, k in AVERAGING_ROWS.items():
        n = F.when(F.col("pollutant") == p, F.lit(k)).otherwise(n)
    ranked = per_time.withColumn("slot", F.row_number().over(newest)).where(F.col("slot") <= n)
    warnings = ranked.groupBy("location", "pollutant").agg(
        F.max("date").alias("newest_date"), F.avg("value").alias("average"))
    return warnings.select("location", "pollutant", "newest_date", "average",
                           air_quality_category(F.col("pollutant"), F.col("average")).alias("category"))


def warning_counts_by_country(measurements: DataFrame, as_of: Column) -> DataFrame:
    """Locations per country, pollutant and category; a location's country is its greatest."""
    countries = measurements.groupBy("location").agg(F.max("country").alias("country"))
    warnings = pollution_warnings(measurements, as_of).join(countries, "location")
    return warnings.groupBy("country", "pollutant", "category").agg(F.count("*").alias("locations"))


def city_peaks(measurements: DataFrame, parameter: str) -> DataFrame:
    """Each city's peak reading of one parameter: on equal peaks the earliest date, then the smallest location."""
    wanted = grid_parameter(F.lit(parameter))
    rows = measurements.where(
        (grid_parameter("parameter") == wanted) & F.col("value").isNotNull() & F.col("city").isNotNull())
    peak = F.min_by(F.struct("value", "location", "date"),
                    F.struct(-F.col("value"), F.col("date"), F.col("location")))
    return rows.groupBy("city", "country").agg(peak.alias("p")).select(
        "city", "country", F.col("p.value").alias("peak"), F.col("p.location").alias("location"),
        F.col("p.date").alias("date"))


def city_ranking(measurements: DataFrame, parameter: str = "pm25", k: int = 10) -> DataFrame:
    """Top ``k`` cities by their peak reading of one parameter, worst first; only per-city rows are sorted."""
    top = city_peaks(measurements, parameter).orderBy(F.col("peak").desc(), "city", "country").limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("peak").desc(), "city", "country"))
    return top.select(rank.cast("int").alias("rank"), "city", "country", "peak", "location", "date")


def city_grid_by_name(measurements: DataFrame, parameter: str = "pm25", ascending: bool = True) -> DataFrame:
    """Every city's peak reading, numbered in Polish alphabetical order of the city names."""
    order = [F.collate("city", "pl"), F.col("country"), F.col("city")]
    cities = number_rows(city_peaks(measurements, parameter), [c.asc() if ascending else c.desc() for c in order])
    return cities.select(F.col("position").cast("int").alias("position"), "city", "country", "peak", "location", "date")


def measurement_grid(measurements: DataFrame) -> DataFrame:
    """One row per (location, date) with the greatest value per grid parameter, newest first."""
    p = grid_parameter("parameter")
    aggs = [F.max(F.when(p == g, F.col("value"))).alias(g) for g in GRID_PARAMETERS]
    grid = measurements.groupBy("location", "date").agg(*aggs)
    position = F.row_number().over(Window.partitionBy("location").orderBy(F.col("date").desc()))
    return grid.select("location", "date", position.cast("int").alias("position"), *GRID_PARAMETERS)


def sort_grid(measurements: DataFrame, column: str = "pm25", ascending: bool = False) -> DataFrame:
    """Position of each grid row within its location when sorted by ``column``, nulls last."""
    if column != "date" and column not in GRID_PARAMETERS:
        raise ValueError(f"unknown grid column {column!r}")
    grid = measurement_grid(measurements)
    key = F.col(column).asc_nulls_last() if ascending else F.col(column).desc_nulls_last()
    order = [key] if column == "date" else [key, F.col("date").desc()]
    position = F.row_number().over(Window.partitionBy("location").orderBy(*order))
    return grid.select("location", "date", position.cast("int").alias("position"))


def available_columns(measurements: DataFrame, allowed: list[str] | None = None) -> DataFrame:
    """Per location, the allowed grid columns holding at least one value, with the count."""
    allowed = [c for c in GRID_PARAMETERS if allowed is None or c in allowed]
    grid = measurement_grid(measurements)
    counts = grid.groupBy("location").agg(*[F.count(c).alias(c) for c in allowed])
    long = counts.unpivot("location", allowed, "column", "values")
    return long.where(F.col("values") > 0)


def filter_measurements(measurements: DataFrame, country: str, parameter: str,
                        start_date: str | dt.date, end_date: str | dt.date) -> DataFrame:
    """Rows of one country and parameter over whole UTC days [start_date, end_date]."""
    start = dt.date.fromisoformat(str(start_date))
    end = dt.date.fromisoformat(str(end_date)) + dt.timedelta(days=1)
    lo = dt.datetime.combine(start, dt.time(), tzinfo=dt.timezone.utc)
    hi = dt.datetime.combine(end, dt.time(), tzinfo=dt.timezone.utc)
    return measurements.where(
        (F.col("country") == country)
        & (grid_parameter("parameter") == grid_parameter(F.lit(parameter)))
        & (F.col("date") >= F.lit(lo)) & (F.col("date") < F.lit(hi))
    ).select("location", "city", "country", "parameter", "value", "unit", "date")


def location_day(measurements: DataFrame, location: str | None, as_of: dt.datetime | None = None) -> DataFrame:
    """Rows of one location from 24 hours to 1 hour before ``as_of``, by default the newest date of all rows."""
    newest = F.lit(as_of).cast("timestamp") if as_of else measurements.agg(F.max("date").alias("date")).scalar()
    hour = F.expr("INTERVAL 1 HOUR")
    return measurements.where((F.col("location") == F.lit(location)) & (F.col("date") >= newest - hour * 24)
                              & (F.col("date") <= newest - hour)).select(
        "location", "city", "country", "parameter", "value", "unit", "date")


def pollution_episodes(measurements: DataFrame, min_category: int = 3) -> DataFrame:
    """Longest runs of consecutive hours whose worst category is ``min_category`` to 7."""
    series = ["location", "pollutant"]
    hours = air_quality_categories(measurements).where(F.col("category").between(min_category, 7)).groupBy(
        *series, F.date_trunc("hour", "date").alias("hour")).agg(
        F.max("value").alias("peak"), F.max("category").alias("worst"))
    # Hours of one run keep the same distance to their position in the series.
    place = F.row_number().over(Window.partitionBy(*series).orderBy("hour"))
    return hours.withColumn("run", F.unix_seconds("hour") / 3600 - place).groupBy(*series, "run").agg(
        F.min("hour").alias("start_hour"), F.max("hour").alias("end_hour"), F.count("*").alias("hours"),
        F.max("peak").alias("peak"), F.max("worst").cast("int").alias("worst_category")).drop("run")


def list_places(measurements: DataFrame, cap: int | None = None) -> DataFrame:
    """Countries, cities per country and locations per city, each ordered by lower-cased name;
    with ``cap``, only the first so many cities and locations of each list."""
    countries = measurements.select(F.lit("country").alias("level"), F.lit(None).cast("string").alias("parent"),
                                    F.col("country").alias("name"))
    cities = measurements.select(F.lit("city").alias("level"), F.col("country").alias("parent"),
                                 F.col("city").alias("name"))
    locations = measurements.where(F.col("city").isNotNull()).select(
        F.lit("location").alias("level"), F.col("city").alias("parent"), F.col("location").alias("name"))
    names = countries.unionByName(cities).unionByName(locations).where(F.col("name").isNotNull()).distinct()
    order = Window.partitionBy("level", "parent").orderBy(F.lower("name"), "name")
    ranked = names.withColumn("position", F.row_number().over(order).cast("int"))
    return ranked.where((F.col("level") == "country") | (F.col("position") <= cap)) if cap else ranked


def dedupe_measurements(measurements: DataFrame) -> DataFrame:
    return dedupe_by_time(measurements, ["location", "parameter"])


def latest_measurements(measurements: DataFrame) -> DataFrame:
    return latest_per_key(measurements, ["location", "parameter"])

