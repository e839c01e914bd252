"""One entry point per query: ``fn(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``. Parameters that depend
on the clock (``as_of``) default to the newest time found in the data, so a job run
over a landed folder reports as of the end of that folder. Jobs that stream, write
views or train models work in a fresh folder under the shared checkpoint location.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aerocast.functions.errors import band_label, percent_text
from aerocast.functions.geo import geo_key, parse_coordinate
from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.functions.timeparse import FEED_ZONE
from aerocast.operators import sampling, stats
from aerocast.operators.nearest import nearest_places
from aerocast.plans import archive as archive_plans
from aerocast.plans import feed_health, history, live_views, models, reports
from aerocast.session import checkpoint_root, new_work_dir, prepare
from aerocast.sources import feeds, messages, registry, sheets, weather_history
from aerocast.sources.archive import flush_time, recent_archive
from aerocast.sources.tables import read_table, table_path
from aerocast.streaming import jobs as streams
from aerocast.streaming import alerts, gaps, live
from aerocast.streaming.publishing import start_publishing
from aerocast.streaming.sources import landed_messages, message_stream, parquet_stream
from aerocast.streaming.views import read_view, write_view_batch


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(prepare(spark), data_dir, name)


# ---------------------------------------------------------------- history sheets

def read_hourly_sheets(spark, data_dir):
    """Long table (sheet, pollutant, station code, UTC hour, value) of the hourly forecast
    sheets, whatever their header layout."""
    return sheets.read_hourly_sheets(_t(spark, data_dir, "hourly_sheets"))


def resolve_stations(spark, data_dir):
    """Alias table mapping every current or old station code to one registry station and its coordinates."""
    return registry.resolve_stations(_t(spark, data_dir, "station_registry"))


def keep_known_stations(spark, data_dir):
    """Sheet cells whose station code the registry knows, as a current or an old code."""
    cells = sheets.read_hourly_sheets(_t(spark, data_dir, "hourly_sheets"))
    return registry.keep_known_stations(cells, _t(spark, data_dir, "station_registry"))


def location_time_span(spark, data_dir):
    """Per registry place, the first and last hour its sheets hold a value: the span its weather history must cover."""
    return history.location_time_span(_t(spark, data_dir, "hourly_sheets"), _t(spark, data_dir, "station_registry"))


def backfill_ranges(spark, data_dir):
    """Candidate weather-history request ranges per place, starting every 30 days from the first hour."""
    return history.backfill_ranges(location_time_span(spark, data_dir))


def pending_locations(spark, data_dir):
    """Placed registry stations whose weather history file has not been saved yet."""
    return history.pending_locations(_t(spark, data_dir, "station_registry"), _t(spark, data_dir, "weather_history"))


def filter_valid_coordinates(spark, data_dir, bound: float = 0.0):
    """Registry stations north of ``bound`` latitude, so unplaced stations are not sent to the weather service."""
    return registry.filter_valid_coordinates(_t(spark, data_dir, "station_registry"), bound)


def read_weather_history(spark, data_dir):
    """One hourly weather row per entry of the saved history files, with the place from the file name."""
    return weather_history.read_weather_history(_t(spark, data_dir, "weather_history"))


def align_pollutants(spark, data_dir):
    """One row per registry station and UTC hour with the lowest value of each forecast pollutant."""
    return history.align_pollutants(_t(spark, data_dir, "hourly_sheets"), _t(spark, data_dir, "station_registry"))


def sheet_validation(spark, data_dir):
    """Quality row per sheet file: header layout, pollutant, marker row, data and other rows, unknown codes."""
    return sheets.sheet_validation(_t(spark, data_dir, "hourly_sheets"),
                                   registry.known_codes(_t(spark, data_dir, "station_registry")))


def sheet_rejects(spark, data_dir):
    """Per sheet file: whether it feeds the training table, why not, and its data and rejected rows."""
    return sheets.sheet_rejects(_t(spark, data_dir, "hourly_sheets"))


def history_coverage(spark, data_dir):
    """Per place, how many hours of its sheet span have weather history, to decide what to download again."""
    return history.history_coverage(_t(spark, data_dir, "hourly_sheets"), _t(spark, data_dir, "station_registry"),
                                    _t(spark, data_dir, "weather_history"))


def training_table(spark, data_dir) -> DataFrame:
    """The next-hour training table computed from the history tables."""
    return history.build_training_table(_t(spark, data_dir, "hourly_sheets"), _t(spark, data_dir, "station_registry"),
                                        _t(spark, data_dir, "weather_history"))


def build_training_table(spark, data_dir, out_dir: str | None = None):
    """The next-hour training table from sheets, registry and weather history, keyed by station and hour.

    The table, its feature medians and the reject counts of the sheets are written under ``out_dir``, by default a
    new folder in the shared working location."""
    return write_training_table(spark, data_dir, out_dir or new_work_dir(prepare(spark), "training-table"))


def write_training_table(spark, data_dir, out_dir: str) -> DataFrame:
    """Write the training table, its feature medians and the sheet reject counts under
    ``out_dir``; returns the written table read back (lineage cut)."""
    out = out_dir.rstrip("/")
    training_table(spark, data_dir).write.mode("overwrite").parquet(f"{out}/training")
    table = spark.read.parquet(f"{out}/training")
    stats.exact_medians(table, history.IMPUTED_FEATURES).coalesce(1).write.mode("overwrite").parquet(
        f"{out}/medians")
    sheets.sheet_rejects(_t(spark, data_dir, "hourly_sheets")).write.mode("overwrite").parquet(
        f"{out}/sheet_rejects")
    return table


_TABLES: dict[tuple, str] = {}


HISTORY = ("hourly_sheets", "station_registry", "weather_history")
TOPICS = ("air_messages", "weather_messages")


def _session_key(spark: SparkSession, data_dir: str, tables: tuple[str, ...]) -> tuple:
    """Names what a job has worked out from ``tables`` of ``data_dir``: it changes whenever a file of
    theirs is added, removed or rewritten, so stored results never outlive their input."""
    paths = [table_path(data_dir, t) for t in tables]
    files = reduce(DataFrame.unionByName, [spark.read.format("binaryFile").option("recursiveFileLookup", True).load(p).select(
        F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)").alias("file")) for p in paths])
    state = files.agg(F.count("*"), F.sum("file")).first()
    return spark.sparkContext.applicationId, checkpoint_root(prepare(spark)), data_dir, *state


def materialized_training(spark, data_dir) -> DataFrame:
    """The training table written once per data folder and application under the
    checkpoint root (with its medians and sheet rejects), read back with its lineage
    cut. The statistics and model jobs start from it instead of recomputing it from
    the sheets; it is written anew when the folder's files have changed."""
    key = _session_key(spark, data_dir, HISTORY)
    if key not in _TABLES:
        work = new_work_dir(spark, "training-table")
        write_training_table(spark, data_dir, work)
        _TABLES[key] = f"{work}/training"
    return spark.read.parquet(_TABLES[key])


def training_medians(spark, data_dir):
    """Exact medians of the eleven weather and calendar features, used to impute live features."""
    return stats.exact_medians(materialized_training(spark, data_dir), history.IMPUTED_FEATURES)


def approx_feature_medians(spark, data_dir):
    """Approximate medians of the eleven features, for tables too large to sort exactly."""
    return stats.approx_medians(materialized_training(spark, data_dir), history.IMPUTED_FEATURES)


def coverage_profile(spark, data_dir):
    """Non-null counts per training column, and rows with both or neither reading and label per pollutant."""
    pairs = {f"{p}_present": f"{p}_future" for p in FORECAST_POLLUTANTS}
    return stats.coverage_profile(materialized_training(spark, data_dir), history.TRAINING_VALUE_COLUMNS, pairs)


def rank_correlation(spark, data_dir):
    """Spearman correlation of every pair of training columns on their pairwise-complete rows."""
    return stats.spearman_pairs(materialized_training(spark, data_dir), history.TRAINING_VALUE_COLUMNS)


def histogram(spark, data_dir):
    """30-bin equal-width density histogram of each pollutant reading of the training table."""
    return stats.histogram(materialized_training(spark, data_dir), history.PRESENT_COLUMNS, bins=30)


def pollutant_percentiles(spark, data_dir, q: float = 0.9):
    """Exact interpolated q-th percentile of each pollutant reading of the training table."""
    return stats.exact_percentiles(materialized_training(spark, data_dir), history.PRESENT_COLUMNS, q)


def approx_pollutant_percentiles(spark, data_dir, q: float = 0.9):
    """Approximate q-th percentile of each pollutant reading, within 1% of rank."""
    return stats.approx_percentiles(materialized_training(spark, data_dir), history.PRESENT_COLUMNS, q)


def feature_drift(spark, data_dir, as_of: str | None = None, days: int = 7):
    """How far the readings and weather archived in the ``days`` before ``as_of`` (default: the newest date with
    training rows) have moved away from the training table, as a population stability index per feature."""
    air, weather = _t(spark, data_dir, "air_archive"), _t(spark, data_dir, "weather_archive")
    if as_of is None:
        newest = archive_plans.archive_training_rows(air, weather).agg(F.max("hour")).select(
            F.to_date(F.from_utc_timestamp("max(hour)", FEED_ZONE))).first()[0]
        as_of = str(newest or dt.date.today())
    return stats.population_shift(materialized_training(spark, data_dir),
                                  archive_plans.recent_training_rows(air, weather, as_of, days),
                                  history.PRESENT_COLUMNS + history.WEATHER_FEATURES).withColumnsRenamed(
        {"n_before": "n_training", "n_after": "n_recent"})


def flag_extremes(spark, data_dir, q: float = 0.9):
    """Training rows flagged when any reading is above its column's q-th percentile.

    The four percentiles are one map, attached as a scalar subquery."""
    table = materialized_training(spark, data_dir)
    limits = stats.exact_percentiles(table, history.PRESENT_COLUMNS, q).agg(
        F.map_from_entries(F.collect_list(F.struct("column", "percentile")))).scalar()
    above = [F.coalesce(F.col(c) > limits[c], F.lit(False)) for c in history.PRESENT_COLUMNS]
    return table.select("station_code", "hour_ts", F.greatest(*above).alias("extreme"))


def sample_rows(spark, data_dir, n: int = 49_000, seed: int = 42):
    """Seeded sample of exactly n training rows, the same under any partitioning."""
    table = materialized_training(spark, data_dir).select(
        "station_code", "hour_ts", "NO2_present", "PM10_present", "NO2_future", "PM10_future")
    return sampling.sample_rows(table, history.TRAINING_KEYS, n, seed)


def split_train_test(spark, data_dir, fraction: float = 0.7, seed: int = models.DEFAULT_SEED):
    """The seeded 70/30 train/test assignment shared by all models, fixed by row keys and seed."""
    table = materialized_training(spark, data_dir).select(*history.TRAINING_KEYS)
    return sampling.split_train_test(table, history.TRAINING_KEYS, fraction, seed)


# ---------------------------------------------------------------- models

_RUNS: dict[tuple, dict] = {}


def _publish_run(run: models.TrainingRun, chosen: dict[str, str], medians: DataFrame, metrics: DataFrame,
                 service_dir: str) -> None:
    """Add a training run to a live service: its models to the model store and the errors of
    the chosen ones to the error view, where they replace those of earlier runs."""
    models.save_run(run, chosen, f"{service_dir}/models", medians)
    picked = F.concat_ws("/", "pollutant", "model_type").isin([f"{p}/{algo}" for p, algo in chosen.items()])
    errors = metrics.where(F.col("band").isNotNull() & picked).select(
        "pollutant", "band", "mre", F.lit(run.run_ts).alias("timestamp"))
    write_view_batch(errors, f"{service_dir}/error_view", models.run_stamp(run.run_ts), ["pollutant", "band"],
                     ["timestamp"])


def _training_run(spark: SparkSession, data_dir: str, seed: int = models.DEFAULT_SEED,
                  algorithms: tuple[str, ...] = ("GBT", "RF")) -> dict:
    """Train (once per data folder, seed and algorithms in this session) and publish a run:
    chosen models with medians, CSV summaries and the error view rows."""
    key = (*_session_key(spark, data_dir, HISTORY), seed, algorithms)
    if key in _RUNS:
        return _RUNS[key]
    work = new_work_dir(prepare(spark), "training")
    table = materialized_training(spark, data_dir)
    training_medians(spark, data_dir).coalesce(1).write.mode("overwrite").parquet(f"{work}/medians")
    run = models.fit_models(table, history.TRAINING_KEYS, algorithms=list(algorithms), seed=seed)
    metrics = models.evaluate(run.scored)
    metrics.write.mode("overwrite").parquet(f"{work}/metrics")
    metrics = spark.read.parquet(f"{work}/metrics")
    best = models.select_best(metrics)
    chosen = {r["pollutant"]: r["model_type"] for r in best.collect()}
    medians = spark.read.parquet(f"{work}/medians")
    _publish_run(run, chosen, medians, metrics, work)
    stamp = models.run_stamp(run.run_ts)
    metrics.where(F.col("band").isNull()).drop("band").coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{work}/summaries/{stamp}/overall")
    metrics.where(F.col("band").isNotNull()).coalesce(1).write.mode("overwrite").option(
        "header", True).csv(f"{work}/summaries/{stamp}/by_band")
    n_train = spark.createDataFrame([(p, a, int(n)) for (p, a), n in run.n_train.items()],
                                    "pollutant string, model_type string, n_train bigint")
    out = {"work": work, "table": table, "run": run, "metrics": metrics, "best": best, "chosen": chosen,
           "medians": medians, "n_train": n_train}
    _RUNS[key] = out
    return out


def train_models(spark, data_dir, service_dir: str | None = None):
    """Boosted trees and random forests per pollutant: relative test error overall (band null) and per level band.

    With ``service_dir`` the live service kept there uses these models from its next start."""
    r = _training_run(spark, data_dir)
    if service_dir:
        _publish_run(r["run"], r["chosen"], r["medians"], r["metrics"], service_dir)
    return r["metrics"].select("pollutant", "model_type", "band", "mre", "n_test")


def _single_algorithm(spark, data_dir, algorithm: str) -> DataFrame:
    r = _training_run(spark, data_dir)
    overall = r["metrics"].where(F.col("band").isNull() & (F.col("model_type") == algorithm))
    return overall.join(r["n_train"].where(F.col("model_type") == algorithm), ["pollutant", "model_type"]).select(
        "pollutant", "n_train", "n_test", "mre")


def train_gbt_next_hour(spark, data_dir):
    """Boosted-tree next-hour model per pollutant: training and test counts and mean relative test error."""
    return _single_algorithm(spark, data_dir, "GBT")


def train_forest_next_hour(spark, data_dir):
    """Random-forest next-hour model per pollutant: training and test counts and mean relative test error."""
    return _single_algorithm(spark, data_dir, "RF")


def backtest_models(spark, data_dir):
    """Boosted trees tested on later hours than they were trained on, beside the 'next hour equals this hour' forecast."""
    return models.backtest(materialized_training(spark, data_dir))


def select_best_model(spark, data_dir, pinned: str | None = None):
    """Per pollutant, the algorithm with the lowest overall test error, unless one is pinned."""
    return models.select_best(_training_run(spark, data_dir)["metrics"], pinned)


def score_history(spark, data_dir):
    """Every complete training row scored by its pollutant's selected model, next to its label."""
    r = _training_run(spark, data_dir)
    chosen = {p: r["run"].models[(p, algo)] for p, algo in r["chosen"].items()}
    return models.score_rows(r["table"], chosen, history.TRAINING_KEYS).select(
        "station_code", "hour_ts", "pollutant", "prediction", "label")


def _newest_local_date(archive: DataFrame) -> dt.date:
    newest = archive.agg(F.max(F.to_date(F.try_to_timestamp("measurement_date",
                                                            F.lit("yyyy-MM-dd HH:mm:ss"))))).first()[0]
    return newest or dt.date.today()


def retrain_recent(spark, data_dir, as_of: str | None = None, seed: int = models.DEFAULT_SEED,
                   service_dir: str | None = None):
    """Refit boosted trees per pollutant from scratch on the base training table plus
    the archive's look-back week, and report the test error overall and per band.

    ``as_of`` defaults to the newest local reading date (a scan of that column);
    scheduled runs pass it. With ``service_dir`` the live service kept there changes over
    to the new models at its next start."""
    air = _t(spark, data_dir, "air_archive")
    day = dt.date.fromisoformat(as_of) if as_of else _newest_local_date(air)
    recent = archive_plans.recent_training_rows(air, _t(spark, data_dir, "weather_archive"), day)
    work = new_work_dir(spark, "retrain")
    materialized_training(spark, data_dir).unionByName(recent).write.mode("overwrite").parquet(f"{work}/training")
    table = spark.read.parquet(f"{work}/training")
    keys = ["station_code", "lat", "lng", "hour_ts"]
    run = models.fit_models(table, keys, algorithms=["GBT"], seed=seed)
    medians = stats.exact_medians(table, history.IMPUTED_FEATURES)
    metrics = models.evaluate(run.scored)
    metrics.write.mode("overwrite").parquet(f"{work}/metrics")
    metrics = spark.read.parquet(f"{work}/metrics")
    _publish_run(run, {p: "GBT" for p, _ in run.models}, medians, metrics, service_dir or work)
    n_train = spark.createDataFrame([(p, int(n)) for (p, _), n in run.n_train.items()],
                                    "pollutant string, n_train bigint")
    return metrics.join(n_train, "pollutant").select("pollutant", "band", "mre", "n_train", "n_test")


# ---------------------------------------------------------------- archive

def next_hour_labels(spark, data_dir, horizon_seconds: int = 3600):
    """Every station-hour reading of the archive with the same series' reading one horizon later."""
    return archive_plans.next_hour_labels(_t(spark, data_dir, "air_archive"), horizon_seconds)


def hourly_pollutant_pivot(spark, data_dir):
    """One row per rounded place and UTC hour with the lowest archived reading of each pollutant."""
    return archive_plans.hourly_pollutant_pivot(_t(spark, data_dir, "air_archive"))


def join_air_weather_hourly(spark, data_dir):
    """The hourly pollutant pivot joined with archived weather at the same place and hour."""
    return archive_plans.join_air_weather_hourly(_t(spark, data_dir, "air_archive"),
                                                 _t(spark, data_dir, "weather_archive"))


def archive_training_rows(spark, data_dir):
    """Next-hour training rows built from the archive, with the columns of the history training table."""
    return archive_plans.archive_training_rows(_t(spark, data_dir, "air_archive"),
                                               _t(spark, data_dir, "weather_archive"))


def read_recent_archive(spark, data_dir, as_of: str | None = None, days: int = 7):
    """Archive rows of files flushed in the ``days`` before ``as_of`` (default: the newest
    flush date), with the flush time from the file name; only those files are read.

    The default costs a scan of the file-name column; scheduled runs pass ``as_of``."""
    air = _t(spark, data_dir, "air_archive")
    if as_of is None:
        newest = air.agg(F.max(flush_time(F.col("source_file")))).first()[0]
        as_of = (newest.date() if newest else dt.date.today()).isoformat()
    return recent_archive(air, as_of, days).select(
        "source_file", "station_id", "sensor_id", "sensor_param_code", "measurement_key", "measurement_date",
        "measurement_value", "flush_time")


def reading_completeness(spark, data_dir):
    """Per station and pollutant, the share of hours in its archived span that hold a reading."""
    return archive_plans.reading_completeness(_t(spark, data_dir, "air_archive"))


def distinct_readings(spark, data_dir):
    """Distinct archived readings with the number of copies of each across flush files."""
    return archive_plans.distinct_readings(_t(spark, data_dir, "air_archive"))


def persistence_error_by_band(spark, data_dir):
    """Error of the 'next hour equals this hour' forecast per pollutant and level band, empty bands filled."""
    pairs = archive_plans.persistence_pairs(_t(spark, data_dir, "air_archive"))
    return archive_plans.error_by_band(pairs).select("pollutant", "band", "mre", "n")


def persistence_error_overall(spark, data_dir):
    """Mean relative error of the 'next hour equals this hour' forecast per pollutant."""
    return archive_plans.error_overall(archive_plans.persistence_pairs(_t(spark, data_dir, "air_archive")))


def error_report(spark, data_dir):
    """The forecast error table formatted for display: percentage with two decimals, readable band labels."""
    errors = persistence_error_by_band(spark, data_dir)
    return errors.select("pollutant", "band", band_label(F.col("band")).alias("band_label"),
                         percent_text(F.col("mre")).alias("error_pct"))


# ---------------------------------------------------------------- feeds

def ingest_feeds(spark, data_dir):
    """Flat air records from landed station, sensor and series documents, one per series document."""
    return feeds.ingest_air_records(_t(spark, data_dir, "stations"), _t(spark, data_dir, "sensors"),
                                    _t(spark, data_dir, "sensor_series"))


def start_air_publishing(spark, data_dir, out_dir: str) -> StreamingQuery:
    """Publish the air record of every landed series document once, as soon as its sensor and station are known."""
    series, sensors, stations = (parquet_stream(prepare(spark), table_path(data_dir, t))
                                 for t in ("sensor_series", "sensors", "stations"))

    def records(documents: DataFrame) -> DataFrame:
        return feeds.ingest_air_records(_t(spark, data_dir, "stations"), _t(spark, data_dir, "sensors"), documents, ("document",))

    return start_publishing(series.where("error is null"), records, "air", out_dir, (sensors, stations))


def publish_feeds(spark, data_dir, out_dir: str) -> None:
    """Ingest newly landed documents end to end: flat air and weather records are written
    as keyless JSON topic messages and archived as Parquet partitioned by date, each once.

    The position is kept in ``out_dir``: a later run takes up what has landed since, and series documents
    that waited for their sensor or station."""
    series, current = (parquet_stream(prepare(spark), table_path(data_dir, t)) for t in ("sensor_series", "current_weather"))
    out = out_dir.rstrip("/")
    weather = start_publishing(current.where(F.col("cod") == feeds.WEATHER_OK),
                               lambda documents: feeds.flatten_current_weather(documents, ("document",)), "weather", out)
    streams.run_to_end([start_air_publishing(spark, data_dir, out), weather,
                        streams.start_files(feeds.series_readings(series), out, "readings")])


def publication_status(spark, out_dir: str) -> DataFrame:
    """Every accepted series document with the batch that published it, null while it waits.

    One row per document: sensor_id, fetched_at, measurement_date, measurement_value, station_name, batch_id."""
    columns = ["sensor_id", "fetched_at", "measurement_date", "measurement_value", "station_name", "batch_id"]
    published = spark.read.parquet(f"{out_dir}/air_archive").select(*columns)
    waiting = spark.read.parquet(f"{out_dir}/air_waiting")
    newest = feeds.newest_element(F.col("values"))
    # What waits leaves rows in every batch, here or, once it is published, in the archive.
    last = published.select("batch_id").unionByName(waiting.select("batch_id")).select(F.max("batch_id")).scalar()
    return published.unionByName(waiting.where(F.col("batch_id") == last).select(
        "sensor_id", "fetched_at", newest["date"].alias("measurement_date"), newest["value"].alias("measurement_value"),
        F.lit(None).cast("string").alias("station_name"), F.lit(None).cast("int").alias("batch_id")))


def ingest_continuously(spark, data_dir, out_dir: str | None = None):
    """Publish and archive newly landed documents, and return the best known value of every sensor and hour.

    Runs that share ``out_dir`` continue each other."""
    out = (out_dir or new_work_dir(prepare(spark), "ingest")).rstrip("/")
    publish_feeds(spark, data_dir, out)
    return feeds.best_readings(spark.read.schema(feeds.READING_SCHEMA).parquet(f"{out}/readings"))


def flatten_current_weather(spark, data_dir):
    """Flat weather records, as published to the weather topic, from current-weather documents."""
    return feeds.flatten_current_weather(_t(spark, data_dir, "current_weather"))


def station_locations(spark, data_dir):
    """Distinct station places for which weather must be fetched, with their station counts."""
    return feeds.station_locations(_t(spark, data_dir, "stations"))


def _placed_stations(spark, data_dir) -> DataFrame:
    places = _t(spark, data_dir, "stations").select(
        F.col("id").alias("station_id"), parse_coordinate("gegrLat").alias("lat"), parse_coordinate("gegrLon").alias("lon"))
    return places.where("lat > 0 and lat <= 90 and lon between -180 and 180")


def sensor_neighbour_check(spark, data_dir, radius_km: float = 100):
    """Each sensor beside those of the same pollutant at other stations within ``radius_km``, hour by hour, to find faulty ones."""
    stations = _placed_stations(spark, data_dir)
    pollutant = canonical_pollutant(F.col("param.paramCode"))
    sensors = _t(spark, data_dir, "sensors").select(F.col("id").alias("sensor_id"), pollutant.alias("pollutant"), "station_id").where(
        F.col("pollutant").isin(*FORECAST_POLLUTANTS)).join(stations, "station_id")
    return feed_health.neighbour_check_within(sensors, _t(spark, data_dir, "air_archive"), radius_km * 1000)


def nearest_weather_place(spark, data_dir):
    """Each placed station's nearest place with archived weather, and whether joins on rounded coordinates find it."""
    places = _t(spark, data_dir, "weather_archive").select("coord_lat", "coord_lon").distinct()
    found = nearest_places(_placed_stations(spark, data_dir),
                           places.where("coord_lat between -90 and 90 and coord_lon between -180 and 180"))
    same = (geo_key("lat") == geo_key("coord_lat")) & (geo_key("lon") == geo_key("coord_lon"))
    return found.select("station_id", "coord_lat", "coord_lon", "distance_m", same.alias("same_key"))


def _newest(df: DataFrame, col: str) -> Column:
    return df.select(F.max(col)).scalar()


def stale_sensors(spark, data_dir, as_of: str | None = None):
    """Each known sensor's newest landed reading and whether it is older than the freshness limit."""
    series = _t(spark, data_dir, "sensor_series")
    ts = F.lit(as_of).cast("timestamp") if as_of else _newest(series, "fetched_at")
    return feed_health.stale_sensors(_t(spark, data_dir, "sensors"), series, ts)


def feed_freshness(spark, data_dir, as_of: str | None = None):
    """The newest-reading time shared by most sensors and whether the whole feed is stale."""
    series = _t(spark, data_dir, "sensor_series")
    ts = F.lit(as_of).cast("timestamp") if as_of else _newest(series, "fetched_at")
    return feed_health.feed_freshness(series, ts)


def normalize_pollutant_codes(spark, data_dir):
    """Every pollutant spelling seen in sensors and measurements with its canonical code and display name."""
    return feed_health.normalize_pollutant_codes(_t(spark, data_dir, "sensors"), _t(spark, data_dir, "measurements"))


# ---------------------------------------------------------------- reports

def air_quality_categories(spark, data_dir):
    """Every forecast-pollutant measurement with its air-quality category 1 to 8."""
    return reports.air_quality_categories(_t(spark, data_dir, "measurements"))


def _as_of(measurements: DataFrame, as_of: str | None) -> Column:
    return F.lit(as_of).cast("timestamp") if as_of else _newest(measurements, "date")


def pollution_warnings(spark, data_dir, as_of: str | None = None):
    """Current category per location and pollutant from the trailing average of its latest measurements."""
    m = _t(spark, data_dir, "measurements")
    return reports.pollution_warnings(m, _as_of(m, as_of))


def warning_counts_by_country(spark, data_dir, as_of: str | None = None):
    """Locations per country, pollutant and current air-quality category."""
    m = _t(spark, data_dir, "measurements")
    return reports.warning_counts_by_country(m, _as_of(m, as_of))


def city_ranking(spark, data_dir, parameter: str = "pm25", k: int = 10):
    """The k cities with the highest peak reading of one parameter, worst first."""
    return reports.city_ranking(_t(spark, data_dir, "measurements"), parameter, k)


def city_grid_by_name(spark, data_dir, parameter: str = "pm25", ascending: bool = True):
    """Every city with its peak reading of one parameter, in Polish alphabetical order."""
    return reports.city_grid_by_name(_t(spark, data_dir, "measurements"), parameter, ascending)


def sort_grid(spark, data_dir, column: str = "pm25", ascending: bool = False):
    """Position of each row of a location's measurement grid when sorted by one column, nulls last."""
    return reports.sort_grid(_t(spark, data_dir, "measurements"), column, ascending)


def list_places(spark, data_dir):
    """Countries, cities per country and locations per city, each ordered by lower-cased name."""
    return reports.list_places(_t(spark, data_dir, "measurements"), cap=1000)


def dedupe_by_time(spark, data_dir):
    """One measurement per location, parameter and time, preferring a present value."""
    return reports.dedupe_measurements(_t(spark, data_dir, "measurements"))


def latest_measurements(spark, data_dir):
    """Latest measurement of each parameter at each location."""
    return reports.latest_measurements(_t(spark, data_dir, "measurements"))


def trailing_average(spark, data_dir):
    """Trailing mean of each location's pollutant series over its newest N rows, N by pollutant."""
    return reports.trailing_average(_t(spark, data_dir, "measurements"))


def filter_measurements(spark, data_dir, country: str | None = None, parameter: str = "pm25",
                        start_date: str | None = None, end_date: str | None = None):
    """Slice by country, parameter and whole UTC days; by default the country with the most
    rows over the whole span of the feed."""
    m = _t(spark, data_dir, "measurements")
    if country is None or start_date is None or end_date is None:
        top = m.groupBy("country").count().orderBy(F.desc("count"), "country").first()
        span = m.agg(F.to_date(F.min("date")), F.to_date(F.max("date"))).first()
        country = country or (top["country"] if top else "")
        start_date = start_date or str(span[0] or dt.date.today())
        end_date = end_date or str(span[1] or dt.date.today())
    return reports.filter_measurements(m, country, parameter, start_date, end_date)


def measurement_grid(spark, data_dir):
    """Each location's measurements pivoted into a time grid, one column per parameter, newest first."""
    return reports.measurement_grid(_t(spark, data_dir, "measurements"))


def available_columns(spark, data_dir, allowed: list[str] | None = None):
    """Per location, the grid parameter columns holding at least one value."""
    return reports.available_columns(_t(spark, data_dir, "measurements"), allowed)


def location_measurements(spark, data_dir, location: str | None = None, as_of: dt.datetime | None = None):
    """The day before ``as_of`` (default: the newest date) at one location, without its latest hour.

    The location defaults to the one with the most rows."""
    table = _t(spark, data_dir, "measurements")
    if location is None:
        most = table.where("location is not null").groupBy("location").count().orderBy(F.desc("count"), "location").first()
        location = most["location"] if most else None
    return reports.location_day(table, location, as_of)


def pollution_episodes(spark, data_dir, min_category: int = 3):
    """Every unbroken stretch of hours with unhealthy air per location and pollutant, with its length and peak."""
    return reports.pollution_episodes(_t(spark, data_dir, "measurements"), min_category)


# ---------------------------------------------------------------- topics and streams

def reconcile_archive(spark, data_dir, unparsable: Observation | None = None):
    """Readings that the air topic and the air archive hold a different number of times.

    ``unparsable`` observes how many messages were left out because they are no JSON object
    (its ``messages``), once the result has been computed."""
    topic = _t(spark, data_dir, "air_messages")
    whole = messages.is_json_object(F.col("value"))
    topic = topic.observe(unparsable or Observation(), F.count_if(~whole).alias("messages")).where(whole)
    return archive_plans.reconcile(messages.parse_air_messages(topic), _t(spark, data_dir, "air_archive"))


def parse_air_messages(spark, data_dir):
    """Typed air records of the air topic's messages, with broker time."""
    return messages.parse_air_messages(_t(spark, data_dir, "air_messages"))


def parse_weather_messages(spark, data_dir):
    """Typed flat weather records of the weather topic's messages, with broker time."""
    return messages.parse_weather_messages(_t(spark, data_dir, "weather_messages"))


def _streams(spark, data_dir):
    prepare(spark)
    return (message_stream(spark, table_path(data_dir, "air_messages")),
            message_stream(spark, table_path(data_dir, "weather_messages")))


def archive_feed_stream(spark, data_dir, out_dir: str | None = None):
    """Archive both topics as a stream (exactly-once file sinks); returns the air archive.

    Runs that share ``out_dir`` continue each other."""
    work = out_dir or new_work_dir(prepare(spark), "topic-archive")
    air, weather = _streams(spark, data_dir)
    queries = streams.start_archive(air, "air", work) + streams.start_archive(weather, "weather", work)
    streams.run_to_end(queries)
    cols = [f.name for f in messages.AIR_RECORD_SCHEMA.fields] + ["ingest_ts", "date"]
    return spark.read.parquet(f"{work}/air_archive").select(*cols)


def archive_windows(spark, data_dir, out_dir: str | None = None):
    """Air messages per 4-hour broker-time window (the archive's flush bins), counted by a restartable stream.

    Runs that share ``out_dir`` continue each other."""
    work = out_dir or new_work_dir(prepare(spark), "archive-windows")
    air, _ = _streams(spark, data_dir)
    streams.run_to_end(streams.start_window_counts(air, work))
    return streams.read_window_counts(spark, work)


def live_forecast_gaps(spark, data_dir, service_dir: str | None = None, ended: bool = True):
    """Per station and pollutant, how many live air messages lead to a forecast and why the others don't.

    Runs that share ``service_dir`` continue each other. While the topics go on, ``ended`` false leaves out messages
    whose weather may still come."""
    work = service_dir or new_work_dir(prepare(spark), "forecast-gaps")
    air, weather = (table_path(data_dir, topic) for topic in TOPICS)
    landed = landed_messages(prepare(spark), air, place=True), landed_messages(spark, weather)
    streams.run_to_end(gaps.start_outcomes(message_stream(spark, air, place=True), message_stream(spark, weather), work, landed))
    return gaps.count_outcomes(spark, work, ended)


def category_alerts(spark, data_dir, out_dir: str | None = None, ended: bool = True):
    """An alert for every change of the air-quality category of a station and pollutant in the air topic.

    Runs that share ``out_dir`` continue each other. While the topic goes on, ``ended`` false leaves out the last
    90 seconds, in which earlier readings may still arrive."""
    work = out_dir or new_work_dir(prepare(spark), "category-alerts")
    air, _ = _streams(spark, data_dir)
    streams.run_to_end([alerts.start_alerts(air, work)])
    return alerts.read_alerts(spark, work, ended)


def _advance_pairs(spark, data_dir, out_dir: str) -> None:
    """Pair what has landed in the topics since the last stop of the streaming join of ``out_dir``."""
    landed = [landed_messages(prepare(spark), table_path(data_dir, topic)) for topic in TOPICS]
    streams.run_to_end(streams.start_pairs(*_streams(spark, data_dir), out_dir, landed=landed))


_PAIRS: dict[tuple, str] = {}


def _live_pairs(spark, data_dir) -> str:
    """Folder of the live air-weather pairs, joined once per state of the topics and application."""
    key = _session_key(spark, data_dir, TOPICS)
    if key not in _PAIRS:
        work = new_work_dir(spark, "pairs")
        _advance_pairs(spark, data_dir, work)
        _PAIRS[key] = work
    return _PAIRS[key]


def stream_air_weather_join(spark, data_dir):
    """Each live air reading paired with the same place's weather messages within 90 seconds,
    computed by the streaming job (once per data folder and application) and read back."""
    return live.stream_join_columns(streams.read_pairs(spark, _live_pairs(spark, data_dir)))


def _medians(spark, data_dir) -> dict[str, float]:
    rows = training_medians(spark, data_dir).collect()
    return {r["feature"]: r["median"] for r in rows if r["median"] is not None}


def live_feature_rows(spark, data_dir):
    """The twelve scoring features of each live pair, missing features imputed with training medians."""
    pairs = stream_air_weather_join(spark, data_dir)
    return live.live_features(pairs.withColumn("station_gegrLat", F.lit(None).cast("double"))
                              .withColumn("station_gegrLon", F.lit(None).cast("double")),
                              _medians(spark, data_dir)).select(
        "pollutant", "lat", "lon", "sensor_id", "air_timestamp", "weather_timestamp", "measurement_value",
        *history.WEATHER_FEATURES, *[F.col(c).cast("int") for c in history.CALENDAR_FEATURES])


_VIEWS: dict[tuple, str] = {}


def _advance_service(spark, pairs_dir: str, service_dir: str) -> None:
    """Score the pairs beyond the last stop of the service, with its newest models."""
    fitted, medians = models.load_run(spark, models.newest_run(spark, f"{service_dir}/models"))
    known = {r["feature"]: r["median"] for r in medians.collect() if r["median"] is not None}
    streams.run_to_end(streams.start_forecast_view(
        spark, pairs_dir, f"{service_dir}/forecast_view", f"{service_dir}/_checkpoints/forecast", fitted, known))


def _live_service(spark, data_dir, service_dir: str | None) -> str:
    """Folder of a live service that is up to date with the topics.

    A named service resumes where any earlier process left it. Without a name, one is
    trained and run from the start, once per state of the data folder and application."""
    if service_dir:
        _advance_pairs(spark, data_dir, service_dir)
        _advance_service(spark, service_dir, service_dir)
        return service_dir
    key = (*_session_key(spark, data_dir, HISTORY + TOPICS), "models")
    if key not in _VIEWS:
        work = _training_run(spark, data_dir)["work"]
        _advance_service(spark, _live_pairs(spark, data_dir), work)
        _VIEWS[key] = work
    return _VIEWS[key]


def _read_forecast_view(spark, path):
    return read_view(spark, path, live.FORECAST_KEYS, live.FORECAST_ORDER,
                     live.FORECAST_COLUMNS + ["air_timestamp", "sensor_id", "measurement_value"],
                     live.FORECAST_VIEW_SCHEMA)


def persistence_forecast_view(spark, data_dir):
    """The forecast view maintained from the streams with the current reading as stand-in forecast."""
    key = (*_session_key(spark, data_dir, TOPICS), "readings")
    if key not in _VIEWS:
        work = new_work_dir(spark, "forecast-view")
        streams.run_to_end(streams.start_forecast_view(
            spark, _live_pairs(spark, data_dir), f"{work}/forecast_view", f"{work}/_checkpoints/forecast"))
        _VIEWS[key] = work
    return _read_forecast_view(spark, f"{_VIEWS[key]}/forecast_view").select(
        "longitude", "latitude", "pollutant", "station_name", "timestamp", "prediction")


def forecast_live(spark, data_dir, service_dir: str | None = None):
    """The forecast view maintained from the streams, each pair scored by its pollutant's selected model.

    ``service_dir`` names a lasting service that ``train_models`` or ``retrain_recent`` has given models."""
    service = _live_service(spark, data_dir, service_dir)
    return _read_forecast_view(spark, f"{service}/forecast_view").select(
        "longitude", "latitude", "station_name", "timestamp", "pollutant", "prediction")


def read_serving_views(spark, data_dir, service_dir: str | None = None):
    """Run the live pipeline into both serving views, register them as the SQL views
    ``forecast_view`` and ``error_view``, and return each forecast with the error of
    its model in the forecast's level band. ``service_dir`` names a lasting service."""
    service = _live_service(spark, data_dir, service_dir)
    forecasts = _read_forecast_view(spark, f"{service}/forecast_view").select(*live.FORECAST_COLUMNS)
    errors = read_view(spark, f"{service}/error_view", ["pollutant", "band"], ["timestamp"],
                       ["pollutant", "band", "mre", "timestamp"])
    forecasts.createOrReplaceTempView("forecast_view")
    errors.createOrReplaceTempView("error_view")
    return spark.sql("""
        SELECT f.longitude, f.latitude, f.station_name, f.timestamp, f.pollutant, f.prediction,
               e.band, e.mre AS expected_error, e.timestamp AS error_run_ts
        FROM forecast_view f
        LEFT JOIN error_view e
          ON e.pollutant = f.pollutant
         AND e.band = CASE WHEN f.prediction < 25 THEN 0 WHEN f.prediction < 50 THEN 1 ELSE 2 END
    """)


def station_summary(spark, data_dir):
    """The forecast view per station name and place, one forecast column per pollutant."""
    return live_views.station_summary(persistence_forecast_view(spark, data_dir))


def station_severity(spark, data_dir):
    """Each station of the forecast view coloured by its highest pollutant forecast."""
    return live_views.station_severity(station_summary(spark, data_dir))


def forecast_error_live(spark, data_dir):
    """Error of the forecasts served from the live streams (each pair scored by its
    pollutant's selected model) against the readings the air topic delivered for the
    next hour, per pollutant and level band."""
    info = _training_run(spark, data_dir)
    fitted = {p: info["run"].models[(p, algo)] for p, algo in info["chosen"].items()}
    if not fitted:
        return spark.createDataFrame([], "pollutant string, band int, mre double, n bigint")
    med = {r["feature"]: r["median"] for r in spark.read.parquet(f"{info['work']}/medians").collect()
           if r["median"] is not None}
    pairs = stream_air_weather_join(spark, data_dir)
    feats = live.live_features(pairs.withColumn("station_gegrLat", F.lit(None).cast("double"))
                               .withColumn("station_gegrLon", F.lit(None).cast("double")), med)
    scored = live.score_with_models(feats, fitted)
    return live_views.forecast_error(scored, messages.parse_air_messages(_t(spark, data_dir, "air_messages")))
