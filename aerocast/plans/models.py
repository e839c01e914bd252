"""Next-hour regressors per pollutant: features, seeded split, fit, evaluation, selection,
scoring and persistence. All fitting and scoring is MLlib on DataFrames."""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from aerocast.functions.errors import level_band, relative_error
from aerocast.functions.pollutants import FORECAST_POLLUTANTS
from aerocast.operators.sampling import key_uniform
from aerocast.plans.archive import error_by_band
from aerocast.plans.history import IMPUTED_FEATURES

ALGORITHMS = ["GBT", "RF"]
DEFAULT_SEED = 42
TRAIN_FRACTION = 0.7
HOUR_MICROS = 3_600_000_000


def feature_columns(pollutant: str) -> list[str]:
    """The twelve features in model order: the pollutant's reading, weather, calendar."""
    return [f"{pollutant}_present"] + IMPUTED_FEATURES


def make_estimator(algorithm: str, seed: int = DEFAULT_SEED):
    """Boosted trees (20 rounds, depth 5, step 0.1, 32 bins, squared loss) or a random
    forest (20 trees, depth 5), both seeded."""
    if algorithm == "GBT":
        return GBTRegressor(maxIter=20, maxDepth=5, stepSize=0.1, maxBins=32, lossType="squared",
                            seed=seed, labelCol="label", featuresCol="features")
    if algorithm == "RF":
        return RandomForestRegressor(numTrees=20, maxDepth=5, maxBins=32, seed=seed,
                                     labelCol="label", featuresCol="features")
    raise ValueError(f"unknown algorithm {algorithm!r}")


def make_pipeline(pollutant: str, algorithm: str, seed: int = DEFAULT_SEED) -> Pipeline:
    assembler = VectorAssembler(inputCols=feature_columns(pollutant), outputCol="features",
                                handleInvalid="skip")
    return Pipeline(stages=[assembler, make_estimator(algorithm, seed)])


def complete_rows(training: DataFrame, pollutant: str, need_label: bool = True) -> DataFrame:
    """Rows of one pollutant with every feature present (and the label, if needed)."""
    cond = F.lit(True)
    for c in feature_columns(pollutant):
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    if need_label:
        cond = cond & F.col(f"{pollutant}_future").isNotNull()
    return training.where(cond).withColumn("label", F.col(f"{pollutant}_future"))


def with_split(rows: DataFrame, keys: list[str], fraction: float = TRAIN_FRACTION,
               seed: int = DEFAULT_SEED) -> DataFrame:
    return rows.withColumn("is_test", key_uniform(keys, seed) >= fraction)


@dataclass
class TrainingRun:
    """Models and test predictions of one training run."""
    run_ts: dt.datetime
    models: dict[tuple[str, str], PipelineModel] = field(default_factory=dict)
    n_train: dict[tuple[str, str], int] = field(default_factory=dict)
    scored: DataFrame | None = None
    baseline: DataFrame | None = None


def fit_models(training: DataFrame, keys: list[str], pollutants: list[str] | None = None,
               algorithms: list[str] | None = None, seed: int = DEFAULT_SEED,
               fraction: float = TRAIN_FRACTION, run_ts: dt.datetime | None = None,
               parallelism: int = 4) -> TrainingRun:
    """Fit every (pollutant, algorithm) on one shared seeded split; keep test predictions.

    ``training`` should be materialised (a written table or checkpoint), since every
    fit scans it several times.
    """
    pollutants = pollutants or FORECAST_POLLUTANTS
    algorithms = algorithms or ALGORITHMS
    run = TrainingRun(run_ts=run_ts or dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
    splits = {}
    baseline_parts = []
    for p in pollutants:
        rows = with_split(complete_rows(training, p), keys, fraction, seed)
        train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
        stats_row = train.agg(F.count("*").alias("n"), F.avg("label").alias("mean")).first()
        if stats_row["n"] == 0:
            continue
        splits[p] = (train, test, stats_row["n"])
        baseline_parts.append(test.select(F.lit(p).alias("pollutant"), F.lit(stats_row["mean"]).alias("prediction"),
                                          "label"))

    def fit(task: tuple[str, str]) -> tuple[tuple[str, str], PipelineModel]:
        p, algo = task
        return task, make_pipeline(p, algo, seed).fit(splits[p][0])

    # Independent fits run as concurrent Spark jobs (like a tuning run's parallelism):
    # small models leave most of the cluster idle when fitted one after another.
    tasks = [(p, a) for p in splits for a in algorithms]
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        for (p, algo), model in pool.map(fit, tasks):
            run.models[(p, algo)] = model
            run.n_train[(p, algo)] = splits[p][2]
    scored_parts = [run.models[(p, a)].transform(splits[p][1]).select(
        F.lit(p).alias("pollutant"), F.lit(a).alias("model_type"), "prediction", "label") for p, a in tasks]
    spark = training.sparkSession
    empty = "pollutant string, model_type string, prediction double, label double"
    run.scored = _union(scored_parts) if scored_parts else spark.createDataFrame([], empty)
    run.baseline = _union(baseline_parts) if baseline_parts else spark.createDataFrame(
        [], "pollutant string, prediction double, label double")
    return run


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def evaluate(scored: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Overall (band null) and per-band mean relative error with test counts.

    Errors are undefined for a zero label and left out. Empty bands get the
    unweighted mean of the group's band means and a count of 0. The rows are scored once for all.
    """
    keys = keys or ["pollutant", "model_type"]
    pairs = scored.select(*keys, relative_error(F.col("prediction"), F.col("label")).alias("error"),
                          level_band(F.col("prediction")).alias("band")).where(F.col("error").isNotNull())
    return error_by_band(pairs, keys, overall=True).withColumnRenamed("n", "n_test")


SLICES = 4  # of equal length; the first is only trained on
BACKTEST_SCHEMA = ("pollutant string, slice int, test_start timestamp, n_train bigint, n_test bigint, mre double,"
                   " persistence_mre double")


def backtest(training: DataFrame, seed: int = DEFAULT_SEED, parallelism: int = 4) -> DataFrame:
    """Errors of boosted trees on each time slice after the first, trained on all labels from before it.

    Per pollutant and slice: the slice's start, rows trained on and tested on, and the mean relative error of the
    model and of the present reading as forecast. Labels of zero have no error. A slice without such rows, or
    without rows to learn from, has a null error; there is always a row for each. ``training`` should be written
    out, as it is scanned for every fit."""
    hour = F.unix_micros("hour_ts")
    first, last = training.agg(F.min(hour), F.max(hour)).first()
    edges = [None] * (SLICES + 1) if first is None else [
        first + i * (last + HOUR_MICROS - first) // SLICES for i in range(SLICES + 1)]
    present = {p: complete_rows(training, p).withColumn("_hour", hour) for p in FORECAST_POLLUTANTS}

    def mean_error(forecast: str) -> Column:
        return F.avg(relative_error(F.col(forecast), F.col("label")))

    def test(task: tuple[str, int]) -> tuple:
        p, k = task
        start, end = edges[k], edges[k + 1]
        if start is None:
            return p, k + 1, None, 0, 0, None, None
        train = present[p].where(F.col("_hour") + HOUR_MICROS < start)
        rows = present[p].where((F.col("_hour") >= start) & (F.col("_hour") < end))
        n_train = train.count()
        n_test, persistence = rows.agg(F.count("*"), mean_error(f"{p}_present")).first()
        mre = None
        if n_train and n_test:
            scored = make_pipeline(p, "GBT", seed).fit(train).transform(rows)
            mre = scored.agg(mean_error("prediction")).first()[0]
        return p, k + 1, dt.datetime.fromtimestamp(start / 1e6, dt.timezone.utc), n_train, n_test, mre, persistence

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        rows = list(pool.map(test, [(p, k) for p in FORECAST_POLLUTANTS for k in range(1, SLICES)]))
    return training.sparkSession.createDataFrame(rows, BACKTEST_SCHEMA)


def select_best(metrics: DataFrame, pinned: str | None = None) -> DataFrame:
    """Per pollutant, the algorithm with the lowest overall error (ties: alphabetical),
    or the pinned algorithm."""
    overall = metrics.where(F.col("band").isNull())
    if pinned:
        overall = overall.where(F.col("model_type") == pinned)
    order = Window.partitionBy("pollutant").orderBy(F.col("mre").asc_nulls_last(), "model_type")
    return (overall.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("pollutant", "model_type", "mre"))


def score_rows(training: DataFrame, models: dict[str, PipelineModel], keys: list[str]) -> DataFrame:
    """Score each pollutant's complete rows with that pollutant's model; labels may be null."""
    parts = []
    for p, model in models.items():
        rows = complete_rows(training, p, need_label=False)
        parts.append(model.transform(rows).select(*keys, F.lit(p).alias("pollutant"), "prediction", "label"))
    nothing = training.limit(0).select(*keys, F.lit("").alias("pollutant"), F.lit(0.0).alias("prediction"),
                                       F.lit(0.0).alias("label"))
    return _union(parts or [nothing])


def run_stamp(run_ts: dt.datetime) -> str:
    """A run's time as its folder name; later runs sort after earlier ones."""
    return run_ts.strftime("%Y-%m-%dT%H-%M-%S")


def save_run(run: TrainingRun, chosen: dict[str, str], model_dir: str, medians: DataFrame | None = None,
             save_all: bool = True) -> str:
    """Save the models by run time, algorithm and pollutant (all fitted ones, or only the
    chosen), with the medians and a manifest naming the chosen model per pollutant,
    under ``model_dir/<run time>``; returns that folder."""
    base = f"{model_dir.rstrip('/')}/{run_stamp(run.run_ts)}"
    keys = list(run.models) if save_all else [(p, algo) for p, algo in chosen.items()]
    for p, algo in keys:
        run.models[(p, algo)].write().overwrite().save(f"{base}/{algo}/{p}")
    if medians is not None:
        medians.coalesce(1).write.mode("overwrite").parquet(f"{base}/medians")
    spark = SparkSession.getActiveSession()
    manifest = json.dumps({"run_ts": run.run_ts.isoformat(), "models": chosen})
    spark.createDataFrame([(manifest,)], "manifest string").coalesce(1).write.mode("overwrite").text(
        f"{base}/manifest")
    return base


def newest_run(spark: SparkSession, model_dir: str) -> str:
    """Folder of the newest complete run (its manifest is written last) under ``model_dir``."""
    manifests = spark.read.text(f"{model_dir.rstrip('/')}/*/manifest")
    newest = manifests.agg(F.max(F.get_json_object("value", "$.run_ts"))).first()[0]
    return f"{model_dir.rstrip('/')}/{run_stamp(dt.datetime.fromisoformat(newest))}"


def load_run(spark: SparkSession, run_dir: str) -> tuple[dict[str, PipelineModel], DataFrame]:
    """Models by pollutant and the medians table of a saved run."""
    manifest = json.loads(spark.read.text(f"{run_dir}/manifest").first()[0])
    models = {p: PipelineModel.load(f"{run_dir}/{algo}/{p}") for p, algo in manifest["models"].items()}
    return models, spark.read.parquet(f"{run_dir}/medians")
