"""Fewer, larger files for an archive partitioned by date, while others read it and write to it.

Files that have landed stay as they are. A compacted copy of a date is written beside them, in a folder that
plain readers of the archive pass over, and a new version of a small table then says which copy
stands for which files. That table is one file, put in place by one rename, so a reader sees the old
version or the new one and finds each record once. Files that land meanwhile belong to no copy yet and
are read beside the copies. A run that stops early leaves a copy that no version names.
"""

from __future__ import annotations

import uuid
from collections import Counter
from functools import reduce
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
VERSION_SCHEMA = "day string, copy string, file string, version bigint"


def _files(spark: SparkSession, path: str) -> DataFrame:
    """Files under ``path``: their size, the folder of their date and that of their copy. Their content isn't read."""
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    return listed.select(F.col("path").alias("file"), "length", F.regexp_extract("path", r"/(date=[^/]+)/[^/]+$", 1).alias("day"),
                         F.regexp_extract("path", r"/(copy=[^/]+)/[^/]+/[^/]+$", 1).alias("copy"))


def _version(spark: SparkSession, archive: str) -> DataFrame:
    """The newest version: one row per landed file that a copy stands for."""
    try:
        versions = spark.read.schema(VERSION_SCHEMA).parquet(f"{archive}/_versions")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], VERSION_SCHEMA)
    return versions.where(F.col("version") == versions.select(F.max("version")).scalar())


def _current(spark: SparkSession, archive: str, version: DataFrame) -> list[Row]:
    """The files that hold the archive now: those of its copies, and landed ones that no copy stands for."""
    files = _files(spark, archive).join(version.select("file"), "file", "left_anti")
    if not version.isEmpty():
        used = version.select("copy", "day").distinct()
        files = files.unionByName(_files(spark, f"{archive}/_compacted").join(used, ["copy", "day"], "left_semi"))
    return sorted(files.collect())


def _read(spark: SparkSession, archive: str, files: list[Row]) -> DataFrame:
    """The records of ``files``, with the place of each: _file and _row."""
    schema = spark.read.parquet(archive).schema
    place = {"_file": F.col("_metadata.file_path"), "_row": F.col("_metadata.row_index")}
    parts = [spark.createDataFrame([], schema).withColumns({"_file": F.lit(""), "_row": F.lit(0).cast("bigint")})]
    for base, copied in ((archive, False), (f"{archive}/_compacted", True)):
        paths = [f.file for f in files if bool(f.copy) == copied]
        if paths:
            rows = spark.read.schema(schema).option("basePath", base).parquet(*paths)
            parts.append(rows.select(*[F.col(f"`{c}`") for c in schema.names], *[c.alias(n) for n, c in place.items()]))
    return reduce(DataFrame.unionByName, parts)


def read_compacted(spark: SparkSession, archive: str) -> DataFrame:
    """All records of an archive, from the copies of its newest version and the files landed since."""
    archive = archive.rstrip("/")
    return _read(spark, archive, _current(spark, archive, _version(spark, archive))).drop("_file", "_row")


def _contents(rows: DataFrame) -> dict[str, tuple]:
    """Number of rows of each date and a sum over their contents, whatever their order."""
    columns = [F.col(f"`{c}`") for c in rows.columns if c not in ("_file", "_row")]
    found = rows.groupBy(_day().alias("day")).agg(F.count("*").alias("n"), F.sum(F.xxhash64(*columns).cast("decimal(38,0)")).alias("sum"))
    return {r.day: (r.n, r.sum) for r in found.collect()}


def _day() -> Column:
    return F.concat(F.lit("date="), F.coalesce(F.col("date").cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))


def compact(spark: SparkSession, archive: str, date: str | None = None, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the dates of ``archive``, or only ``date``, that have at least twice as many files as they need.

    Returns a row per date looked at: day, files_before, files_after, rows (null where it was left alone). A
    copy is used only after its rows have been compared with those it stands for. Superseded files are left for
    the retention rules of the store: a reader that began before the run may still need them."""
    archive = archive.rstrip("/")
    version = _version(spark, archive)
    files = [f for f in _current(spark, archive, version) if date is None or f.day == f"date={date}"]
    count = Counter(f.day for f in files)
    size: Counter[str] = Counter()
    for f in files:
        size[f.day] += f.length
    needed = {day: max(1, ceil(size[day] / target_bytes)) for day in count}
    due = {day: needed[day] for day in count if count[day] >= 2 * needed[day]}
    after, rows = dict(count), {}
    if due:
        copy = f"copy={uuid.uuid4().hex}"
        old = [f for f in files if f.day in due]
        records = _read(spark, archive, old)
        part = F.pmod(F.xxhash64("_file", "_row"), F.create_map(*[F.lit(x) for pair in due.items() for x in pair])[_day()])
        records.repartition(sum(due.values()), "date", part).drop("_file", "_row").write.partitionBy("date").parquet(
            f"{archive}/_compacted/{copy}")
        new = _files(spark, f"{archive}/_compacted/{copy}").collect()
        contents = _contents(_read(spark, archive, new))
        if contents != _contents(records):
            raise RuntimeError(f"{copy} of {archive} differs from the files it was made of; it is not used")
        after |= Counter(f.day for f in new)
        rows = {day: n for day, (n, _) in contents.items()}
        last = version.agg(F.max("version")).first()[0]
        landed = spark.createDataFrame([(f.day, f.file) for f in old if not f.copy], "day string, file string")
        moved = version.where(F.col("day").isin(list(due))).select("day", "file").unionByName(landed)
        version.where(~F.col("day").isin(list(due))).select("day", "file", "copy").unionByName(
            moved.withColumn("copy", F.lit(copy))).coalesce(1).write.parquet(
            f"{archive}/_versions/version={0 if last is None else last + 1}")
    return spark.createDataFrame([(day, count[day], after[day], rows.get(day)) for day in sorted(count)],
                                 "day string, files_before bigint, files_after bigint, rows bigint")
