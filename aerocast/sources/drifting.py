"""Parquet archives whose files don't agree on their columns and number types.

A writer that infers a schema per file leaves out columns without values and stores whole numbers as
integers. Such files can't be read with one schema: each is read by its own, then brought to the
declared one. Spark merges the schemas of files that only lack columns, so files are told apart only
where types clash, by halving the list of files until each part agrees.
"""

from __future__ import annotations

from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

WEATHER_ARCHIVE_SCHEMA = (
    "source_file string, coord_lon double, coord_lat double,"
    " weather array<struct<id:int,main:string,description:string,icon:string>>, base string, main_temp double,"
    " main_feels_like double, main_temp_min double, main_temp_max double, main_pressure bigint, main_humidity bigint,"
    " main_sea_level bigint, main_grnd_level bigint, visibility bigint, wind_speed double, wind_deg double,"
    " wind_gust double, clouds_all bigint, dt bigint, sys_type bigint, sys_id bigint, sys_country string,"
    " sys_sunrise bigint, sys_sunset bigint, timezone bigint, id bigint, name string, cod bigint, snow_1h double,"
    " rain_1h double")


def conform(df: DataFrame, schema: str) -> DataFrame:
    """``df`` with the columns and types of ``schema``; a column it lacks is null, others are left out.

    A value that a type can't hold raises an error instead of changing."""
    return df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in T.StructType.fromDDL(schema).fields])


def _merged_schema(spark: SparkSession, files: list[str]) -> T.StructType | None:
    """The schema that holds for all files, or None where their types clash."""
    try:
        return spark.read.option("mergeSchema", True).parquet(*files).schema
    except Py4JJavaError as clash:
        if "CANNOT_MERGE_" not in str(clash):
            raise
        return None


def _agreeing(spark: SparkSession, files: list[str]) -> list[tuple[dict[str, T.DataType], list[str]]]:
    """Files in groups of equal types, with the type of each column found there."""
    pending, groups = [files], []
    while pending:
        part = pending.pop()
        schema = _merged_schema(spark, part)
        if schema is None:
            pending += [part[len(part) // 2:], part[:len(part) // 2]]
            continue
        types = {f.name: f.dataType for f in schema.fields}
        for known, members in groups:
            if all(known.get(name, kind) == kind for name, kind in types.items()):
                known.update(types)
                members += part
                break
        else:
            groups.append((types, list(part)))
    return groups


def read_drifting(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows of the Parquet files under ``path``, with the columns and types of ``schema``.

    Files may lack any of the columns, have others, and hold numbers in other types. The result doesn't
    depend on the order of the files. Finding the types reads the files' footers, not their rows."""
    whole = _merged_schema(spark, [path])
    if whole is not None:
        return conform(spark.read.schema(whole).parquet(path), schema)
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    files = sorted(r.path for r in listed.collect())
    parts = [conform(spark.read.schema(T.StructType([T.StructField(n, t) for n, t in types.items()])).parquet(*members), schema)
             for types, members in _agreeing(spark, files)]
    return reduce(DataFrame.unionByName, parts)
