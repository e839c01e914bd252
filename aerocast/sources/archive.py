"""The Parquet archive of air and weather records, flushed in files named by flush time.

At scale the archive is written partitioned by ``date`` so that reading a look-back
window prunes whole directories. Files landed without that layout still carry the
flush time in ``source_file`` ('parquet_data_yyyy-MM-dd-HH-mm-ss'); the look-back
filter is then also stated as a string range on that column, which Parquet row-group
statistics can skip, before the exact parse.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_PREFIX = "parquet_data_"
_FLUSH = r"^parquet_data_([0-9]{4}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-[0-9]{2}$"


def flush_time(source_file: Column) -> Column:
    """Flush time of an archive file name, to the minute, UTC; null when unparsable."""
    minute = F.regexp_extract(source_file, _FLUSH, 1)
    return F.try_to_timestamp(minute, F.lit("yyyy-MM-dd-HH-mm"))


def _as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def recent_archive(archive: DataFrame, as_of: str | dt.date, days: int = 7) -> DataFrame:
    """Rows of files flushed on or after ``as_of - days`` (no upper bound), with flush_time."""
    start = _as_date(as_of) - dt.timedelta(days=days)
    prefix = FILE_PREFIX + start.isoformat()
    flushed = flush_time(F.col("source_file"))
    kept = archive.where(F.col("source_file") >= F.lit(prefix))
    if "date" in archive.columns:
        kept = kept.where(F.col("date") >= F.lit(start))
    return kept.withColumn("flush_time", flushed).where(
        F.to_date("flush_time") >= F.lit(start))


def write_archive(records: DataFrame, path: str, date_col: Column, mode: str = "append",
                  files_per_date: int = 8) -> None:
    """Append records as Parquet partitioned by date.

    Rows are shuffled by (date, hash bucket), so each date is written as at most
    ``files_per_date`` files, all dates side by side: no flood of small files from every
    input task, and no single task writing a whole day.
    """
    out = records.withColumn("date", date_col)
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in records.columns]), F.lit(files_per_date))
    out.repartition(F.col("date"), bucket).write.mode(mode).partitionBy("date").parquet(path)
