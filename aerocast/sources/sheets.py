"""Official hourly sheets, landed as rows of cells (sheet, row_no, cells).

A sheet has a time column and one column per station. Station codes sit in row 0,
or in row 1 when row 0 numbers the columns (layout "numbered"). Data rows are
recognised by a valid time in their first cell, whatever header or marker rows the
layout has, so the same content gives the same rows in every layout. Rows arrive in
no particular order; a sheet's header is joined to its data rows on the sheet name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerocast.functions.pollutants import FORECAST_POLLUTANTS, canonical_pollutant
from aerocast.functions.timeparse import is_reading_time, sheet_hour_utc

HOURLY_MARK = "_1g_"

# First-cell label of the row after which data starts, per header layout.
LAYOUT_MARKERS = {
    "numbered": "Kod stanowiska",
    "unlabelled": "Czas pomiaru",
    "coded": "Czas uśredniania",
}


def sheet_pollutant(sheet: Column) -> Column:
    """Pollutant named by the second '_'-separated part of the file name, canonical."""
    return canonical_pollutant(F.get(F.split(sheet, "_"), 1))


def is_hourly(sheet: Column) -> Column:
    return F.coalesce(sheet.contains(HOURLY_MARK), F.lit(False))


def _blank(cell: Column) -> Column:
    return F.coalesce(F.trim(cell) == "", F.lit(True))


def sheet_headers(sheets: DataFrame) -> DataFrame:
    """One row per sheet: the first cells of rows 0 and 1 and the array of station codes.

    Codes are row 0's cells, or row 1's when row 0's second cell is a whole number.
    """
    row0 = F.max(F.when(F.col("row_no") == 0, F.col("cells")))
    row1 = F.max(F.when(F.col("row_no") == 1, F.col("cells")))
    heads = sheets.groupBy("sheet").agg(row0.alias("row0"), row1.alias("row1"))
    numbered = F.coalesce(F.trim(F.get("row0", 1)).rlike(r"^[0-9]+$"), F.lit(False))
    return heads.select(
        "sheet",
        F.get("row0", 0).alias("first0"),
        F.get("row1", 0).alias("first1"),
        F.when(numbered, F.col("row1")).otherwise(F.col("row0")).alias("codes"),
    )


def header_codes(headers: DataFrame) -> DataFrame:
    """(sheet, position, station_code) of every code column; blank codes drop."""
    return (
        headers.select("sheet", F.posexplode("codes").alias("position", "station_code"))
        .where((F.col("position") >= 1) & ~_blank(F.col("station_code")))
    )


def parse_cell(cell: Column) -> Column:
    """Cell text to a number: trimmed, comma taken as decimal point; empty, n/a or junk is null."""
    v = F.replace(F.trim(cell), F.lit(","), F.lit(".")).try_cast("double")
    return F.when(~F.isnan(v), v)


def read_hourly_sheets(sheets: DataFrame) -> DataFrame:
    """Long table (sheet, pollutant, station_code, hour_ts, value) of the hourly forecast sheets.

    One row per data row and code column, null values kept. hour_ts is the row time
    snapped to the hour (minutes 0-30 down, 31-59 up), read as +01:00, in UTC.
    """
    selected = (
        sheets.where(is_hourly(F.col("sheet")))
        .withColumn("pollutant", sheet_pollutant(F.col("sheet")))
        .where(F.col("pollutant").isin(*FORECAST_POLLUTANTS))
    )
    headers = sheet_headers(selected).select("sheet", "codes")
    data = selected.where(is_reading_time(F.get("cells", 0)))
    # One header row per sheet. Counting it up front would cost a full pass over the
    # sheets, so the join is left to adaptive execution, which measures the shuffled
    # header side before choosing a broadcast and splits a hot sheet's partition.
    joined = data.join(headers, "sheet")
    cells = joined.select(
        "sheet", "pollutant", "cells",
        sheet_hour_utc(F.get("cells", 0)).alias("hour_ts"),
        F.posexplode("codes").alias("position", "station_code"),
    ).where((F.col("position") >= 1) & ~_blank(F.col("station_code")))
    value = parse_cell(F.get("cells", F.col("position")))  # null where a row is shorter than the header
    return cells.select("sheet", "pollutant", "station_code", "hour_ts", value.alias("value"))


def sheet_validation(sheets: DataFrame, known_codes: DataFrame) -> DataFrame:
    """One quality row per sheet file: layout, pollutant, marker, data and rejected rows,
    code columns and codes the registry does not know.

    ``known_codes`` has one column ``code`` with every current and old registry code.
    """
    first = F.get("cells", 0)
    per_sheet = sheets.groupBy("sheet").agg(
        F.count_if(is_reading_time(first)).alias("data_rows"),
        F.count_if(~is_reading_time(first)).alias("other_rows"),
        *[F.max(F.coalesce(first == marker, F.lit(False))).alias(f"mark_{layout}")
          for layout, marker in LAYOUT_MARKERS.items()],
    )
    headers = sheet_headers(sheets)
    layout = (
        F.when(F.coalesce(F.col("first0") == "Nr", F.lit(False)), F.lit("numbered"))
        .when(_blank(F.col("first0")) & _blank(F.col("first1")), F.lit("unlabelled"))
        .otherwise(F.lit("coded"))
    )
    codes = header_codes(headers)
    known = known_codes.select(F.col("code").alias("station_code"), F.lit(True).alias("known")).distinct()
    code_counts = (
        codes.join(known, "station_code", "left")
        .groupBy("sheet")
        .agg(F.count("*").cast("int").alias("n_codes"),
             F.count_if(F.col("known").isNull()).cast("int").alias("n_unknown"))
    )
    marker = None
    for name in LAYOUT_MARKERS:
        cond = F.col("layout") == name
        marker = F.when(cond, F.col(f"mark_{name}")) if marker is None else marker.when(cond, F.col(f"mark_{name}"))
    return (
        per_sheet.join(headers.withColumn("layout", layout), "sheet")
        .join(code_counts, "sheet", "left")
        .select(
            "sheet", "layout",
            is_hourly(F.col("sheet")).alias("hourly"),
            sheet_pollutant(F.col("sheet")).alias("pollutant"),
            marker.alias("has_marker"),
            "data_rows", "other_rows",
            F.coalesce("n_codes", F.lit(0)).alias("codes"),
            F.coalesce("n_unknown", F.lit(0)).alias("unknown_codes"),
        )
    )


def sheet_rejects(sheets: DataFrame) -> DataFrame:
    """Per sheet file: whether it feeds the training table, why not, and its data and
    rejected rows (headers, marker rows, rows without a valid time)."""
    pollutant = sheet_pollutant(F.col("sheet"))
    first = F.get("cells", 0)
    per_sheet = sheets.groupBy("sheet").agg(
        F.count_if(is_reading_time(first)).alias("data_rows"),
        F.count_if(~is_reading_time(first)).alias("rejected_rows"))
    reason = (
        F.when(~is_hourly(F.col("sheet")), F.lit("not hourly"))
        .when(~F.coalesce(pollutant.isin(*FORECAST_POLLUTANTS), F.lit(False)), F.lit("pollutant not forecast"))
        .when(F.col("data_rows") == 0, F.lit("no data rows"))
    )
    return per_sheet.select("sheet", pollutant.alias("pollutant"), reason.isNull().alias("accepted"),
                            reason.alias("reason"), "data_rows", "rejected_rows")
