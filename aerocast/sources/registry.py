"""Station registry: current and old station codes with coordinates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def code_aliases(registry: DataFrame) -> DataFrame:
    """Every (code, station) association: the current code and, when present, the old one."""
    attrs = ["station_code", "lat", "lng"]
    current = registry.select(F.col("station_code").alias("code"), *attrs, F.lit(False).alias("is_old"))
    old = registry.where(F.col("old_station_code").isNotNull()).select(
        F.col("old_station_code").alias("code"), *attrs, F.lit(True).alias("is_old"))
    return current.unionByName(old).where(F.col("code").isNotNull())


def resolve_stations(registry: DataFrame) -> DataFrame:
    """Alias table: each current or old code maps to one registry station.

    A code that is one station's old code and another's current code belongs to the
    station for which it is old; among several candidates of the same kind the
    greatest station_code wins.
    """
    chosen = F.max_by(
        F.struct("station_code", "lat", "lng", "is_old"),
        F.struct("is_old", "station_code"),
    )
    return (
        code_aliases(registry).groupBy("code").agg(chosen.alias("s"))
        .select("code", "s.station_code", "s.lat", "s.lng", "s.is_old")
    )


def known_codes(registry: DataFrame) -> DataFrame:
    """Distinct codes the registry knows, current or old."""
    return code_aliases(registry).select("code").distinct()


def keep_known_stations(cells: DataFrame, registry: DataFrame) -> DataFrame:
    """Rows whose station_code is a registry code; multiplicity unchanged."""
    codes = known_codes(registry).withColumnRenamed("code", "station_code")
    return cells.join(codes, "station_code", "left_semi").select(*cells.columns)


def filter_valid_coordinates(registry: DataFrame, bound: float = 0.0) -> DataFrame:
    """Registry rows with latitude strictly above ``bound`` (null latitude drops)."""
    return registry.where(F.col("lat") > bound)
