"""Topic messages: the keyless JSON envelope (key, value, timestamp) of both topics.

Fields are read by name with declared types. A field that is absent or of another
JSON type is null, undeclared fields are ignored, and a value that is not a JSON
object gives null fields. The same functions serve batch and streaming frames.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

AIR_RECORD_SCHEMA = T.StructType([
    T.StructField("station_id", T.StringType()),
    T.StructField("station_name", T.StringType()),
    T.StructField("station_gegrLat", T.DoubleType()),
    T.StructField("station_gegrLon", T.DoubleType()),
    T.StructField("sensor_id", T.LongType()),
    T.StructField("sensor_param_id", T.IntegerType()),
    T.StructField("sensor_param_code", T.StringType()),
    T.StructField("sensor_param_formula", T.StringType()),
    T.StructField("sensor_param_name", T.StringType()),
    T.StructField("measurement_date", T.StringType()),
    T.StructField("measurement_value", T.DoubleType()),
])

WEATHER_RECORD_SCHEMA = T.StructType([
    T.StructField("coord_lon", T.DoubleType()),
    T.StructField("coord_lat", T.DoubleType()),
    T.StructField("main_temp", T.DoubleType()),
    T.StructField("main_feels_like", T.DoubleType()),
    T.StructField("main_temp_min", T.DoubleType()),
    T.StructField("main_temp_max", T.DoubleType()),
    T.StructField("main_pressure", T.IntegerType()),
    T.StructField("main_humidity", T.IntegerType()),
    T.StructField("visibility", T.IntegerType()),
    T.StructField("wind_speed", T.DoubleType()),
    T.StructField("wind_deg", T.DoubleType()),
    T.StructField("wind_gust", T.DoubleType()),
    T.StructField("clouds_all", T.IntegerType()),
    T.StructField("dt", T.LongType()),
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cod", T.IntegerType()),
    T.StructField("snow_1h", T.DoubleType()),
    T.StructField("rain_1h", T.DoubleType()),
])

STRICT = {"allowSingleQuotes": "false"}


def _as_array(value: Column) -> Column:
    """The text as the only element of an array, which anything beside one object breaks or lengthens."""
    return F.concat(F.lit("["), value, F.lit("]"))


def is_json_object(value: Column) -> Column:
    """True when the text is one well-formed JSON object."""
    objects = F.from_json(_as_array(value), "array<struct<_: string>>", STRICT)
    return F.coalesce(F.size(F.filter(objects, lambda o: o.isNotNull())) == F.size(objects), F.lit(False)) & (
        F.size(objects) == 1)


# What a number, a truth value, an object or an array looks like once it has been read as text.
UNLIKE_TEXT = r"^(?:-?[0-9][0-9.eE+-]*|true|false|[{\[](?s:.*))$"


def _in_doubt(value: Column, name: str, text: Column) -> Column:
    """Whether the field read as ``text`` may hold something else: no quotes are found where its name stands once."""
    key = f'"{name}"'
    quoted = value.contains(F.concat(F.lit(f'{key}: "'), text, F.lit('"'))) | value.contains(
        F.concat(F.lit(f'{key}:"'), text, F.lit('"')))
    return text.rlike(UNLIKE_TEXT) & ~(quoted & (F.substring_index(value, key, 2) == value))


def _typed(value: Column, schema: T.StructType) -> Column:
    """Objects read with text fields as variants, which tell text from anything else; much slower than plain fields."""
    text = [f.name for f in schema.fields if isinstance(f.dataType, T.StringType)]
    declared = T.StructType([T.StructField(f.name, T.VariantType() if f.name in text else f.dataType) for f in schema.fields])

    def only_text(record: Column) -> Column:
        return F.struct(*[(F.when(F.schema_of_variant(record[f.name]) == "STRING", F.variant_get(record[f.name], "$", "string"))
                           if f.name in text else record[f.name]).alias(f.name) for f in schema.fields])

    return F.transform(F.from_json(_as_array(value), T.ArrayType(declared), STRICT), only_text)


def parse_messages(messages: DataFrame, schema: T.StructType, keep: list[str] | None = None) -> DataFrame:
    """Typed record columns from the JSON value, followed by the envelope columns in ``keep``."""
    keep = ["timestamp"] if keep is None else keep

    # Parse once into an array and pick from it. Selecting each field from the same
    # from_json expression would be rewritten into one parse per field, and filters
    # on parsed fields (join keys, null checks) would copy the parse below the
    # projection. Emitting the record through a one-element generator keeps both
    # from happening: every message is parsed exactly once.
    def parsed(rows: DataFrame, records: Column) -> DataFrame:
        return rows.select(F.inline(F.array(F.struct(records.alias("_records"), F.col("value"),
                                                     *[F.col(k) for k in keep if k != "value"]))))

    plain = parsed(messages, F.from_json(_as_array(F.col("value")), T.ArrayType(schema), STRICT))
    first = F.get("_records", 0)
    doubts = [_in_doubt(F.col("value"), f.name, first[f.name]) for f in schema.fields if isinstance(f.dataType, T.StringType)]
    checked = parsed(plain, F.when(reduce(or_, doubts, F.lit(False)), _typed(F.col("value"), schema)).otherwise(F.col("_records")))
    record = F.when(F.size("_records") == 1, first)

    def field(f: T.StructField) -> Column:
        value = record.getField(f.name)
        # Quoted "NaN" and "Infinity" parse as numbers; they mean missing, like null.
        return F.when(F.abs(value) < float("inf"), value) if isinstance(f.dataType, T.DoubleType) else value

    return checked.select(*[field(f).alias(f.name) for f in schema.fields], *[F.col(k) for k in keep])


def parse_air_messages(messages: DataFrame) -> DataFrame:
    """Air records with broker time; malformed messages give null fields."""
    return parse_messages(messages, AIR_RECORD_SCHEMA)


def parse_weather_messages(messages: DataFrame) -> DataFrame:
    """Flat weather records with broker time; the observation time is ``dt``."""
    return parse_messages(messages, WEATHER_RECORD_SCHEMA)


def to_message(records: DataFrame, timestamp_col: str | None = None) -> DataFrame:
    """One keyless flat JSON message per record, in the envelope of the topics.

    ``timestamp_col`` (left out of the JSON) becomes the message time; without it the
    time of writing is used.
    """
    cols = [c for c in records.columns if c != timestamp_col]
    ts = F.col(timestamp_col) if timestamp_col else F.current_timestamp()
    return records.select(
        F.lit(None).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in cols])).alias("value"),
        ts.cast("timestamp").alias("timestamp"),
    )
