"""JSON trip messages: decoding a topic's ``value`` and encoding trip rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType, TimestampNTZType, TimestampType

from tablecraft.functions import message_timestamp
from tablecraft.sources import load_table
from tablecraft.sources.schemas import TRIP_COLUMNS, TRIP_SCHEMA

TIMESTAMP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields if isinstance(f.dataType, TimestampNTZType)]

CANONICAL_INTEGER = r"^(0|-?[1-9][0-9]*)$"
TIME_TYPES = (TimestampNTZType, TimestampType)


def wire_schema(schema: StructType) -> StructType:
    """``schema`` with timestamp fields as text, parsed separately so that the space,
    ``T``, fraction and trailing ``Z`` forms all read the same way."""
    return StructType(
        [
            StructField(f.name, StringType() if isinstance(f.dataType, TIME_TYPES) else f.dataType)
            for f in schema.fields
        ]
    )


def decode_messages(
    df: DataFrame,
    value_col: str = "value",
    keep: list[str] | None = None,
    schema: StructType = TRIP_SCHEMA,
    readable: str | None = None,
) -> DataFrame:
    """Typed columns of ``schema`` (the 18 trip fields by default) from a binary or text JSON ``value``.

    Absent fields, JSON nulls and values that do not fit a column are NULL; a
    number in a text column becomes its decimal text. A NULL value, text that
    is not one whole JSON object, or cut-off JSON gives a row of NULLs. Columns named
    in ``keep`` are carried in front. ``readable`` names a further column that
    tells messages that are a whole JSON object from all others.
    """
    # Read as the one element of a list, so text after the object or a second object spoils it.
    listed = F.concat(F.lit("["), F.col(value_col).cast("string"), F.lit("]"))
    objects = F.from_json(listed, ArrayType(wire_schema(schema)), {"mode": "PERMISSIVE"})
    # A step of its own: used both in a condition and in its outcome, the text would be parsed twice.
    read = df.select(*(keep or []), objects.alias("__objects"), listed.rlike(r"\}\s*\]$").alias("__ended"))
    parsed = read.select(*(keep or []), F.when((F.size("__objects") == 1) & F.col("__ended"), F.get("__objects", F.lit(0))).alias("m"))
    cols: list[Column] = [F.col("m").isNotNull().alias(readable)] if readable else []
    for f in schema.fields:
        c = F.col(f"m.{f.name}")
        if isinstance(f.dataType, TIME_TYPES):
            c = message_timestamp(c).cast(f.dataType)
        cols.append(c.alias(f.name))
    return parsed.select(*(keep or []), *cols)


def decode_trip_messages(messages: DataFrame) -> DataFrame:
    """One typed trip row per message, repeated deliveries kept, ``msg_offset`` in front."""
    return decode_messages(messages, "value", keep=["msg_offset"])


def decode_trip_messages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode_trip_messages(load_table(spark, tables_dir, "trip_messages"))


def _timestamp_text(c: str) -> Column:
    """``YYYY-MM-DD HH:MM:SS[.ffffff]`` from the wall-clock fields, with no time zone involved."""
    t = F.col(c)
    seconds = F.date_part(F.lit("SECOND"), t)
    whole = F.floor(seconds).cast("int")
    micros = ((seconds - whole) * 1_000_000).cast("int")
    base = F.format_string(
        "%04d-%02d-%02d %02d:%02d:%02d", F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), whole
    )
    fraction = F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))
    return F.when(t.isNotNull(), F.when(micros == 0, base).otherwise(F.concat(base, fraction)))


def encode_trips(trips: DataFrame) -> DataFrame:
    """One JSON ``value`` per trip row, fields in schema order, NULL fields omitted.

    ``vendor_id`` is written as a JSON number when its text is a canonical
    integer and as a string otherwise, so decoding gives the same text back.
    Timestamps are ``YYYY-MM-DD HH:MM:SS`` text with a fraction only when it is
    not zero; doubles are written in their shortest exact form.
    """
    fields = []
    for name in TRIP_COLUMNS:
        if name == "vendor_id":
            number = F.when(F.col(name).rlike(CANONICAL_INTEGER), F.col(name).try_cast("decimal(38,0)"))
            fields.append(number.alias("__vendor_number"))
            fields.append(F.when(number.isNull(), F.col(name)).alias("__vendor_text"))
        elif name in TIMESTAMP_COLUMNS:
            fields.append(_timestamp_text(name).alias(name))
        else:
            fields.append(F.col(name).alias(name))
    raw = F.to_json(F.struct(*fields))
    # Both vendor fields come first and at most one is present; give it its real name.
    value = F.regexp_replace(raw, r'^\{"__vendor_(number|text)"', '{"vendor_id"')
    return trips.select(value.alias("value"))


def publish_trips_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    return encode_trips(load_table(spark, tables_dir, "trips"))


# The same decoding in DuckDB SQL, for the tests: one row per message.
_TS = (
    r"CASE WHEN regexp_full_match({t}, '\d{{4}}-\d{{2}}-\d{{2}}[ T]\d{{2}}:\d{{2}}:\d{{2}}(\.\d{{1,9}})?Z?') "
    r"THEN TRY_CAST(replace(regexp_replace({t}, 'Z$', ''), 'T', ' ') AS TIMESTAMP) END"
)
_FIELD_SQL = {
    "string": "json_extract_string(o, '$.{c}')",
    "int": "TRY_CAST(json_extract(o, '$.{c}') AS INTEGER)",
    "double": "TRY_CAST(json_extract(o, '$.{c}') AS DOUBLE)",
}


def _field_sql(name: str, kind: str) -> str:
    if kind == "timestamp_ntz":
        return _TS.format(t=f"json_extract_string(o, '$.{name}')") + f" AS {name}"
    return _FIELD_SQL[kind].format(c=name) + f" AS {name}"


DECODED_MESSAGES_CTE = (
    """
raw AS (SELECT msg_offset, value, CASE WHEN value IS NOT NULL THEN decode(value) END AS s FROM trip_messages),
objs AS (
  SELECT msg_offset, CASE WHEN json_valid(s) AND json_type(TRY_CAST(s AS JSON)) = 'OBJECT'
                          THEN TRY_CAST(s AS JSON) END AS o
  FROM raw
),
decoded AS (
  SELECT msg_offset,
         """
    + ",\n         ".join(_field_sql(f.name, f.dataType.simpleString()) for f in TRIP_SCHEMA.fields)
    + """
  FROM objs
)"""
)

DECODE_TRIP_MESSAGES_SQL = "WITH " + DECODED_MESSAGES_CTE + "\nSELECT * FROM decoded"
