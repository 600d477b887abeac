"""Strict conversion of JSON values to typed columns, without type coercion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    is_variant_null,
    regexp_replace,
    schema_of_variant,
    translate,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from jointstats.functions.times import to_utc_ntz

_ISO_DATE = r"^\d{4}-\d\d-\d\d\z"
_ISO_INSTANT = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d([.,]\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"


def variant_type_name(value: Column) -> Column:
    """Return the SQL type name of a variant, or null if it is missing or a JSON null."""
    return when(~is_variant_null(value), schema_of_variant(value))


def cast_variant_strict(
    value: Column, type_name: Column, data_type: DataType
) -> Column:
    """Cast a variant to `data_type`, returning null on a type mismatch.

    `type_name` is the result of `variant_type_name` for the same value.
    """
    text = when(type_name == "STRING", value.try_cast("string"))
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return when(type_name == "BOOLEAN", value.try_cast(data_type))
        case LongType() | IntegerType():
            return when(type_name == "BIGINT", value.try_cast(data_type))
        case DoubleType():
            is_number = type_name.isin("BIGINT", "DOUBLE") | type_name.startswith(
                "DECIMAL"
            )
            return when(is_number, value.try_cast(data_type))
        case DateType():
            return when(text.rlike(_ISO_DATE), text.try_cast(data_type))
        case TimestampType():
            return parse_iso_timestamp(text)
        case TimestampNTZType():
            return to_utc_ntz(parse_iso_timestamp(text))
    raise TypeError(f"JSON fields of type {data_type.simpleString()} are not supported")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with a UTC offset or Z suffix. Other input returns null."""
    with_seconds = regexp_replace(translate(text, ",", "."), r"^(.{16})(?!:)", "$1:00")
    return when(text.rlike(_ISO_INSTANT), with_seconds.try_cast("timestamp_ltz"))
