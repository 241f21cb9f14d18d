"""Parse JSON messages against an explicit schema, from a table or a stream such as Kafka."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    from_json,
    json_object_keys,
    schema_of_variant,
    sort_array,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from changeweir.frames import to_struct_type
from changeweir.functions.times import from_utc_ntz, iso_timestamp, strict_date

MESSAGE_SCHEMA = "topic_partition bigint, msg_offset bigint, received_at timestamp_ntz, payload string"
MESSAGE_KEY_COLUMNS = ("topic_partition", "msg_offset")

_CORRUPT_RECORD_COLUMN = "_unreadable_payload"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def parse_messages(
    messages_df: DataFrame, schema: StructType | str, payload_column: str = "payload"
) -> DataFrame:
    """Parse the payload's top-level fields into the schema's columns and add a ``malformed`` flag.

    A message is malformed if its payload is not a valid JSON object; all fields are then null.
    Otherwise a missing, null or unparseable value produces a null in that field only.
    Timestamps are parsed as ISO 8601 and normalised to UTC.
    """
    schema = to_struct_type(schema)
    parsed_df = messages_df.withColumn(
        "_members", _members(col(payload_column), schema)
    )
    raw_fields = parsed_df["_members"]
    is_valid = _is_valid_json_object(raw_fields)
    fields = [
        when(is_valid, _cast_field(raw_fields[f.name], f.dataType)).alias(f.name)
        for f in schema
    ]
    return parsed_df.select(
        *messages_df.columns, (~is_valid).alias("malformed"), *fields
    )


def json_field_names(payload: Column) -> Column:
    """Return the sorted, distinct top-level keys, or null if the payload is not a JSON object."""
    names = sort_array(array_distinct(json_object_keys(payload.cast("string"))))
    return when(_is_valid_json_object(_members(payload, StructType())), names)


def _members(payload: Column, schema: StructType) -> Column:
    """Parse the schema's fields into types that accept any JSON value, so only bad syntax fails.

    Booleans are read as variants because ``true`` and ``"true"`` are indistinguishable as strings.
    """
    permissive_fields = [
        StructField(
            f.name,
            VariantType() if isinstance(f.dataType, BooleanType) else StringType(),
        )
        for f in schema
    ]
    permissive_fields.append(StructField(_CORRUPT_RECORD_COLUMN, StringType()))
    return from_json(
        payload.cast("string"), StructType(permissive_fields), _STRICT_JSON_OPTIONS
    )


def _is_valid_json_object(raw_fields: Column) -> Column:
    return raw_fields.isNotNull() & raw_fields[_CORRUPT_RECORD_COLUMN].isNull()


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return iso_timestamp(raw_value)
    if isinstance(data_type, TimestampType):
        return from_utc_ntz(iso_timestamp(raw_value))
    if isinstance(data_type, DateType):
        return strict_date(raw_value)
    if isinstance(data_type, BooleanType):
        return when(
            schema_of_variant(raw_value) == "BOOLEAN", raw_value.try_cast("boolean")
        )
    return raw_value.try_cast(data_type)
