"""Strict CSV parsing against an explicit schema, with no schema inference or lenient coercion.

Each record is a single line. Fields may be double-quoted, with embedded quotes doubled.
Backslashes and whitespace are preserved, and an empty field, quoted or not, is null. Timestamps
are interpreted as UTC.

Both readers return the schema's columns plus ``problem``: null for a valid record, ``field_count``
if the line has too few or too many fields, otherwise the name of the first unparseable field.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    from_csv,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    replace,
    struct,
    to_csv,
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
)

from changeweir.frames import to_struct_type
from changeweir.functions.rows import first_matching_label
from changeweir.functions.times import from_utc_ntz, strict_date, strict_timestamp

HEADER_LINE = 1

_CORRUPT_RECORD_COLUMN = "_unsplit_line"
_DIALECT = {
    "escape": '"',
    # Defaults to NUL, which would make the parser drop any NUL adjacent to a quote.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **_DIALECT,
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}

# ``from_csv`` treats U+FFFF as a record terminator and leaks the remainder into the next line.
# Escape it as a two-character sequence starting with U+FFFE, which must then be escaped as well.
_ESCAPE_SEQUENCES = (("\ufffe", "\ufffe0"), ("\uffff", "\ufffe1"))


def expected_header(schema: StructType | str) -> str:
    """Return the expected CSV header line for ``schema``."""
    return ",".join(to_struct_type(schema).names)


def is_record_line() -> Column:
    """Return a predicate on numbered lines that excludes headers and empty lines."""
    return (col("line_no") != HEADER_LINE) & (col("line_text") != "")


def parse_lines(lines_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Parse CSV records from a DataFrame that has at least ``line_no`` and ``line_text``."""
    schema = to_struct_type(schema)
    fields = from_csv(
        _apply_replacements("line_text", _ESCAPE_SEQUENCES),
        _to_string_schema(schema).toDDL(),
        _READ_OPTIONS,
    )
    unescape_pairs = [
        (escaped, original) for original, escaped in reversed(_ESCAPE_SEQUENCES)
    ]
    raw_columns = [
        _apply_replacements(f"_fields.{name}", unescape_pairs).alias(name)
        for name in schema.names
    ]
    parsed_df = lines_df.filter(is_record_line()).withColumn("_fields", fields)
    return _cast_to_schema(
        parsed_df.select(
            *lines_df.columns, *raw_columns, f"_fields.{_CORRUPT_RECORD_COLUMN}"
        ),
        schema,
    )


def read_files(
    spark: SparkSession, paths: Sequence[object], schema: StructType | str
) -> DataFrame:
    """Read records from CSV files with a header row. Large files are split across tasks.

    Each record also includes ``file_path`` and ``file_name``, plus ``line_text`` if it is invalid.
    Lines end in LF or CRLF; any other carriage return is treated as data. Empty and
    whitespace-only lines are skipped.
    """
    schema = to_struct_type(schema)
    # With column pruning, the reader would miss extra fields unless a query selected every column.
    reader = spark.read.options(
        header=True, columnPruning=False, recursiveFileLookup=True
    )
    reader = reader.options(**_READ_OPTIONS, lineSep="\n").schema(
        _to_string_schema(schema)
    )
    raw_df = (
        reader.csv([str(path) for path in paths])
        .select("_metadata.file_path", "_metadata.file_name", "*")
        .withColumns(
            {
                name: _strip_trailing_cr(name)
                for name in (schema.names[-1], _CORRUPT_RECORD_COLUMN)
            }
        )
    )
    line = coalesce(
        _CORRUPT_RECORD_COLUMN,
        to_csv(struct(*map(_raw_column_name, schema.names)), _DIALECT),
    )
    return _cast_to_schema(
        raw_df, schema, when(isnotnull("problem"), line).alias("line_text")
    )


def summarise_lines(
    lines_df: DataFrame, file_key_columns: Sequence[str], header: str
) -> DataFrame:
    """Aggregate numbered lines into a ``records`` count and a ``has_header`` flag per file."""
    has_header = (col("line_no") == HEADER_LINE) & (col("line_text") == header)
    return lines_df.groupBy(*file_key_columns).agg(
        count_if(is_record_line()).alias("records"),
        bool_or(has_header).alias("has_header"),
    )


def summarise_files(
    spark: SparkSession, paths: Sequence[object], header: str
) -> DataFrame:
    """Return the ``summarise_lines`` metrics and the ``first_line`` for each ``file_path``.

    Large files are split across tasks.
    """
    raw_df = spark.read.text(
        [str(path) for path in paths], lineSep="\n", recursiveFileLookup=True
    )
    # Only the task that reads a file's first block can see its first line.
    position = when(
        col("_metadata.file_block_start") == 0, monotonically_increasing_id()
    )
    line = _strip_trailing_cr("value")
    lines_df = raw_df.select(
        "_metadata.file_path", line.alias("line"), position.alias("place")
    )
    first_line = min_by("line", "place")
    return lines_df.groupBy("file_path").agg(
        (count("line") - first_line.isNotNull().cast("int")).alias("records"),
        first_line.eqNullSafe(header).alias("has_header"),
        first_line.alias("first_line"),
    )


def _strip_trailing_cr(column: str) -> Column:
    """Strip the trailing CR left by a CRLF line ending. Return null if the result is empty."""
    text = col(column)
    stripped = when(text != "\r", left(text, length(text) - 1))
    return when(text.endswith("\r"), stripped).when(text != "", text)


def _apply_replacements(column: str, replacements: Sequence[tuple[str, str]]) -> Column:
    text = col(column)
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def _to_string_schema(schema: StructType) -> StructType:
    return StructType(
        [
            StructField(name, StringType())
            for name in [*schema.names, _CORRUPT_RECORD_COLUMN]
        ]
    )


def _raw_column_name(field: str) -> str:
    return f"_text_of_{field}"


def _cast_field(raw_value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, DateType):
        return strict_date(raw_value)
    if isinstance(data_type, TimestampNTZType):
        return strict_timestamp(raw_value)
    if isinstance(data_type, TimestampType):
        return from_utc_ntz(strict_timestamp(raw_value))
    if isinstance(data_type, BooleanType):
        return when(lower(raw_value) == "false", False).when(
            lower(raw_value) == "true", True
        )
    return raw_value.try_cast(data_type)


def _cast_to_schema(
    raw_df: DataFrame, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Cast string fields to the schema's types, then add ``problem`` and ``extra_columns``."""
    raw_names = {name: _raw_column_name(name) for name in schema.names}
    typed_columns = {
        field.name: _cast_field(col(raw_names[field.name]), field.dataType)
        for field in schema
    }
    cast_failures = {
        field.name: isnull(field.name) & isnotnull(raw_names[field.name])
        for field in schema
        if not isinstance(field.dataType, StringType)
    }
    return (
        raw_df.withColumnsRenamed(raw_names)
        .withColumns(typed_columns)
        .withColumn(
            "problem",
            first_matching_label(
                {"field_count": isnotnull(_CORRUPT_RECORD_COLUMN), **cast_failures}
            ),
        )
        .select("*", *extra_columns)
        .drop(_CORRUPT_RECORD_COLUMN, *raw_names.values())
    )
