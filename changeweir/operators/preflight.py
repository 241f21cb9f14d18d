"""Pre-load checks that the data is available and matches the expected schema."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if
from pyspark.sql.types import StructType

from changeweir.errors import ChecksFailedError
from changeweir.frames import to_struct_type, create_dataframe, union_all
from changeweir.functions.counts import total
from changeweir.functions.rows import first_matching_label

READY = "ready"


def find_schema_mismatches(
    df: DataFrame, schema: StructType | str
) -> dict[str, list[str]]:
    """Return the columns that differ from ``schema``, by mismatch type; empty if ``df`` matches."""
    expected = {
        field.name: field.dataType.simpleString() for field in to_struct_type(schema)
    }
    actual = dict(df.dtypes)
    mismatches = {
        "missing_columns": [name for name in expected if name not in actual],
        "unexpected_columns": [name for name in actual if name not in expected],
        "changed_types": [
            name
            for name in expected
            if actual.get(name, expected[name]) != expected[name]
        ],
    }
    return {kind: names for kind, names in mismatches.items() if names}


def run_preflight_checks(df: DataFrame, schema: StructType | str) -> None:
    """Raise ``ChecksFailedError`` if ``df`` does not match ``schema`` or is empty."""
    if mismatches := find_schema_mismatches(df, schema):
        raise ChecksFailedError(
            f"Pre-flight check failed: {mismatches}", list(mismatches)
        )
    if df.isEmpty():
        raise ChecksFailedError(
            "Pre-flight check failed: there is no data", ["no_data"]
        )


def csv_drop_readiness(files_df: DataFrame, expected_days: Iterable[date]) -> DataFrame:
    """Return the ``status`` of each expected or received daily CSV drop.

    ``files_df`` has one row per file, with ``drop_date``, ``records`` (a count) and ``has_header``.
    The status is no_files, schema_mismatch (a file lacks the header), no_records or ready.
    """
    calendar_df = create_dataframe(
        files_df.sparkSession, [(day,) for day in expected_days], "drop_date date"
    )
    daily_df = (
        union_all([files_df, calendar_df])
        .groupBy("drop_date")
        .agg(
            count("records").alias("file_count"),
            total("records").alias("record_count"),
            count_if(~col("has_header")).alias("bad_header_files"),
        )
    )
    status_conditions = {
        "no_files": col("file_count") == 0,
        "schema_mismatch": col("bad_header_files") > 0,
        "no_records": col("record_count") == 0,
    }
    return daily_df.withColumn(
        "status", first_matching_label(status_conditions, otherwise=READY)
    )
