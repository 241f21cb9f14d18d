"""Profile tables and topics to find the root cause of data quality issues."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    get,
    isnull,
    lit,
    row_number,
    struct,
    try_divide,
    when,
)

from changeweir.frames import explode_entries
from changeweir.functions.counts import exceeds_share, total
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import day_of
from changeweir.operators.rules import Rule
from changeweir.sources.json_messages import json_field_names


def null_profile(df: DataFrame, max_null_ratio: float = 0.1) -> DataFrame:
    """Return the null count and exact distinct count of each column, in a single scan."""
    column_stats = [
        struct(
            count_if(isnull(name)).alias("nulls"), count_distinct(name).alias("values")
        )
        for name in df.columns
    ]
    counts_df = df.agg(
        count("*").alias("row_count"), array(*column_stats).alias("columns")
    )
    row_count = col("row_count")
    null_count = col("null_count")
    profile_df = counts_df.select(
        explode_entries(
            {
                "column_name": lit(name),
                "row_count": row_count,
                "null_count": get("columns", index)["nulls"],
                "distinct_count": get("columns", index)["values"],
            }
            for index, name in enumerate(df.columns)
        )
    )
    return profile_df.withColumns(
        {
            "null_share": try_divide(null_count, row_count),
            "over_threshold": exceeds_share(null_count, row_count, max_null_ratio),
        }
    )


def top_invalid_values(
    df: DataFrame, rules: Sequence[Rule], top_n: int = 20
) -> DataFrame:
    """Return the most frequent values that violate each rule. Expects one rule per column.

    Each task emits only its local ``top_n`` per column, so the ranking stays small regardless of
    the number of distinct invalid values.
    """
    violations_df = df.select(
        explode_entries(
            {
                "column_name": lit(rule.column),
                "bad_value": when(rule.broken(), col(rule.column).cast("string")),
            }
            for rule in rules
        )
    )
    rank_window = Window.partitionBy("column_name").orderBy(
        desc("row_count"), "bad_value"
    )
    return (
        violations_df.filter(all_not_null("bad_value"))
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
        .withColumn("value_rank", row_number().over(rank_window))
        .filter(col("value_rank") <= top_n)
        .select("column_name", "value_rank", "bad_value", "row_count")
    )


def field_drift(
    messages_df: DataFrame,
    expected_fields: Sequence[str],
    id_columns: Sequence[str],
    received_at_column: str,
    payload_column: str = "payload",
) -> DataFrame:
    """Count the JSON messages with and without each expected or observed field, per day.

    Messages are deduplicated on ``id_columns``. Payloads that are not JSON objects are ignored.
    """
    field_sets_df = (
        messages_df.select(
            *id_columns,
            day_of(received_at_column).alias("received_date"),
            json_field_names(col(payload_column)).alias("members"),
        )
        .distinct()
        .groupBy("received_date", "members")
        .agg(count("members").alias("messages"))
        .filter(col("messages") > 0)
    )
    # A null field name is a sentinel that matches every message, so its count is the daily total.
    field_names = array_union(
        lit([None, *expected_fields]).cast("array<string>"), "members"
    )
    field_name = col("field_name")
    is_present = field_name.isNull() | array_contains("members", field_name)
    field_counts_df = (
        field_sets_df.withColumn("field_name", explode(field_names))
        .groupBy("received_date", "field_name")
        .agg(total("messages", where=is_present).alias("present_count"))
    )
    daily_totals_df = field_counts_df.groupBy("received_date").agg(
        F.max("present_count").alias("messages")
    )
    return (
        field_counts_df.join(daily_totals_df, "received_date")
        .filter(field_name.isNotNull())
        .select(
            "received_date",
            field_name,
            field_name.isin(list(expected_fields)).alias("is_expected"),
            "present_count",
            (col("messages") - col("present_count")).alias("absent_count"),
        )
    )
