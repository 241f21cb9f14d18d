"""Duplicate key reports. All row counts include exact duplicates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc, desc_nulls_last

from changeweir.changes import ChangeSpec
from changeweir.frames import get_shuffle_partitions
from changeweir.functions.counts import total
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import day_of
from changeweir.operators.latest import latest_per_key
from changeweir.operators.lookup import salted_join
from changeweir.operators.skew import (
    records_per_key,
    salt_counts_from_key_counts,
    sort_with_salt,
    transform_by_key,
)
from changeweir.sources.scratch import stash


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return duplicate keys by descending ``duplicate_count``. Null counts as a key."""
    counts = records_per_key(df, keys).withColumnRenamed(
        "record_count", "duplicate_count"
    )
    return counts.filter(col("duplicate_count") > 1).orderBy(
        desc("duplicate_count"), *keys
    )


def summarise_duplicate_keys(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Return each duplicate key's row count and ``time_col`` statistics. Null counts as a key."""
    summary = df.groupBy(*keys).agg(
        count("*").alias("record_count"),
        count_distinct(time_col).alias("distinct_timestamps"),
        F.min(time_col).alias("earliest_update"),
        F.max(time_col).alias("latest_update"),
    )
    return summary.filter(col("record_count") > 1)


def get_duplicate_key_rows(
    df: DataFrame, keys: Sequence[str], time_col: str, detail_cols: Sequence[str]
) -> DataFrame:
    """Return every row with a duplicate non-null key: the key's summary, then ``detail_cols``.

    The most duplicated keys come first, and rows within a key are sorted newest first.
    """
    rows = df.filter(all_not_null(*keys)).select(
        *dict.fromkeys([*keys, *detail_cols, time_col])
    )
    summary = stash(summarise_duplicate_keys(rows, keys, time_col), "repeated-keys")
    num_duplicate_rows = summary.agg(total("record_count")).first()[0]
    key_schema = rows.select(*keys).schema
    num_partitions = get_shuffle_partitions(df)
    salt_counts = salt_counts_from_key_counts(
        summary, key_schema, num_duplicate_rows, num_partitions
    )
    joined = salted_join(rows, summary, keys, "inner", salt_counts)
    ordered = sort_with_salt(
        joined, desc("record_count"), *keys, desc_nulls_last(time_col)
    )
    return ordered.select(*summary.columns, *detail_cols)


def key_histogram(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a histogram of the number of rows per key. Null keys count as one key."""
    return (
        records_per_key(df, keys)
        .groupBy(col("record_count").alias("records_per_key"))
        .agg(count("*").alias("num_keys"), F.sum("record_count").alias("total_records"))
        .orderBy("records_per_key")
    )


def classify_duplicates(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Count rows per business date in four categories that sum to ``row_count``.

    ``versions`` are distinct pairs of key and business time. ``conflicts`` are additional payloads
    for the same version, ``redeliveries`` are additional arrivals of the same payload, and
    ``exact_copies`` are additional rows of the same arrival.
    """
    version_cols = [*spec.keys, spec.changed_at]
    payload_cols = [name for name in log.columns if name != spec.arrived_at]

    def count_per_version(df: DataFrame) -> DataFrame:
        arrivals = _distinct_rows_with_counts(df)
        payloads = arrivals.groupBy(*payload_cols).agg(
            F.sum("_rows").alias("_rows"), count("*").alias("_arrivals")
        )
        return payloads.groupBy(*version_cols).agg(
            F.sum("_rows").alias("_rows"),
            F.sum("_arrivals").alias("_arrivals"),
            count("*").alias("_contents"),
        )

    versions = transform_by_key(
        log.filter(all_not_null(*version_cols)), version_cols, count_per_version
    )
    daily_counts = versions.groupBy(day_of(spec.changed_at).alias("update_date")).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_arrivals").alias("arrivals"),
        F.sum("_contents").alias("contents"),
        count("*").alias("versions"),
    )
    return daily_counts.select(
        "update_date",
        "row_count",
        "versions",
        (col("row_count") - col("arrivals")).alias("exact_copies"),
        (col("arrivals") - col("contents")).alias("redeliveries"),
        (col("contents") - col("versions")).alias("conflicts"),
    )


def find_unresolved_ties(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Find keys whose latest row is ambiguous because different rows tie on both timestamps."""
    time_cols = [spec.changed_at, spec.arrived_at]
    group_cols = [*spec.keys, *time_cols]

    def count_ties(df: DataFrame) -> DataFrame:
        agg_exprs = [
            F.sum("_rows").alias("tied_rows"),
            count("*").alias("distinct_versions"),
        ]
        return _distinct_rows_with_counts(df).groupBy(*group_cols).agg(*agg_exprs)

    tie_counts = transform_by_key(log.filter(spec.has_key()), group_cols, count_ties)
    return latest_per_key(tie_counts, spec.keys, time_cols).filter(
        col("distinct_versions") > 1
    )


def _distinct_rows_with_counts(df: DataFrame) -> DataFrame:
    """Return each distinct row with its occurrence count in ``_rows``."""
    return df.groupBy(*df.columns).agg(count("*").alias("_rows"))
