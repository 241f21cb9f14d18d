"""Measure key skew and mitigate it with salting and hot-key handling."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    call_function,
    col,
    concat,
    desc,
    expr,
    get,
    inline,
    isnull,
    lit,
    median,
    percentile_approx,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)
from pyspark.sql.types import StructType

from changeweir.frames import (
    collect_control_rows,
    explode_entries,
    get_shuffle_partitions,
)
from changeweir.functions.rows import all_not_null, row_salt

Transform = Callable[[DataFrame], DataFrame]

# Counters per sketch, as a multiple of 1 / min_share. This keeps the error below min_share / 4.
_COUNTERS_PER_SHARE = 24
# Per-task sketches are merged in this many groups, so that no single task has to merge them all.
_MERGE_GROUPS = 256

# A key is hot above 1/4 of the average rows per task. Salt buckets target 1/16 of that average.
_HOT_KEYS_PER_TASK = 4
_SALT_BUCKETS_PER_TASK = 16
# Expected number of sampled rows for a key at the hot-key threshold.
_SAMPLES_PER_HOT_KEY = 64


def records_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``record_count`` for each key. Null keys are grouped together."""
    return df.groupBy(*keys).agg(F.count("*").alias("record_count"))


def top_keys(df: DataFrame, keys: Sequence[str], top_n: int = 20) -> DataFrame:
    """Return the most frequent keys, compared with the exact median count and total row count."""
    counts_df = records_per_key(df, keys)
    record_count = col("record_count")
    sort_order = [record_count.desc(), *[asc_nulls_last(key) for key in keys]]
    # The exact median keeps one counter per distinct count; n rows have at most sqrt(2n) of those.
    stats_df = counts_df.agg(
        struct(median(record_count).alias("median"), F.sum(record_count).alias("rows"))
    )
    top_df = (
        counts_df.orderBy(*sort_order)
        .limit(top_n)
        .withColumn("_overall", stats_df.scalar())
    )
    return top_df.select(
        row_number().over(Window.orderBy(*sort_order)).alias("key_rank"),
        *keys,
        record_count,
        col("_overall.median").alias("median_count"),
        (record_count / col("_overall.median")).alias("times_median"),
        (record_count / col("_overall.rows")).alias("row_share"),
    )


def find_hot_keys(df: DataFrame, key: str, top_n: int = 20) -> list:
    """Return the ``top_n`` most frequent non-null keys, breaking ties by ascending key."""
    counts_df = records_per_key(df.filter(all_not_null(key)), [key])
    return [
        row[key] for row in counts_df.orderBy(desc("record_count"), key).take(top_n)
    ]


def approx_frequent_keys(df: DataFrame, key: str, min_share: float = 0.01) -> DataFrame:
    """Return the keys that account for roughly ``min_share`` or more of rows with a non-null key.

    Only fixed-size sketches are shuffled, never the raw keys. The error in ``estimated_count`` is
    at most ``total_rows * min_share / 4``, so every key at or above ``min_share`` is reported and
    no key below ``min_share / 2`` is.
    """
    num_counters = lit(math.ceil(_COUNTERS_PER_SHARE / min_share))
    sketches_df = (
        df.filter(all_not_null(key))
        .groupBy(pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .agg(
            call_function("approx_top_k", col(key), num_counters, num_counters).alias(
                "items"
            ),
            F.count("*").alias("rows"),
        )
    )
    # Sum the per-group estimates manually because approx_top_k_combine fails on empty input.
    # Append each group's row count as a null-key item to avoid a second scan.
    row_count_item = struct(lit(None).alias("item"), col("rows").alias("count"))
    counts_df = (
        sketches_df.select(inline(concat("items", array(row_count_item))))
        .groupBy(col("item").alias(key))
        .agg(F.sum("count").alias("estimated_count"))
    )
    total_df = counts_df.agg(F.max(when(isnull(key), col("estimated_count"))))
    return counts_df.withColumn("total_rows", total_df.scalar()).filter(
        when(all_not_null(key), col("estimated_count"))
        >= col("total_rows") * 0.75 * min_share
    )


def estimate_salt_counts(
    df: DataFrame, key_schema: StructType, tasks: int | None = None
) -> Column | None:
    """Estimate the salt buckets each key needs to avoid task skew; return None if no key is hot.

    ``key_schema`` gives the key columns and the types they are compared as. Counts come from a
    sample of a few hundred rows per task, which affects only work distribution, never results.
    """
    tasks = tasks or get_shuffle_partitions(df)
    total_rows = df.count()
    sample_size = min(total_rows, _SAMPLES_PER_HOT_KEY * _HOT_KEYS_PER_TASK * tasks)
    sample_df = df.select(*key_schema.names).sample(
        sample_size / max(total_rows, 1), seed=0
    )
    return salt_counts_from_key_counts(
        records_per_key(sample_df, key_schema.names), key_schema, sample_size, tasks
    )


def salt_counts_from_key_counts(
    counts_df: DataFrame, key_schema: StructType, total_rows: int, tasks: int
) -> Column | None:
    """Like ``estimate_salt_counts``, given each key's ``record_count`` out of ``total_rows``.

    At most four keys per task can be hot. Each is identified by a 64-bit hash, whatever its length.
    """
    key_casts = ", ".join(
        f"CAST(`{field.name}` AS {field.dataType.simpleString()})"
        for field in key_schema
    )
    is_hot = col("record_count") > max(total_rows / (_HOT_KEYS_PER_TASK * tasks), 1)
    hot_keys_df = counts_df.filter(is_hot).selectExpr(
        f"xxhash64({key_casts})", "record_count"
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, count in collect_control_rows(
        hot_keys_df, "hot keys", _HOT_KEYS_PER_TASK * tasks
    ):
        required_buckets = min(
            _SALT_BUCKETS_PER_TASK * tasks * count / total_rows, count
        )
        hashes_by_salt_count[2 ** math.ceil(math.log2(required_buckets))].append(
            f"{key_hash}L"
        )
    when_clauses = " ".join(
        f"WHEN xxhash64({key_casts}) IN ({', '.join(hashes)}) THEN {salt_count}"
        for salt_count, hashes in hashes_by_salt_count.items()
    )
    return expr(f"CASE {when_clauses} ELSE 1 END") if when_clauses else None


def transform_by_key(
    df: DataFrame,
    keys: Sequence[str],
    transform: Transform,
    hot_key_transform: Transform | None = None,
) -> DataFrame:
    """Apply ``transform``, a chain of aggregations or windows within ``keys``, with one shuffle.

    Rows are repartitioned by key once, and every step reuses that partitioning. A hot key would
    overload a single task, so its rows go to ``hot_key_transform`` (default: ``transform``) without
    repartitioning. Each aggregation then partially aggregates before shuffling on its own columns.
    """
    salt_count = estimate_salt_counts(df, df.select(*keys).schema)
    if salt_count is None:
        return transform(df.repartition(*keys))
    non_skewed_df = transform(df.filter(salt_count == 1).repartition(*keys))
    return non_skewed_df.unionByName(
        (hot_key_transform or transform)(df.filter(salt_count > 1))
    )


def records_per_key_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    per_milles: Sequence[int] = (500, 900, 990, 999),
    accuracy: int = 10_000,
) -> DataFrame:
    """Return quantiles of the row count per non-null key, with rank error up to ``1 / accuracy``."""
    probabilities = [per_mille / 1000 for per_mille in per_milles]
    summary_df = records_per_key(df.filter(all_not_null(*keys)), keys).agg(
        F.count("*").alias("key_count"),
        percentile_approx("record_count", probabilities, accuracy).alias("quantiles"),
    )
    return summary_df.select(
        explode_entries(
            {
                "per_mille": lit(per_mille),
                "key_count": col("key_count"),
                "records_per_key": get("quantiles", index),
            }
            for index, per_mille in enumerate(per_milles)
        )
    )


def sort_with_salt(df: DataFrame, *sort_cols: Column | str) -> DataFrame:
    """Sort by ``sort_cols``, salting ties so that a frequent value can span several partitions.

    The partition count is fixed because adaptive query execution sizes partitions by compressed
    bytes and would coalesce exact duplicates back into one task.
    """
    salted_df = df.withColumn("_spread", row_salt(df.schema))
    partitioned_df = salted_df.repartitionByRange(
        get_shuffle_partitions(df), *sort_cols, "_spread"
    )
    return partitioned_df.orderBy(*sort_cols, "_spread").drop("_spread")
