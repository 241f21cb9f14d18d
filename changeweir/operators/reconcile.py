"""Reconcile curated data against raw data by counts, keys and sequence numbers.

The reports are built from aggregates, so none needs a record-level join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bit_get,
    bit_or,
    bitwise_not,
    bool_and,
    bool_or,
    call_function,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    inline,
    lead,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    when,
    zeroifnull,
)

from changeweir.frames import union_all
from changeweir.functions.counts import percent, total
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import day_of

# Gaps are detected within ranges of 2**21 numbers, then 2**42, then the full range.
_RANGE_MASKS = (-1 << 21, -1 << 42, 0)


def reconcile_totals(
    raw_df: DataFrame, curated_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare curated rows with distinct raw keys in one row, flagging empty or inflated output."""
    counts_df = union_all(
        [
            raw_df.agg(
                count("*").alias("raw_total_records"),
                count_distinct(*keys).alias("raw_distinct_keys"),
            ),
            curated_df.agg(count("*").alias("curated_total_records")),
        ]
    )
    raw_key_count = col("raw_distinct_keys")
    curated_count = col("curated_total_records")
    return counts_df.agg(
        *[total(name).alias(name) for name in counts_df.columns]
    ).withColumns(
        {
            "missing_keys": raw_key_count - curated_count,
            "coverage_pct": percent(curated_count, raw_key_count),
            "alert_empty": curated_count == 0,
            "alert_inflated": curated_count > raw_key_count,
        }
    )


def reconcile_daily_counts(
    raw_df: DataFrame,
    curated_df: DataFrame,
    keys: Sequence[str],
    time_column: str,
    two_sided: bool = False,
) -> DataFrame:
    """Return raw key and row counts, curated row counts and their ``delta`` by date, newest first.

    A count is null when its side has no rows. By default only dates in the raw data appear, and
    rows with a null ``time_column`` never match. With ``two_sided``, all curated rows are counted.
    """
    update_date = day_of(time_column).alias("update_date")
    included_df = (
        curated_df if two_sided else curated_df.filter(all_not_null(time_column))
    )
    counts_df = union_all(
        [
            raw_df.groupBy(update_date).agg(
                count_distinct(*keys).alias("raw_distinct_keys"),
                count("*").alias("raw_total_records"),
            ),
            included_df.groupBy(update_date).agg(count("*").alias("curated_count")),
        ]
    )
    daily_df = counts_df.groupBy("update_date").agg(
        *[F.sum(c).alias(c) for c in counts_df.columns[1:]]
    )
    if not two_sided:
        daily_df = daily_df.filter(all_not_null("raw_total_records"))
    delta = zeroifnull("raw_distinct_keys") - zeroifnull("curated_count")
    return daily_df.withColumn("delta", delta).orderBy(desc_nulls_last("update_date"))


def find_unmatched_keys(
    raw_df: DataFrame, curated_df: DataFrame, keys: Sequence[str], time_column: str
) -> DataFrame:
    """Return the non-null keys found on only one side, with their row count and latest timestamp."""
    combined_df = union_all(
        df.filter(all_not_null(*keys)).select(
            *keys, time_column, lit(in_raw).alias("_in_raw")
        )
        for df, in_raw in ((raw_df, True), (curated_df, False))
    )
    gap_type = when(bool_and("_in_raw"), "missing_in_curated").when(
        ~bool_or("_in_raw"), "missing_in_raw"
    )
    per_key_df = combined_df.groupBy(*keys).agg(
        gap_type.alias("gap"),
        count("*").alias("record_count"),
        F.max(time_column).alias("latest_update"),
    )
    return per_key_df.filter(all_not_null("gap"))


def find_sequence_gaps(
    df: DataFrame, keys: Sequence[str], sequence_column: str
) -> DataFrame:
    """Return the ranges missing between each key's minimum and maximum ``sequence_column``.

    Before the shuffle, each block of 64 consecutive numbers is packed into a bitmap. Adjacent runs
    of present numbers are then compared within progressively wider ranges. Each range passes a
    single span to the next level, so every task processes a bounded part of a sequence.
    """
    sequence_number = col(sequence_column).cast("bigint")
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), sequence_number.bitwiseAND(63).cast("int")
    )
    bitmaps_df = (
        df.filter(all_not_null(sequence_column))
        .groupBy(*keys, sequence_number.bitwiseAND(-64).alias("_base"))
        .agg(bit_or(bit_mask).alias("_bits"))
    )
    bits = col("_bits")

    def find_run_boundaries(shifted_bits: Column, position_if_full: int) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(shifted_bits))
        positions = F.filter(
            sequence(lit(0), lit(63)), lambda n: bit_get(boundary_bits, n) == 1
        )
        return when(bits == -1, lit([position_if_full])).otherwise(positions)

    starts = find_run_boundaries(shiftleft(bits, 1), 0)
    ends = find_run_boundaries(shiftrightunsigned(bits, 1), 63)
    runs_df = bitmaps_df.select(
        *keys, "_base", inline(arrays_zip(starts, ends)).alias("_from", "_to")
    )
    spans_df = runs_df.withColumns(
        {name: col("_base") + col(name) for name in ("_from", "_to")}
    )
    candidate_dfs = []
    for mask in _RANGE_MASKS:
        ranged_df = spans_df.withColumn("_range", col("_from").bitwiseAND(mask))
        ranged_df = ranged_df.select(*keys, "_range", "_from", "_to").repartition(
            *keys, "_range"
        )
        next_from = lead("_from").over(
            Window.partitionBy(*keys, "_range").orderBy("_from")
        )
        candidate_dfs.append(ranged_df.withColumn("_next", next_from))
        bounds = [F.min("_from").alias("_from"), F.max("_to").alias("_to")]
        spans_df = ranged_df.groupBy(*keys, "_range").agg(*bounds)
    span_end = col("_to")
    next_start = col("_next")
    return (
        union_all(candidate_dfs)
        .filter(next_start - 1 > span_end)
        .select(
            *keys,
            (span_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - 1 - span_end).alias("missing_count"),
        )
    )
