"""Reconcile a curated table against its change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when, zeroifnull

from changeweir.changes import ChangeSpec
from changeweir.frames import union_all
from changeweir.functions.counts import total
from changeweir.functions.rows import all_not_null, comparable_columns
from changeweir.operators.latest import latest_per_key
from changeweir.operators.lookup import salted_lookup


def _count_row_occurrences(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences on each side, using null-safe equality.

    One aggregation covers both directions, whereas ``exceptAll`` would need one for each. Map
    columns are compared and returned as JSON strings.
    """
    combined = union_all(
        side.select(*comparable_columns(left.schema), lit(is_left)).toDF(
            *left.columns, "_is_left"
        )
        for side, is_left in ((left, True), (right, False))
    )
    return combined.groupBy(*left.columns).agg(
        count_if("_is_left").alias("_left"), count_if(~col("_is_left")).alias("_right")
    )


def row_differences(
    left: DataFrame, right: DataFrame, names: tuple[str, str] = ("left", "right")
) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the difference as ``surplus``."""
    count_diff = col("_left") - col("_right")
    return (
        _count_row_occurrences(left, right)
        .filter(count_diff != 0)
        .select(
            *left.columns,
            when(count_diff > 0, names[0]).otherwise(names[1]).alias("side"),
            F.abs(count_diff).alias("surplus"),
        )
    )


def change_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Summarise two table snapshots in one row: their row counts and the rows added and removed."""
    count_diff = col("_right") - col("_left")
    return _count_row_occurrences(before, after).agg(
        total("_left").alias("rows_before"),
        total("_right").alias("rows_after"),
        total(count_diff, where=count_diff > 0).alias("rows_added"),
        total(-count_diff, where=count_diff < 0).alias("rows_removed"),
    )


def stale_rows(log: DataFrame, curated: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Find curated rows whose business time is ``behind`` or ``ahead`` of the key's latest in the log."""
    curated_ts = col(spec.changed_at)
    source_ts = col("max_source_ts")
    log_latest = log.groupBy(*spec.keys).agg(
        F.max(spec.changed_at).alias("max_source_ts")
    )
    curated_times = curated.filter(all_not_null(*spec.keys, spec.changed_at)).select(
        *spec.keys, curated_ts
    )
    return (
        salted_lookup(curated_times, log_latest, spec.keys, "inner")
        .filter(curated_ts != source_ts)
        .withColumn(
            "direction", when(curated_ts < source_ts, "behind").otherwise("ahead")
        )
    )


def post_load_checks(log: DataFrame, curated: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Run data quality checks on a loaded table, returning ``violation_count`` and ``passed`` for each.

    - raw_not_empty: 1 if the log has no rows.
    - one_row_per_key: keys stored more than once, counting all null keys as one key.
    - latest_time_chosen: stored rows whose business time is not the key's latest in the log.
    - deletes_preserved: keys whose latest change is a delete but that are not stored as deleted.

    The log is read once, and both joins are one-to-one regardless of skew in either table.
    """
    keys, time_col = list(spec.keys), spec.changed_at
    order_cols = [time_col, spec.arrived_at, spec.deleted]
    log_latest = latest_per_key(
        log.select(*keys, *order_cols), keys, order_cols
    ).select(*keys, time_col, spec.is_delete().alias("_ends_deleted"))
    version_counts = curated.groupBy(*keys, time_col).agg(
        count("*").alias("_rows_on_time")
    )
    curated_stats = curated.groupBy(*keys).agg(
        count("*").alias("_rows"),
        count(time_col).alias("_dated_rows"),
        bool_or(spec.is_delete()).alias("_stored_deleted"),
    )
    per_key = log_latest.join(curated_stats, keys, "full").join(
        version_counts, [*keys, time_col], "left"
    )
    time_mismatches = col("_dated_rows") - zeroifnull("_rows_on_time")
    is_missing_delete = col("_ends_deleted") & ~col("_stored_deleted").eqNullSafe(True)
    counts = per_key.agg(
        (count("_ends_deleted") == 0).cast("bigint").alias("raw_not_empty"),
        count_if(col("_rows") > 1).alias("one_row_per_key"),
        total(time_mismatches, where=all_not_null(time_col)).alias(
            "latest_time_chosen"
        ),
        count_if(spec.has_key() & is_missing_delete).alias("deletes_preserved"),
    )
    checks = counts.unpivot([], counts.columns, "check_name", "violation_count")
    return checks.withColumn("passed", col("violation_count") == 0)
