"""Validate sketch estimates against exact counts and learned baselines against held-out days."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter
from statistics import mean

import pytest
from pyspark.sql.functions import col, when

from changeweir.frames import create_dataframe
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.operators.arrivals import distinct_key_estimates
from changeweir.operators.baselines import fit_null_thresholds, volume_anomalies
from changeweir.operators.skew import approx_frequent_keys
from changeweir.party import CHANGE_SPEC
from changeweir.queries import monitoring
from changeweir.queries.common import read_deltas
from changeweir.sources.datasets import read_dataset
from tests.brute_force import group_by
from tests.support import START_TIME, at


@pytest.fixture
def log(spark, data_dir) -> list:
    return read_deltas(spark, data_dir).collect()


def group_by_arrival_day(rows) -> dict:
    return group_by(
        (row for row in rows if row.ingested_at), lambda row: row.ingested_at.date()
    )


def count_by_key(rows) -> Counter:
    return Counter(row.party_key for row in rows if row.party_key is not None)


def is_approx_quantile(value, values, share: float, relative_error: float) -> bool:
    """Return whether ``value`` ranks within ``relative_error`` of the ``share`` quantile of ``values``."""
    sorted_values = sorted(values)
    ranks = range(
        bisect_left(sorted_values, value) + 1, bisect_right(sorted_values, value) + 1
    )
    return any(
        abs(rank - share * len(sorted_values))
        <= relative_error * len(sorted_values) + 1
        for rank in ranks
    )


def test_approx_hot_keys_finds_all_hot_keys_and_no_cold_keys(spark, data_dir, log):
    counts = count_by_key(log)
    hot_keys = monitoring.approx_hot_keys(spark, data_dir).collect()
    num_rows = counts.total()
    assert {key for key, n in counts.items() if n >= 0.01 * num_rows} <= {
        row[0] for row in hot_keys
    }
    for key, estimate, total_rows in hot_keys:
        assert counts[key] >= 0.005 * num_rows
        assert abs(estimate - counts[key]) <= 0.0025 * num_rows
        assert total_rows == num_rows


def test_hot_keys_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    key = when(bucket < 10, -1).when(bucket < 14, -2).otherwise(col("id"))
    (hot_key_row,) = approx_frequent_keys(
        spark.range(400_000).select(key.alias("key")), "key"
    ).collect()
    assert hot_key_row.key == -1
    assert abs(hot_key_row.estimated_count - 4000) <= 1000


def test_approx_daily_and_cumulative_distinct_keys(spark, data_dir, log):
    rows_by_day = group_by_arrival_day(log)
    seen_keys = set()
    estimates = sorted(monitoring.approx_distinct_keys_daily(spark, data_dir).collect())
    assert [row.load_date for row in estimates] == sorted(rows_by_day)
    for row in estimates:
        key_counts = count_by_key(rows_by_day[row.load_date])
        seen_keys.update(key_counts)
        assert row.row_count == len(rows_by_day[row.load_date])
        assert row.day_keys == pytest.approx(len(key_counts), rel=0.05, abs=3)
        assert row.keys_so_far == pytest.approx(len(seen_keys), rel=0.05, abs=3)


def test_saturated_distinct_sketch_is_accurate_and_ignores_duplicates(spark):
    changes_df = spark.range(200_000).select(
        col("id").cast("string").alias("party_key"),
        timestamp_ntz_literal(START_TIME).alias("ingested_at"),
    )
    baseline = distinct_key_estimates(changes_df, CHANGE_SPEC).first()
    with_duplicates = distinct_key_estimates(
        changes_df.union(changes_df).repartition(3), CHANGE_SPEC
    ).first()
    assert baseline.day_keys == pytest.approx(200_000, rel=0.05)
    assert (with_duplicates.day_keys, with_duplicates.keys_so_far) == (
        baseline.day_keys,
        baseline.keys_so_far,
    )


def test_approx_records_per_key_quantiles(spark, data_dir, log):
    counts = count_by_key(log).values()
    quantiles = monitoring.approx_records_per_key_quantiles(spark, data_dir).collect()
    assert [row.per_mille for row in quantiles] == [500, 900, 990, 999]
    for per_mille, key_count, estimate in quantiles:
        assert key_count == len(counts)
        assert (
            is_approx_quantile(estimate, counts, per_mille / 1000, 0.0005)
            if counts
            else estimate is None
        )


def test_approx_ingestion_lag_quantiles(spark, data_dir, log):
    rows_by_day = group_by_arrival_day(row for row in log if row.source_updated_at)
    estimates = monitoring.approx_ingestion_lag_quantiles(spark, data_dir).collect()
    assert sorted(row.load_date for row in estimates) == sorted(rows_by_day)
    for day, row_count, *quantiles in estimates:
        lags = [
            (row.ingested_at - row.source_updated_at).total_seconds()
            for row in rows_by_day[day]
        ]
        assert row_count == len(lags)
        for lag, probability in zip(quantiles, (0.5, 0.95, 0.99), strict=True):
            assert is_approx_quantile(lag, lags, probability, 0.005)


def test_held_out_volume_error_is_comparable_to_hourly_mean_baseline(
    spark, data_dir, log
):
    days = sorted(group_by_arrival_day(log))
    hourly_counts = Counter((t.date(), t.hour) for row in log if (t := row.ingested_at))
    results = monitoring.hourly_volume_anomalies(spark, data_dir).collect()
    assert len(results) == 24 * len(days)
    for row in results:
        assert (
            row.row_count == hourly_counts[row.hour_start.date(), row.hour_start.hour]
        )
        assert row.held_out == (row.hour_start.date() in days[-7:])
        assert (row.expected_count is None) == (len(days) <= 7)
    if len(days) > 7:
        hourly_means = [
            mean(hourly_counts[day, hour] for day in days[:-7]) for hour in range(24)
        ]
        held_out = [row for row in results if row.held_out]
        mean_abs_error = mean(
            abs(row.row_count - row.expected_count) for row in held_out
        )
        assert mean_abs_error <= 1.1 * mean(
            abs(row.row_count - hourly_means[row.hour_start.hour]) for row in held_out
        )


def test_volume_spikes_and_drops_are_flagged_without_shifting_baseline(spark):
    spike_hour = 24 * 4 + 9
    empty_hour = 24 * 12 + 3
    tripled_hour = 24 * 13 + 20
    volumes = dict.fromkeys(range(24 * 14), 4) | {
        spike_hour: 900,
        empty_hour: 0,
        tripled_hour: 12,
    }
    rows = [(at(60 * hour),) for hour, volume in volumes.items() for _ in range(volume)]
    results = volume_anomalies(
        create_dataframe(spark, rows, "time timestamp_ntz"), "time"
    ).collect()
    anomalies = {row.hour_start: row.anomaly for row in results if row.anomaly}
    assert anomalies == {
        at(60 * spike_hour): "spike",
        at(60 * empty_hour): "drop",
        at(60 * tripled_hour): "spike",
    }
    assert [row.expected_count for row in results] == pytest.approx([4] * len(volumes))


def test_null_thresholds_cover_90_percent_of_days_and_flag_batches_above_them(
    spark, data_dir, log
):
    def get_null_rate(rows, column: str) -> float:
        return sum(row[column] is None for row in rows) / len(rows)

    daily_rows = group_by_arrival_day(log).values()
    batches = group_by(
        read_dataset(spark, data_dir, "party_feed").collect(), lambda row: row[0]
    )
    results = monitoring.learned_null_thresholds(spark, data_dir).collect()
    assert len(results) == 5 * len(batches)
    for column, rows in group_by(results, lambda row: row.column_name).items():
        (threshold,) = {row.null_limit for row in rows}
        daily_null_rates = [get_null_rate(day_rows, column) for day_rows in daily_rows]
        assert threshold <= max(daily_null_rates)
        assert 10 * sum(rate <= threshold for rate in daily_null_rates) >= 9 * len(
            daily_null_rates
        )
        for row in rows:
            assert row.null_share == get_null_rate(batches[row.batch_id], column)
            assert row.flagged == (row.null_share > threshold)


def test_null_threshold_ignores_single_outlier_day(spark):
    rows = [
        (at(24 * 60 * day), None if day == 5 or n == 0 else "Ada")
        for day in range(20)
        for n in range(10)
    ]
    history_df = create_dataframe(spark, rows, "time timestamp_ntz, name string")
    assert fit_null_thresholds(
        history_df, "time", ["name"]
    ).first().null_limit == pytest.approx(0.1)
