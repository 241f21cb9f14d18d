"""Joins, sorts and running aggregates stay correct and balanced when one key has a third of the rows."""

from __future__ import annotations

from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, lit, spark_partition_id, when

from changeweir.frames import create_dataframe
from changeweir.operators.layout import range_partition_by_key
from changeweir.operators.lookup import reference_lookup, salted_lookup
from changeweir.operators.ordered import max_before, with_running_aggregates, sum_before
from changeweir.operators.reconcile import find_sequence_gaps
from changeweir.operators.skew import estimate_salt_counts, sort_with_salt
from tests.brute_force import group_by, nulls_lowest
from tests.support import to_multiset, get_query_plan, settings

NUM_ROWS = 30_000


@pytest.fixture
def plain_shuffles(spark):
    """Disable AQE and auto-broadcast so that each shuffle has eight tasks; neither hides skew at scale."""
    conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, conf):
        yield


def skewed(spark, hot_key: int | None = 0, copies: bool = False) -> DataFrame:
    """Build a DataFrame where a third of the rows have ``hot_key``; ``copies`` makes them exact duplicates."""
    is_hot = col("id") % 3 == 0
    return spark.range(NUM_ROWS, numPartitions=40).select(
        when(is_hot, lit(hot_key)).otherwise(col("id")).alias("key"),
        when(is_hot & lit(copies), 0).otherwise(col("id")).alias("value"),
    )


def make_details_df(spark) -> DataFrame:
    return spark.range(0, NUM_ROWS, 2).select(col("id").cast("int").alias("key"), "id")


def get_largest_partition_share(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, hashing all columns to prevent pruning."""
    partition_stats_df = df.groupBy(spark_partition_id()).agg(
        count("*"), F.max(F.hash(*df.columns))
    )
    row_counts = [row[1] for row in partition_stats_df.collect()]
    return max(row_counts) / sum(row_counts)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_unsalted_join(spark, plain_shuffles, how):
    df = skewed(spark)
    expected = to_multiset(df.join(make_details_df(spark), "key", how))
    assert (
        to_multiset(salted_lookup(df, make_details_df(spark), ["key"], how)) == expected
    )


@pytest.mark.parametrize("hot_key, copies", [(0, False), (None, False), (0, True)])
def test_salted_lookup_spreads_hot_key_across_partitions(
    spark, plain_shuffles, hot_key, copies
):
    df = skewed(spark, hot_key, copies)
    assert (
        get_largest_partition_share(df.join(make_details_df(spark), "key", "left"))
        > 1 / 3
    )
    assert (
        get_largest_partition_share(salted_lookup(df, make_details_df(spark), ["key"]))
        < 0.2
    )


def test_hot_key_detection_scales_with_shuffle_partition_count(spark):
    key = when(col("id") < 1000, col("id") % 20).otherwise(col("id")).alias("key")
    df = spark.range(1_000_000).select(key)
    assert estimate_salt_counts(df, df.schema, tasks=1000) is None
    with settings(spark, {"spark.sql.shuffle.partitions": "10000"}):
        salt_counts = estimate_salt_counts(df, df.schema)
    assert to_multiset(df.filter(salt_counts > 1).distinct()) == to_multiset(
        (n,) for n in range(20)
    )


def test_only_hot_keys_span_multiple_range_partitions(spark):
    df = skewed(spark).withColumn("key", ceil(col("key") / 30))
    key_partitions_df = (
        range_partition_by_key(df, ["key"], 8)
        .select("key", spark_partition_id())
        .distinct()
    )
    assert {
        key for key, n in to_multiset(key_partitions_df.select("key")).items() if n > 1
    } == {(0,)}


def test_reference_lookup_broadcasts_only_within_size_limit(spark, plain_shuffles):
    broadcast_join_df = reference_lookup(skewed(spark), make_details_df(spark), ["key"])
    shuffle_join_df = reference_lookup(
        skewed(spark), make_details_df(spark), ["key"], max_bytes=1000
    )
    assert "BroadcastHashJoin" in get_query_plan(broadcast_join_df)
    assert "Broadcast" not in get_query_plan(shuffle_join_df)
    assert to_multiset(shuffle_join_df) == to_multiset(broadcast_join_df)


@pytest.mark.parametrize("copies", [False, True])
def test_salted_sort_and_range_partitioning_split_ties_across_partitions(
    spark, plain_shuffles, copies
):
    df = skewed(spark, copies=copies)
    for partitioned_df in (
        sort_with_salt(df, "key"),
        range_partition_by_key(df, ["key"], 8),
    ):
        rows = partitioned_df.select(
            "key", spark_partition_id().alias("task")
        ).collect()
        assert [row.key for row in rows] == sorted(row.key for row in rows)
        assert (
            max(map(len, group_by(rows, lambda row: row.task).values()))
            < 0.2 * NUM_ROWS
        )


def test_salted_sort_shuffles_once_and_spreads_duplicates_under_aqe(spark):
    sorted_df = sort_with_salt(skewed(spark, copies=True), desc("key"))
    assert get_query_plan(sorted_df).count("Exchange") == 1
    partition_sizes = to_multiset(sorted_df.select(spark_partition_id()))
    assert max(partition_sizes.values()) < 0.2 * NUM_ROWS


def test_running_aggregates_spread_hot_key_across_partitions(spark, plain_shuffles):
    result_df = with_running_aggregates(
        skewed(spark), ["key"], ["value"], {"earlier": sum_before(lit(1))}
    )
    assert get_largest_partition_share(result_df) < 0.25


@pytest.mark.parametrize("tasks", [1, 5, 640])
def test_running_aggregates_are_exact_for_any_partition_count(
    spark, plain_shuffles, tasks
):
    rng = Random(tasks)
    rows = [
        (rng.choice(["hot", None, f"k{n % 40}"]), time, rng.choice([None, -3, n]))
        for n, time in enumerate([None, *rng.sample(range(1000), 300)])
    ]
    expected = []
    for group in group_by(rows, lambda row: row[0]).values():
        group.sort(key=lambda row: nulls_lowest(row[1]))
        for index, row in enumerate(group):
            preceding_values = [
                value for _, _, value in group[:index] if value is not None
            ]
            next_time = (group[index + 1][1],) if index + 1 < len(group) else None
            expected.append(
                (
                    *row,
                    sum(preceding_values),
                    max(preceding_values, default=None),
                    next_time,
                )
            )

    df = create_dataframe(spark, rows, "key string, time int, value int")
    aggregates = {"sum": sum_before(col("value")), "max": max_before(col("value"))}
    with settings(spark, {"spark.sql.shuffle.partitions": str(tasks)}):
        assert to_multiset(
            with_running_aggregates(df, ["key"], ["time"], aggregates)
        ) == to_multiset(expected)


def test_sequence_gaps_are_found_per_key_despite_duplicates(spark):
    rows = [("a", n) for n in [*range(500), *range(503, 900), 901, 901, None]] + [
        (None, 7)
    ]
    gaps_df = find_sequence_gaps(
        create_dataframe(spark, rows, "key string, n bigint"), ["key"], "n"
    )
    assert to_multiset(gaps_df) == to_multiset([("a", 500, 502, 3), ("a", 900, 900, 1)])


def test_sequence_gaps_of_any_size_are_found_across_bitmap_word_and_range_boundaries(
    spark,
):
    rng = Random(0)
    boundaries = [0, 64, 1 << 21, -1 << 21, 5 << 42, 1 << 61]
    numbers = sorted(
        {boundary + rng.randint(-99, 99) for boundary in boundaries for _ in range(150)}
    )
    df = create_dataframe(spark, [("a", n) for n in numbers], "key string, n bigint")
    expected = [
        ("a", a + 1, b - 1, b - a - 1) for a, b in pairwise(numbers) if b > a + 1
    ]
    assert to_multiset(find_sequence_gaps(df, ["key"], "n")) == to_multiset(expected)
