"""Skew-tolerant running aggregates over ordered groups.

A plain window sorts each group in a single task, which does not scale for hot keys. Those groups
are range partitioned into consecutive slices and the window runs within each slice. A small table
with one summary row per slice then carries the results across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lead,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from changeweir.frames import get_shuffle_partitions
from changeweir.functions.rows import all_of
from changeweir.operators.skew import transform_by_key
from changeweir.sources.scratch import stash

NEXT = "_next"


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]

    def over(self, values: Column, window: WindowSpec) -> Column:
        """Aggregate ``values`` over ``window``, merging with null so that an empty sum is 0."""
        return self.merge(self.aggregate(values).over(window), lit(None))


def sum_before(value: Column) -> RunningAggregate:
    """Return the running sum of ``value`` over preceding rows; 0 for a group's first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def max_before(value: Column) -> RunningAggregate:
    """Return the running maximum of ``value`` over preceding rows; null for a group's first row."""
    return RunningAggregate(value, F.max, greatest)


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, RunningAggregate] | None = None,
    collapse: Sequence[Column] = (),
) -> DataFrame:
    """Add the ``running`` aggregates, partitioned by ``keys`` and sorted ascending by ``order_by``.

    Rows with the same key and ordering values are first combined by the ``collapse`` aggregates;
    without these, the input must have no such duplicates. The ``NEXT`` column holds a struct of
    the next row's ordering columns, and is null for the last row of a group.
    """
    running = running or {}

    def collapse_duplicates(input_df: DataFrame) -> DataFrame:
        return (
            input_df.groupBy(*keys, *order_by).agg(*collapse) if collapse else input_df
        )

    return transform_by_key(
        df,
        keys,
        lambda cold_df: _running_aggregates_by_group(
            collapse_duplicates(cold_df), keys, order_by, running
        ),
        lambda hot_df: _running_aggregates_by_slice(
            collapse_duplicates(hot_df), keys, order_by, running
        ),
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregates_by_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    results = {
        name: agg.over(agg.value, _preceding_rows_frame(window))
        for name, agg in running.items()
    }
    return df.withColumns({**results, NEXT: lead(struct(*order_by)).over(window)})


def _running_aggregates_by_slice(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range bounds are sampled, so materialise the slices to keep them stable across both reads and retries.
    ranged_df = df.repartitionByRange(*keys, *order_by).withColumn(
        "_slice", spark_partition_id()
    )
    sliced_df = stash(ranged_df, "slices")
    slice_keys = ["_slice", *keys]
    partitioned_df = sliced_df.repartitionById(
        get_shuffle_partitions(df), col("_slice")
    )

    # Safe to broadcast at any table size: at most one row per shuffle partition plus one per hot key.
    prefix_df = broadcast(_slice_prefix_aggregates(sliced_df, keys, order_by, running))
    join_condition = all_of(
        col(name).eqNullSafe(col(f"_carry.{name}")) for name in slice_keys
    )
    merged_aggs = {
        name: agg.merge(col(name), col(f"_carry.{name}"))
        for name, agg in running.items()
    }
    return (
        _running_aggregates_by_group(partitioned_df, slice_keys, order_by, running)
        .join(prefix_df, join_condition, "left")
        .withColumns({**merged_aggs, NEXT: coalesce(NEXT, f"_carry.{NEXT}")})
        .drop("_carry", "_slice")
    )


def _slice_prefix_aggregates(
    sliced_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    running: Mapping[str, RunningAggregate],
) -> DataFrame:
    """For each slice, return the aggregates over all preceding slices and the next slice's start."""
    summary_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.min(struct(*order_by)).alias("_start"),
        *[agg.aggregate(agg.value).alias(name) for name, agg in running.items()],
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    prefix_aggs = [
        agg.over(col(name), _preceding_rows_frame(window)).alias(name)
        for name, agg in running.items()
    ]
    next_start = lead("_start").over(window).alias(NEXT)
    return summary_df.select(
        struct(*keys, "_slice", *prefix_aggs, next_start).alias("_carry")
    )
