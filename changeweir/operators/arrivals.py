"""Daily arrival metrics for a change log: lateness, ordering, key counts and load effects."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get,
    isnull,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
    xxhash64,
)

from changeweir.changes import ChangeSpec
from changeweir.functions.counts import total
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import day_of, seconds_between
from changeweir.operators.ordered import max_before, with_running_aggregates


def _cumulative_daily_window():
    """Return an unpartitioned cumulative window for data already aggregated to one row per day."""
    return Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)


def late_arrivals(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Count late and out-of-order changes per arrival day.

    A change is late if it belongs to an earlier day, and out of order if it arrived after a newer
    change to the same key. Rows with a null key or a null in either timestamp are excluded.
    """
    changed_at = spec.changed_at
    arrived_at = spec.arrived_at
    # Break arrival ties by change time so that simultaneous arrivals never count as out of order.
    changes = with_running_aggregates(
        log.filter(all_not_null(*spec.keys, changed_at, arrived_at)),
        spec.keys,
        [arrived_at, changed_at],
        collapse=[count("*").alias("_copies")],
        running={"_newest_seen": max_before(col(changed_at))},
    )
    return changes.groupBy(day_of(arrived_at).alias("load_date")).agg(
        total("_copies").alias("row_count"),
        total("_copies", where=day_of(changed_at) < day_of(arrived_at)).alias(
            "earlier_day_count"
        ),
        total("_copies", where=col("_newest_seen") > col(changed_at)).alias(
            "out_of_order_count"
        ),
        F.max(seconds_between(changed_at, arrived_at)).alias("max_lag_seconds"),
    )


def lag_quantiles(
    log: DataFrame,
    spec: ChangeSpec,
    percentiles: Sequence[int] = (50, 95, 99),
    accuracy: int = 2_000,
) -> DataFrame:
    """Estimate daily quantiles of arrival lag in seconds, with rank error within ``1 / accuracy``."""
    lag = seconds_between(spec.changed_at, spec.arrived_at)
    quantiles = [percentile / 100 for percentile in percentiles]
    daily_lags = (
        log.filter(all_not_null(spec.changed_at, spec.arrived_at))
        .groupBy(day_of(spec.arrived_at).alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            percentile_approx(lag, quantiles, accuracy).alias("lags"),
        )
    )
    lag_cols = [
        get("lags", i).alias(f"p{p}_seconds") for i, p in enumerate(percentiles)
    ]
    return daily_lags.select("load_date", "row_count", *lag_cols)


def distinct_key_estimates(
    log: DataFrame, spec: ChangeSpec, precision: int = 14
) -> DataFrame:
    """Estimate the daily and cumulative number of distinct keys.

    One theta sketch of ``2 ** precision`` entries per day is shuffled instead of the keys. The
    standard error is ``2 ** (-precision / 2)``, 0.8% by default. A sketch depends only on the set
    of keys, so duplicates and row order do not affect the estimates.
    """
    key_hash = when(spec.has_key(), xxhash64(*spec.keys))
    daily_sketches = (
        log.filter(all_not_null(spec.arrived_at))
        .groupBy(day_of(spec.arrived_at).alias("load_date"))
        .agg(
            count("*").alias("row_count"),
            theta_sketch_agg(key_hash, precision).alias("keys"),
        )
    )
    cumulative_sketch = theta_union_agg("keys", precision).over(
        _cumulative_daily_window()
    )
    return daily_sketches.select(
        "load_date",
        "row_count",
        theta_sketch_estimate("keys").alias("day_keys"),
        theta_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def daily_load_effects(log: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Count inserted, updated and stale keys when arrival days are upserted in order.

    A key is inserted if it appears on no earlier day, stale if an earlier day has a later business
    time for it, and updated otherwise. All days are computed in one pass.
    """
    daily_keys = (
        log.filter(all_not_null(*spec.keys, spec.arrived_at)).groupBy(
            *spec.keys, day_of(spec.arrived_at).alias("load_date")
        )
        # Wrap in a struct so a null time sorts lowest and stays distinct from having no earlier day.
        .agg(count("*").alias("rows"), struct(F.max(spec.changed_at)).alias("newest"))
    )
    key_window = Window.partitionBy(*spec.keys).orderBy("load_date")
    previous_max = F.max("newest").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_counts = (
        daily_keys.withColumn("stored", previous_max)
        .groupBy("load_date")
        .agg(
            F.sum("rows").alias("row_count"),
            count_if(isnull("stored")).alias("inserted_keys"),
            count_if(col("newest") >= col("stored")).alias("updated_keys"),
            count_if(col("newest") < col("stored")).alias("stale_keys"),
        )
    )
    return daily_counts.withColumn(
        "total_keys", F.sum("inserted_keys").over(_cumulative_daily_window())
    )
