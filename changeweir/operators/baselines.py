"""Fit anomaly detection baselines from a log's history instead of hard-coding thresholds.

Records are aggregated to hourly or daily counts in one pass, and the models use those counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    hour,
    isnull,
    least,
    lit,
    map_from_entries,
    median,
    percentile,
    row_number,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
    zeroifnull,
)

from changeweir.functions.rows import all_not_null, first_matching_label
from changeweir.functions.times import at_hour, day_of

# With fewer training days than this, a separate weekday or weekend baseline is mostly noise.
_MIN_DAYS_PER_LEVEL = 4


def volume_anomalies(
    df: DataFrame, time_col: str, held_out_days: int = 7, tolerance: float = 2.0
) -> DataFrame:
    """Return ``row_count``, expected count and anomaly for every hour of each date in ``time_col``.

    The expected count is the daily baseline (the median weekday or weekend volume) times that
    hour's median share of it. Medians keep both robust to past incidents. The last
    ``held_out_days`` dates are excluded from training. An hour is labelled a drop or a spike if it
    deviates from the expected count by more than a factor of ``tolerance``.
    """
    daily_counts = (
        df.filter(all_not_null(time_col))
        .groupBy(day_of(time_col).alias("day"), hour(time_col).alias("hour"))
        .count()
        .groupBy("day")
        .agg(
            F.sum("count").alias("volume"),
            map_from_entries(collect_list(struct("hour", "count"))).alias("hours"),
        )
        .withColumn(
            "held_out", row_number().over(Window.orderBy(desc("day"))) <= held_out_days
        )
    )

    def mask_held_out(column: str) -> Column:
        return when(~col("held_out"), col(column))

    day_type_window = Window.partitionBy(weekday("day") >= 5)
    baseline = when(
        count(mask_held_out("volume")).over(day_type_window) >= _MIN_DAYS_PER_LEVEL,
        median(mask_held_out("volume")).over(day_type_window),
    ).otherwise(median(mask_held_out("volume")).over(Window.partitionBy()))
    hourly_counts = (
        daily_counts.withColumn("level", baseline)
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .withColumn("row_count", zeroifnull(try_element_at("hours", "hour")))
    )
    hourly_share = median(mask_held_out("row_count") / col("level")).over(
        Window.partitionBy("hour")
    )
    actual = col("row_count")
    expected = col("expected_count")
    anomaly_rules = {
        "drop": actual * tolerance < expected,
        "spike": actual > expected * tolerance,
    }
    return hourly_counts.select(
        at_hour(col("day"), col("hour")).alias("hour_start"),
        actual,
        "held_out",
        (col("level") * hourly_share).alias("expected_count"),
    ).withColumn("anomaly", first_matching_label(anomaly_rules))


def null_rates(
    df: DataFrame, group_by: Column | str, columns: Sequence[str]
) -> DataFrame:
    """Compute the null rate (``null_share``) of each ``column_name`` per group."""
    rate_exprs = [(count_if(isnull(name)) / count("*")).alias(name) for name in columns]
    rates = df.groupBy(group_by).agg(*rate_exprs)
    return rates.unpivot(rates.columns[0], list(columns), "column_name", "null_share")


def fit_null_thresholds(
    history: DataFrame, time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Fit a ``null_limit`` threshold for each column from its daily null rates.

    The threshold is Tukey's upper fence (Q3 + 1.5 * IQR), which is robust to a few outlier days.
    It is clamped between the 90th percentile and the maximum of the daily rates.
    """
    daily_rates = null_rates(
        history.filter(all_not_null(time_col)), day_of(time_col).alias("day"), columns
    )
    q1 = percentile("null_share", 0.25)
    q3 = percentile("null_share", 0.75)
    p90 = expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY null_share)")
    threshold = least(greatest(q3 + 1.5 * (q3 - q1), p90), F.max("null_share"))
    return daily_rates.groupBy("column_name").agg(threshold.alias("null_limit"))


def flag_high_null_rates(
    df: DataFrame, batch_column: str, columns: Sequence[str], thresholds: DataFrame
) -> DataFrame:
    """Return null rates per batch and column, ``flagged`` if above the column's threshold."""
    exceeds_threshold = (col("null_share") > col("null_limit")).eqNullSafe(True)
    return (
        null_rates(df, batch_column, columns)
        .join(thresholds, "column_name", "left")
        .select(
            batch_column,
            "column_name",
            "null_share",
            "null_limit",
            exceeds_threshold.alias("flagged"),
        )
    )
