"""Reports on rejected rows. Inputs must have the columns added by ``with_dq_reasons``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    avg,
    bool_and,
    bool_or,
    col,
    count,
    count_if,
    desc,
    get,
    lit,
    regr_slope,
    size,
    struct,
    unix_date,
)

from changeweir.frames import explode_entries
from changeweir.functions.counts import percent, total
from changeweir.functions.rows import all_not_null, matching_labels
from changeweir.functions.times import day_of
from changeweir.operators.quarantine import CHECKED_AT, IS_QUARANTINED, REASONS
from changeweir.operators.skew import sort_with_salt

ALERT_THRESHOLD_PCT = 5


def _has_reason(reason: str) -> Column:
    return array_contains(REASONS, reason)


def list_quarantined_rows(
    quarantined_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return ``columns`` and the reasons for all quarantined rows, most recently checked first."""
    return sort_with_salt(
        quarantined_df.select(*columns, REASONS, CHECKED_AT), desc(CHECKED_AT)
    )


def reason_breakdown(quarantined_df: DataFrame, reasons: Sequence[str]) -> DataFrame:
    """Return each observed reason's count and percentage of rejected rows and of violations.

    Results are sorted by descending count. A row is counted once per reason, so
    ``pct_of_rejections`` may sum to more than 100.
    """
    counts_df = quarantined_df.agg(
        count("*").alias("rejections"),
        total(size(REASONS)).alias("violations"),
        array(*[count_if(_has_reason(reason)) for reason in reasons]).alias("counts"),
    )
    violation_count = col("violation_count")
    reason_entries = explode_entries(
        {"reason": lit(reason), "violation_count": get("counts", index)}
        for index, reason in enumerate(reasons)
    )
    return (
        counts_df.select("rejections", "violations", reason_entries)
        .filter(violation_count > 0)
        .select(
            "reason",
            violation_count,
            percent(violation_count, col("rejections")).alias("pct_of_rejections"),
            percent(violation_count, col("violations")).alias("pct_of_violations"),
        )
        .orderBy(violation_count.desc(), "reason")
    )


def with_rejection_rate(
    counts_df: DataFrame, total_col: str, alert_threshold_pct: float
) -> DataFrame:
    """Add ``rejected_count`` as a percentage of ``total_col``, and flag rates above the threshold."""
    rates_df = counts_df.withColumn(
        "rejection_rate_pct", percent(col("rejected_count"), col(total_col))
    )
    return rates_df.withColumn("alert", col("rejection_rate_pct") > alert_threshold_pct)


def daily_rejection_rate(
    checked_df: DataFrame, alert_threshold_pct: float = ALERT_THRESHOLD_PCT
) -> DataFrame:
    """Return the rejection rate for each check date with rejections, most recent first."""
    daily_counts_df = checked_df.groupBy(day_of(CHECKED_AT).alias("check_date")).agg(
        count_if(IS_QUARANTINED).alias("rejected_count"),
        count("*").alias("enriched_count"),
    )
    rates_df = with_rejection_rate(
        daily_counts_df, "enriched_count", alert_threshold_pct
    )
    return rates_df.filter(col("rejected_count") > 0).orderBy(desc("check_date"))


def rejection_trends(
    checked_df: DataFrame, reasons: Sequence[str], time_col: str
) -> DataFrame:
    """Fit a least-squares trend line to each reason's daily rejection percentage.

    All dates in ``time_col`` are weighted equally, and the intercept is the fitted value on the
    first date. Slope and intercept are null with fewer than two dates.
    """
    rates = [100 * avg(_has_reason(reason).cast("int")) for reason in reasons]
    daily_rates_df = (
        checked_df.filter(all_not_null(time_col))
        .groupBy(unix_date(day_of(time_col)).alias("day"))
        .agg(array(*rates).alias("rates"))
    )

    def fit_trend_line(rate: Column) -> Column:
        slope = regr_slope(rate, "day")
        intercept = avg(rate) - slope * (avg("day") - F.min("day"))
        return struct(slope.alias("slope"), intercept.alias("intercept"))

    trend_lines = [fit_trend_line(get("rates", index)) for index in range(len(reasons))]
    trends_df = daily_rates_df.agg(
        count("*").alias("day_count"), array(*trend_lines).alias("lines")
    )
    return trends_df.select(
        explode_entries(
            {
                "reason": lit(reason),
                "day_count": col("day_count"),
                "slope_pct_per_day": get("lines", index)["slope"],
                "intercept_pct": get("lines", index)["intercept"],
            }
            for index, reason in enumerate(reasons)
        )
    )


def keys_without_valid_rows(
    checked_df: DataFrame, keys: Sequence[str], reasons: Sequence[str]
) -> DataFrame:
    """Return the non-null keys whose rows were all rejected, with their distinct reasons."""
    per_key_df = (
        checked_df.filter(all_not_null(*keys))
        .groupBy(*keys)
        .agg(
            count("*").alias("record_count"),
            matching_labels(
                {reason: bool_or(_has_reason(reason)) for reason in reasons}
            ).alias("reasons"),
            bool_and(IS_QUARANTINED).alias("_lost"),
        )
    )
    return per_key_df.filter("_lost").drop("_lost")
