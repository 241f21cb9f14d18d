"""Monitoring queries for key skew, volume, ingestion lag, data quality and schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeweir import party
from changeweir.frames import to_struct_type
from changeweir.operators import arrivals, baselines, profiles, skew
from changeweir.party import CHANGE_SPEC
from changeweir.queries.common import (
    CHANGE_COLUMNS,
    COUNTRY_ALLOWED,
    DOB_DATE,
    TODAY,
    read_deltas,
)
from changeweir.sources.datasets import read_dataset
from changeweir.sources.json_messages import MESSAGE_KEY_COLUMNS


def skew_top_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent keys and compare their record counts with the median."""
    return skew.top_keys(read_deltas(spark, data_dir), CHANGE_SPEC.keys)


SKEW_TOP_KEYS_SQL = """
SELECT (row_number() OVER (ORDER BY record_count DESC, party_key NULLS LAST))::INT AS key_rank,
       party_key, record_count, median(record_count) OVER () AS median_count,
       record_count / median_count AS times_median,
       record_count / sum(record_count) OVER () AS row_share
FROM (SELECT party_key, count(*) AS record_count FROM party_deltas GROUP BY ALL)
QUALIFY key_rank <= 20
"""


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a sketch to find keys that account for at least 1% of records with a non-null key."""
    return skew.approx_frequent_keys(read_deltas(spark, data_dir), party.KEY)


def approx_records_per_key_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of records per key."""
    return skew.records_per_key_quantiles(
        read_deltas(spark, data_dir), CHANGE_SPEC.keys
    )


def approx_distinct_keys_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct party counts by ingestion date."""
    return arrivals.distinct_key_estimates(read_deltas(spark, data_dir), CHANGE_SPEC)


def approx_ingestion_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quantiles of the lag between event time and ingestion time."""
    return arrivals.lag_quantiles(read_deltas(spark, data_dir), CHANGE_SPEC)


def late_arrivals_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late-arriving and out-of-order change records per ingestion date."""
    return arrivals.late_arrivals(read_deltas(spark, data_dir), CHANGE_SPEC)


LATE_ARRIVALS_DAILY_SQL = """
SELECT ingested_at::DATE AS load_date, count(*) AS row_count,
       count(*) FILTER (source_updated_at::DATE < ingested_at::DATE) AS earlier_day_count,
       count(*) FILTER (newest_before > source_updated_at) AS out_of_order_count,
       max(epoch_us(ingested_at) - epoch_us(source_updated_at)) / 1e6 AS max_lag_seconds
FROM (
    SELECT *, max(source_updated_at) OVER (
        PARTITION BY party_key ORDER BY epoch_us(ingested_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS newest_before
    FROM party_deltas
    WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL AND ingested_at IS NOT NULL
)
GROUP BY load_date
"""


def hourly_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly ingestion volume with a fitted baseline.

    Drops suggest data loss and spikes suggest duplicate loads.
    """
    return baselines.volume_anomalies(
        read_deltas(spark, data_dir), CHANGE_SPEC.arrived_at
    )


def learned_null_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each batch's column null rates against thresholds fitted to daily change log rates."""
    columns = ["party_key", "source_updated_at", "name", "dob", "country"]
    thresholds = baselines.fit_null_thresholds(
        read_deltas(spark, data_dir), CHANGE_SPEC.arrived_at, columns
    )
    feed_df = read_dataset(spark, data_dir, "party_feed")
    return baselines.flag_high_null_rates(feed_df, "batch_id", columns, thresholds)


def column_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null and distinct counts per change log column, flagging null rates above 10%."""
    return profiles.null_profile(read_deltas(spark, data_dir))


COLUMN_NULL_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
           null_count / nullif(row_count, 0) AS null_share,
           10 * null_count > row_count AS over_threshold
    FROM party_deltas
    """ for column in CHANGE_COLUMNS.split(", "))


def unexpected_values_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 values failing the expectation suite in each of ``country`` and ``dob``."""
    rules = [
        rule
        for rule in party.expectation_suite(TODAY)
        if rule.column in ("country", "dob")
    ]
    return profiles.top_invalid_values(read_deltas(spark, data_dir), rules)


UNEXPECTED_VALUES_TOP_SQL = f"""
SELECT column_name,
       (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, bad_value))::INT
           AS value_rank,
       bad_value, count(*) AS row_count
FROM (
    SELECT 'country', country FROM party_deltas WHERE NOT {COUNTRY_ALLOWED}
    UNION ALL
    SELECT 'dob', dob FROM party_deltas
    WHERE dob IS NOT NULL AND ({DOB_DATE} BETWEEN DATE '1900-01-01' AND DATE '{TODAY}') IS NOT TRUE
) AS offenders (column_name, bad_value)
GROUP BY column_name, bad_value
QUALIFY value_rank <= 20
"""


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing and unexpected fields in the JSON messages per day."""
    messages_df = read_dataset(spark, data_dir, "party_messages")
    expected_fields = to_struct_type(party.CHANGE_SCHEMA).names
    return profiles.field_drift(
        messages_df, expected_fields, MESSAGE_KEY_COLUMNS, "received_at"
    )


MESSAGE_SCHEMA_DRIFT_SQL = f"""
WITH objects AS (
    SELECT received_at::DATE AS received_date, json_keys(payload) AS members
    FROM (SELECT DISTINCT * FROM party_messages)
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' END
), fields AS (
    SELECT DISTINCT received_date, unnest(members || {CHANGE_COLUMNS.split(", ")}) AS field_name
    FROM objects
)
SELECT received_date, field_name, field_name IN {CHANGE_COLUMNS.split(", ")} AS is_expected,
       count(*) FILTER (field_name IN members) AS present_count,
       count(*) - present_count AS absent_count
FROM fields JOIN objects USING (received_date)
GROUP BY received_date, field_name
"""
