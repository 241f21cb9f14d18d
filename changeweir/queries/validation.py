"""Dataset-level validation queries and quality gates that ingest only passing batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from changeweir import client, party
from changeweir.frames import create_dataframe
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.jobs.admission import (
    BATCH_ID,
    HISTORY_SCHEMA,
    QualityGate,
    record_verdicts,
    with_table_counts,
)
from changeweir.jobs.ingestion_run import REPORT_SCHEMA, run_ingestion
from changeweir.jobs.soft_metrics import emit_soft_metrics
from changeweir.operators.expectations import ExpectationSuite, SuiteResult
from changeweir.queries.common import (
    COUNTRY_ALLOWED,
    DOB_DATE,
    TODAY,
    batch_results_sql,
    read_deltas,
    suite_results_sql,
)
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import FolderTable

_RESULT_COLUMNS = ("expectation", "checked_count", "failed_count", "success")


def hard_rule_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw records that violate each pre-ingestion rule, highest count first."""
    results_df = ExpectationSuite(party.pre_ingestion_rules(TODAY)).results(
        read_deltas(spark, data_dir)
    )
    return results_df.select(
        col("expectation").alias("violation"),
        col("failed_count").alias("violation_count"),
    ).orderBy(desc("violation_count"), "violation")


HARD_RULE_COUNTS_SQL = f"""
UNPIVOT (
    SELECT count(*) - count(party_key) AS party_key_null,
           count(*) - count(source_updated_at) AS source_updated_at_null,
           count(*) FILTER (ingested_at < source_updated_at) AS ingested_before_source,
           count(*) FILTER (NOT {COUNTRY_ALLOWED}) AS invalid_country,
           count(*) FILTER ({DOB_DATE} > DATE '{TODAY}') AS dob_future
    FROM party_deltas
) ON COLUMNS(*) INTO NAME violation VALUE violation_count
ORDER BY violation_count DESC
"""


def soft_rule_metrics_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null names and invalid countries per ingestion date, logging non-blocking warnings."""
    return emit_soft_metrics(read_deltas(spark, data_dir))


SOFT_RULE_METRICS_DAILY_SQL = f"""
SELECT ingested_at::DATE AS load_date, count(*) AS row_count,
       count(*) - count(name) AS null_name_count, null_name_count / row_count AS null_name_share,
       10 * null_name_count > row_count AS name_warning,
       count(*) FILTER (NOT {COUNTRY_ALLOWED}) AS invalid_country_count,
       invalid_country_count > 0 AS country_warning
FROM party_deltas
GROUP BY load_date
"""


def expectation_suite_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the raw log as one dataset and report pass or fail per expectation and overall."""
    return ExpectationSuite(party.expectation_suite(TODAY)).report(
        read_deltas(spark, data_dir)
    )


EXPECTATION_SUITE_REPORT_SQL = f"""
SELECT expectation, column_name, coalesce(results.checked_count, 0) AS checked_count,
       coalesce(results.failed_count, 0) AS failed_count, results.success IS NOT FALSE AS success,
       bool_and(results.success IS NOT FALSE) OVER () AS suite_success
FROM (
    VALUES ('party_key_not_null', 'party_key'), ('party_key_unique', 'party_key'),
           ('valid_country', 'country'), ('source_updated_at_not_null', 'source_updated_at'),
           ('dob_in_range', 'dob'), ('name_mostly_not_null', 'name')
) AS suite (expectation, column_name)
LEFT JOIN {suite_results_sql("(SELECT *, 1 AS data_set FROM party_deltas)", "data_set")} AS results
    USING (expectation)
"""


def expectation_history_by_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the expectation results for each feed batch to a history table and return its rows."""
    feed_df = read_dataset(spark, data_dir, "party_feed")
    history_table = FolderTable(scratch_folder(spark, "history"), HISTORY_SCHEMA)
    record_verdicts(
        ExpectationSuite(party.expectation_suite(TODAY)).verdicts(feed_df, BATCH_ID),
        history_table,
    )
    return history_table.read().select(BATCH_ID, *_RESULT_COLUMNS)


EXPECTATION_HISTORY_BY_BATCH_SQL = f"""
SELECT batch_id, expectation, checked_count, failed_count, success
FROM {suite_results_sql("party_feed", "batch_id")}
"""


def expectation_suite_without_dob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the suite on each client extract, skipping the dob expectation as clients have no dob."""
    extracts_df = read_dataset(spark, data_dir, "client_extracts")
    parties_df = extracts_df.withColumnsRenamed(client.PARTY_COLUMN_MAPPING)
    extract_keys = ["file_date", "revision"]
    results_df = ExpectationSuite(party.expectation_suite(TODAY)).results(
        parties_df, extract_keys
    )
    return results_df.select(*extract_keys, *_RESULT_COLUMNS)


_CLIENTS_AS_PARTIES = """(
    SELECT file_date, revision, client_id AS party_key, client_name AS name, country,
           updated_at AS source_updated_at, NULL::VARCHAR AS dob
    FROM client_extracts
)"""

EXPECTATION_SUITE_WITHOUT_DOB_SQL = f"""
SELECT file_date, revision, expectation, checked_count, failed_count, success
FROM {suite_results_sql(_CLIENTS_AS_PARTIES, "file_date, revision")}
WHERE expectation <> 'dob_in_range'
"""


def batch_expectation_gate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the feed batches that pass the suite, reject the rest, and report on each batch."""
    validated_table = FolderTable(scratch_folder(spark, "validated"), party.FEED_SCHEMA)
    gate = QualityGate(validated_table, party.expectation_suite(TODAY))
    batch_results = gate.admit_each(read_dataset(spark, data_dir, "party_feed"))
    report_df = create_dataframe(
        spark,
        [(r.batch_id, r.row_count, r.success, r.failed) for r in batch_results],
        "batch_id bigint, row_count bigint, success boolean, failed_expectations array<string>",
    )
    return with_table_counts(report_df, rows_written=validated_table.read())


BATCH_EXPECTATION_GATE_JOB_SQL = f"""
SELECT batch_id, row_count, passes AS success, unmet AS failed_expectations,
       if(passes, row_count, 0) AS rows_written
FROM {batch_results_sql("party_feed")}
"""


def validate_before_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the feed batches that pass the hard rules and report their soft-rule warnings."""
    output_dir = scratch_folder(spark, "ingest")
    ingested_table = FolderTable(output_dir / "ingested", party.FEED_SCHEMA)
    metrics_table = FolderTable(output_dir / "metrics", HISTORY_SCHEMA)
    gate = QualityGate(
        ingested_table, party.HARD_RULES, party.SOFT_RULES, metrics_table
    )
    report_df = create_dataframe(
        spark,
        map(
            _validation_summary,
            gate.admit_each(read_dataset(spark, data_dir, "party_feed")),
        ),
        "batch_id bigint, row_count bigint, accepted boolean, failed_rule string, "
        "null_name_count bigint, name_warning boolean, invalid_country_count bigint",
    )
    return with_table_counts(report_df, rows_written=ingested_table.read())


def _validation_summary(verdict: SuiteResult) -> tuple:
    batch_fields = (verdict.batch_id, verdict.row_count)
    if failed_rules := verdict.only(party.HARD_RULES).failed:
        return (*batch_fields, False, failed_rules[0], None, None, None)
    name_result, country_result = verdict.only(party.SOFT_RULES).outcomes
    return (
        *batch_fields,
        True,
        None,
        name_result.failed_count,
        not name_result.success,
        country_result.failed_count,
    )


VALIDATE_BEFORE_INGEST_JOB_SQL = f"""
SELECT batch_id, row_count, failed_rule IS NULL AS accepted, failed_rule,
       if(accepted, unnamed, NULL) AS null_name_count,
       10 * null_name_count > row_count AS name_warning,
       if(accepted, foreign_rows, NULL) AS invalid_country_count,
       if(accepted, row_count, 0) AS rows_written
FROM (
    SELECT batch_id, count(*) AS row_count, count(*) - count(name) AS unnamed,
           count(*) FILTER (NOT {COUNTRY_ALLOWED}) AS foreign_rows,
           CASE WHEN bool_or(party_key IS NULL) THEN 'party_key_null'
                WHEN bool_or(source_updated_at IS NULL) THEN 'source_updated_at_null'
                WHEN bool_or(ingested_at < source_updated_at) THEN 'ingested_before_source'
           END AS failed_rule
    FROM party_feed
    GROUP BY batch_id
)
"""


def scheduled_ingestion_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each feed batch through preflight checks, the gate, quality layers and reconciliation.

    Each batch is one run, so an empty feed produces an empty report.
    """
    feed_df = read_dataset(spark, data_dir, "party_feed", as_stored=True)
    if feed_df.isEmpty():
        return create_dataframe(spark, [], REPORT_SCHEMA)
    return run_ingestion(
        feed_df,
        party.FEED_SCHEMA,
        party.expectation_suite(TODAY),
        party.layers(TODAY, timestamp_ntz_literal(TODAY), carry=[BATCH_ID]),
        party.LAYERS,
        scratch_folder(spark, "layers"),
    )


SCHEDULED_INGESTION_RUN_JOB_SQL = f"""
SELECT batch_id, if(passes, 'success', 'validation_failed') AS status, count(*) AS source_count,
       count(*) FILTER (passes AND complete) AS gold_count,
       count(*) FILTER (passes AND NOT complete) AS quarantine_count,
       20 * (source_count - gold_count) > source_count AS alert
FROM (
    SELECT batch_id, name IS NOT NULL AND dob IS NOT NULL AND ingested_at IS NOT NULL AS complete
    FROM party_feed
)
JOIN {batch_results_sql("party_feed")} USING (batch_id)
GROUP BY batch_id, passes
"""
