"""Row-level validation queries: rejection reasons, routing and quarantine reports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from changeweir import party
from changeweir.frames import union_all
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.jobs.routing import build_gold, release_from_quarantine, route_load
from changeweir.operators import rejections
from changeweir.operators.layers import derive_layers
from changeweir.operators.quarantine import REASONS
from changeweir.operators.rule_table import load_rules, rule_statuses
from changeweir.operators.rules import Rule
from changeweir.queries.common import (
    CHANGE_COLUMNS,
    CHECKED_DELTAS,
    DOB_DATE,
    QUALIFY_LATEST,
    TODAY,
    parse_date_sql,
    layers_checked_on_arrival,
    percentage_sql,
    read_deltas,
)
from changeweir.sources.datasets import read_dataset
from changeweir.sources.scratch import scratch_folder, stash
from changeweir.sources.tables import FolderTable

_RULES = party.quarantine_rules(TODAY)
_REASON_NAMES = [rule.name for rule in _RULES]


def _build_enriched_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers_checked_on_arrival(spark, data_dir)[party.LAYERS.enriched]


def _build_quarantine_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    return layers_checked_on_arrival(spark, data_dir)[party.LAYERS.quarantine]


def enrich_with_reasons(
    spark: SparkSession,
    data_dir: str,
    today: date = TODAY,
    rules: Sequence[Rule] | None = None,
) -> DataFrame:
    """Add the parsed birth date, rejection reasons and quarantine flag to every raw record."""
    layers = party.layers(today, timestamp_ntz_literal(today), rules)
    return derive_layers(read_deltas(spark, data_dir), layers)[party.LAYERS.enriched]


ENRICH_WITH_REASONS_SQL = f"""
SELECT {CHANGE_COLUMNS}, {DOB_DATE} AS dob_date, dq_reasons, is_quarantined,
       TIMESTAMP '{TODAY}' AS dq_checked_at
FROM {CHECKED_DELTAS}
"""


def gold_latest_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid records and build a gold table of the latest valid record per party."""
    output_dir = scratch_folder(spark, "gold")
    tables = build_gold(
        read_deltas(spark, data_dir),
        party.CHANGE_SPEC,
        _RULES,
        timestamp_ntz_literal(TODAY),
        output_dir,
    )
    return tables["gold"].read()


GOLD_LATEST_VALID_SQL = f"""
WITH checked AS {CHECKED_DELTAS}
SELECT {CHANGE_COLUMNS}, EXISTS (
    FROM checked AS other
    WHERE other.party_key = gold.party_key AND other.is_quarantined
      AND other.source_updated_at > gold.source_updated_at
) AS newer_row_rejected
FROM (SELECT * FROM checked WHERE NOT is_quarantined {QUALIFY_LATEST}) AS gold
"""


def quarantine_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all quarantined records with their rejection reasons, most recently checked first."""
    # A sort scans its input twice. Materialize the few rejected rows to avoid rescanning the log.
    rejected_df = stash(_build_quarantine_layer(spark, data_dir), "quarantine")
    return rejections.list_quarantined_rows(rejected_df, party.BUSINESS_COLUMNS)


QUARANTINE_LISTING_SQL = f"""
SELECT party_key, name, country, dob, source_updated_at, ingested_at, dq_reasons, dq_checked_at
FROM {CHECKED_DELTAS}
WHERE is_quarantined
ORDER BY dq_checked_at DESC
"""


def quarantine_recheck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revalidate quarantined rows, allowing all reference countries, and release any that pass."""
    output_dir = scratch_folder(spark, "recheck")
    rejected_df = _build_quarantine_layer(spark, data_dir)
    quarantine_table = FolderTable(output_dir / "quarantine", rejected_df.schema)
    quarantine_table.append(rejected_df, "party_deltas")
    valid_table = FolderTable(output_dir / "valid", party.CHANGE_SCHEMA)
    countries_df = read_dataset(spark, data_dir, "country_ref").select("country")
    result_df = release_from_quarantine(
        quarantine_table, valid_table, _RULES, [countries_df]
    )
    return result_df.select(
        *party.BUSINESS_COLUMNS, REASONS, "remaining_reasons", "released"
    )


QUARANTINE_RECHECK_SQL = f"""
SELECT party_key, name, country, dob, source_updated_at, ingested_at, dq_reasons,
       list_filter({_REASON_NAMES}, lambda reason:
           if(reason = 'invalid_country', unlisted, reason IN dq_reasons)) AS remaining_reasons,
       remaining_reasons = [] AS released
FROM (
    SELECT *, country IS NOT NULL AND country NOT IN (SELECT country FROM country_ref) AS unlisted
    FROM {CHECKED_DELTAS}
)
WHERE is_quarantined
"""


def rejection_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank rejection reasons by the number of quarantined records they apply to."""
    return rejections.reason_breakdown(
        _build_quarantine_layer(spark, data_dir), _REASON_NAMES
    )


REJECTION_REASON_BREAKDOWN_SQL = f"""
WITH rejected AS (SELECT dq_reasons FROM {CHECKED_DELTAS} WHERE is_quarantined)
SELECT reason, violation_count,
       {percentage_sql("violation_count", "(SELECT count(*) FROM rejected)")} AS pct_of_rejections,
       {percentage_sql("violation_count", "sum(violation_count) OVER ()")} AS pct_of_violations
FROM (
    SELECT reason, count(*) AS violation_count
    FROM (SELECT unnest(dq_reasons) AS reason FROM rejected)
    GROUP BY reason
)
ORDER BY violation_count DESC
"""


def rejection_rate_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rejection rate and flag days above the 5% alert threshold."""
    return rejections.daily_rejection_rate(_build_enriched_layer(spark, data_dir))


REJECTION_RATE_DAILY_SQL = f"""
SELECT dq_checked_at::DATE AS check_date, count(*) FILTER (is_quarantined) AS rejected_count,
       count(*) AS enriched_count,
       {percentage_sql("rejected_count", "enriched_count")} AS rejection_rate_pct,
       rejection_rate_pct > 5 AS alert
FROM {CHECKED_DELTAS}
GROUP BY check_date
HAVING rejected_count > 0
ORDER BY check_date DESC
"""


def rejection_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each reason's daily rate to detect degradation before an alert fires.

    ``ingested_at_null`` is excluded because rows without an ingestion time cannot be dated.
    """
    reasons = [reason for reason in _REASON_NAMES if reason != "ingested_at_null"]
    return rejections.rejection_trends(
        _build_enriched_layer(spark, data_dir), reasons, "ingested_at"
    )


REJECTION_TREND_FIT_SQL = f"""
WITH points AS (
    SELECT reason, day - min(day) OVER () AS x, 100 * avg((reason IN dq_reasons)::INT) AS y
    FROM (
        SELECT ingested_at::DATE AS day, dq_reasons, unnest({_REASON_NAMES}) AS reason
        FROM {CHECKED_DELTAS}
        WHERE ingested_at IS NOT NULL
    )
    GROUP BY reason, day
)
SELECT reason, count(x) AS day_count,
       if(day_count > 1, regr_slope(y, x), NULL) AS slope_pct_per_day,
       if(day_count > 1, regr_intercept(y, x), NULL) AS intercept_pct
FROM (SELECT unnest({_REASON_NAMES}) AS reason) LEFT JOIN points USING (reason)
WHERE reason <> 'ingested_at_null'
GROUP BY reason
"""


def keys_lost_to_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parties missing from gold because all their records were quarantined, with reasons."""
    enriched_df = _build_enriched_layer(spark, data_dir)
    return rejections.keys_without_valid_rows(
        enriched_df, party.CHANGE_SPEC.keys, _REASON_NAMES
    )


KEYS_LOST_TO_QUARANTINE_SQL = f"""
SELECT party_key, record_count, list_filter({_REASON_NAMES}, lambda r: r IN found) AS reasons
FROM (
    SELECT party_key, count(*) AS record_count, flatten(list(dq_reasons)) AS found
    FROM {CHECKED_DELTAS}
    WHERE party_key IS NOT NULL
    GROUP BY party_key
    HAVING bool_and(is_quarantined)
)
"""


def rule_table_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the rule table on the raw log and report each rule as pass, fail or skipped."""
    deltas_df = read_deltas(spark, data_dir)
    rule_set = load_rules(
        read_dataset(spark, data_dir, "quality_rules"), deltas_df.schema
    )
    return rule_statuses(deltas_df, rule_set)


_RULE_EVALUATION_CTES = f"""
WITH numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS row_no FROM party_deltas),
suited AS (
    FROM quality_rules
    WHERE column_name IN ('party_key', 'name', 'dob', 'country')
          AND rule_kind IN ('not_null', 'in_set', 'date_between')
       OR column_name IN ('source_updated_at', 'is_deleted', 'ingested_at')
          AND rule_kind = 'not_null'
), cells AS (
    FROM (SELECT row_no, COLUMNS(* EXCLUDE (row_no))::VARCHAR FROM numbered)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN ({CHANGE_COLUMNS}))
), tests AS (
    SELECT row_no, rule_name, on_violation, CASE rule_kind
        WHEN 'not_null' THEN cell IS NOT NULL
        WHEN 'in_set' THEN list_contains(allowed_values, cell)
        ELSE {parse_date_sql("cell")}
            BETWEEN coalesce(min_date, '-infinity') AND coalesce(max_date, 'infinity')
    END IS NOT TRUE AS fails
    FROM cells JOIN suited USING (column_name)
    WHERE cell IS NOT NULL OR rule_kind = 'not_null'
)
"""

RULE_TABLE_RESULTS_SQL = f"""{_RULE_EVALUATION_CTES}
SELECT rule_name, count(fails) AS checked_count, count(*) FILTER (fails) AS failed_count,
       CASE WHEN rule_name NOT IN (SELECT rule_name FROM suited) THEN 'skipped'
            WHEN checked_count - failed_count >= mostly * checked_count THEN 'pass'
            ELSE 'fail' END AS status
FROM quality_rules LEFT JOIN tests USING (rule_name)
GROUP BY rule_name, mostly
"""


def rule_table_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route raw records using the rule table and return the kept, quarantined and dropped rows."""
    deltas_df = read_deltas(spark, data_dir)
    rule_set = load_rules(
        read_dataset(spark, data_dir, "quality_rules"), deltas_df.schema
    )
    output_dir = scratch_folder(spark, "routes")
    tables = route_load(
        deltas_df, rule_set, output_dir, "party_deltas", store_dropped=True
    )
    return union_all(tables[name].read() for name in ("kept", "quarantine", "dropped"))


RULE_TABLE_ROUTING_SQL = f"""{_RULE_EVALUATION_CTES}
SELECT {CHANGE_COLUMNS}, coalesce(names, []) AS violated_rules,
       CASE WHEN 'drop' IN actions THEN 'drop'
            WHEN 'quarantine' IN actions THEN 'quarantine'
            ELSE 'keep' END AS route
FROM numbered
LEFT JOIN (
    SELECT row_no, list(rule_name ORDER BY rule_name) AS names, list(on_violation) AS actions
    FROM tests WHERE fails GROUP BY row_no
) USING (row_no)
"""
