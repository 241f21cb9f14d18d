"""Shared constants, input readers and SQL fragments for the built-in queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from changeweir import party
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.operators.layers import derive_layers
from changeweir.sources.catalog import create_namespace
from changeweir.sources.datasets import SCHEMAS, dataset_path, read_dataset
from changeweir.sources.paths import SharedPath
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import FolderTable

# Use a fixed run date so that query results are reproducible.
TODAY = date(2024, 12, 31)
ENVIRONMENT = "replay"


def read_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw party change log."""
    return read_dataset(spark, data_dir, "party_deltas")


def read_curated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the existing curated table produced by earlier loads."""
    return read_dataset(spark, data_dir, "party_curated")


def create_working_table(spark: SparkSession, data_dir: str, name: str) -> FolderTable:
    """Create a scratch table from dataset ``name``. Writes do not modify the source dataset."""
    table = FolderTable(scratch_folder(spark, name), SCHEMAS[name])
    table.adopt(dataset_path(spark, data_dir, name))
    return table


def scratch_namespace(folder: SharedPath, name: str | None = None) -> str:
    """Create a namespace for a query's catalog tables, named after ``folder`` by default."""
    return create_namespace(name or folder.name.replace("-", "_"), folder)


def layers_checked_on_arrival(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Derive the data quality layers, using ``ingested_at`` (``TODAY`` if null) as check time."""
    checked_at = coalesce("ingested_at", timestamp_ntz_literal(TODAY))
    return derive_layers(read_deltas(spark, data_dir), party.layers(TODAY, checked_at))


CHANGE_COLUMNS = (
    "party_key, source_updated_at, name, dob, country, is_deleted, ingested_at"
)

LATEST_FIRST_ORDER = """source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST,
    is_deleted DESC NULLS LAST, name DESC NULLS LAST, dob DESC NULLS LAST,
    country DESC NULLS LAST"""

QUALIFY_LATEST = f"QUALIFY row_number() OVER (PARTITION BY party_key ORDER BY {LATEST_FIRST_ORDER}) = 1"

CURRENT_PARTIES = (
    f"SELECT * FROM party_deltas WHERE party_key IS NOT NULL {QUALIFY_LATEST}"
)


def parse_date_sql(expr: str) -> str:
    """Return SQL that strictly parses ``expr`` as a yyyy-MM-dd date, yielding null if invalid."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def percentage_sql(numerator: str, denominator: str) -> str:
    """Return SQL for a percentage rounded half up to two decimals using integer arithmetic."""
    return f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0))::DOUBLE / 100"


DOB_DATE = parse_date_sql("dob")

COUNTRY_ALLOWED = "country IN ('US', 'IN', 'UK', 'CA')"

REASON_LIST = f"""list_filter([
    CASE WHEN party_key IS NULL THEN 'party_key_null' END,
    CASE WHEN NOT {COUNTRY_ALLOWED} THEN 'invalid_country' END,
    CASE WHEN source_updated_at IS NULL THEN 'source_updated_at_null' END,
    CASE WHEN ingested_at IS NULL THEN 'ingested_at_null' END,
    CASE WHEN ({DOB_DATE} <= DATE '{TODAY}') IS NOT TRUE THEN 'dob_invalid_or_future' END,
    CASE WHEN name IS NULL THEN 'name_null' END
], lambda reason: reason IS NOT NULL)"""

CHECKED_DELTAS = f"""(
    SELECT *, {REASON_LIST} AS dq_reasons, len(dq_reasons) > 0 AS is_quarantined,
           coalesce(ingested_at, TIMESTAMP '{TODAY}') AS dq_checked_at
    FROM party_deltas
)"""


def suite_results_sql(table: str, group_by: str) -> str:
    """Return SQL that evaluates the expectation suite on ``table``, grouped by ``group_by``."""
    return f"""(
    WITH counted AS (
        SELECT *, count(party_key) OVER (PARTITION BY {group_by}, party_key) AS key_rows FROM {table}
    ), tests AS (
        SELECT {group_by}, unnest([
            {{'position': 1, 'expectation': 'party_key_not_null', 'met': party_key IS NOT NULL}},
            {{'position': 2, 'expectation': 'party_key_unique', 'met': nullif(key_rows, 0) = 1}},
            {{'position': 3, 'expectation': 'valid_country', 'met': {COUNTRY_ALLOWED}}},
            {{'position': 4, 'expectation': 'source_updated_at_not_null',
              'met': source_updated_at IS NOT NULL}},
            {{'position': 5, 'expectation': 'dob_in_range', 'met': CASE WHEN dob IS NOT NULL
              THEN ({DOB_DATE} BETWEEN DATE '1900-01-01' AND DATE '{TODAY}') IS TRUE END}},
            {{'position': 6, 'expectation': 'name_mostly_not_null', 'met': name IS NOT NULL}}
        ], recursive := true)
        FROM counted
    )
    SELECT {group_by}, position, expectation, count(*) AS row_count, count(met) AS checked_count,
           count(*) FILTER (NOT met) AS failed_count,
           10 * failed_count <= if(position = 6, checked_count, 0) AS success
    FROM tests
    GROUP BY {group_by}, position, expectation
)"""


def batch_results_sql(table: str) -> str:
    """Return SQL for each batch's row count, pass/fail status and failed expectations."""
    return f"""(
    SELECT batch_id, max(row_count) AS row_count, bool_and(success) AS passes,
           coalesce(list(expectation ORDER BY position) FILTER (NOT success), []) AS unmet
    FROM {suite_results_sql(table, "batch_id")}
    GROUP BY batch_id
)"""
