"""Queries for daily CSV drops: preflight checks, ingestion and curation."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from changeweir import party
from changeweir.frames import create_dataframe, union_all
from changeweir.jobs import csv_ingest
from changeweir.jobs.schema_evolution import SchemaEvolutionLoader
from changeweir.operators.preflight import csv_drop_readiness
from changeweir.plans.sizing import DEFAULT_NUM_FILES
from changeweir.queries.common import CHANGE_COLUMNS, QUALIFY_LATEST, parse_date_sql
from changeweir.sources.csv_records import expected_header, summarise_lines
from changeweir.sources.datasets import read_dataset
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.paths import SharedPath
from changeweir.sources.replay import restore_csv_drops
from changeweir.sources.scratch import scratch_folder
from changeweir.sources.tables import FolderTable


def _restore_drops(folder: SharedPath, data_dir: str) -> DatePartitionFolders:
    lines_df = read_dataset(folder.spark, data_dir, "delta_csv_lines")
    return restore_csv_drops(
        lines_df, folder / "landing", expected_header(party.CSV_SCHEMA)
    )


def _parse_timestamp_sql(expr: str) -> str:
    return f"""CASE WHEN regexp_full_match({expr}, '.{{10}} ([01][0-9]|2[0-3])(:[0-5][0-9]){{2}}')
        THEN {parse_date_sql(f"{expr}[:10]")} + {expr}[12:]::TIME END"""


def _parsed_records_sql(
    lines_table: str = "delta_csv_lines", field_count: str = "7"
) -> str:
    """Return SQL that parses the CSV records in ``lines_table``, with errors in ``problem``."""
    return f"""(
    WITH split AS (
        SELECT *, list_transform(
            regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda f: nullif(if(f LIKE '"%"', replace(f[2:-2], '""', '"'), f), '')
        ) AS fields
        FROM {lines_table}
        WHERE line_no <> 1 AND line_text <> ''
    )
    SELECT *, fields[1] AS party_key, {_parse_timestamp_sql("fields[2]")} AS source_updated_at,
           fields[3] AS name, {parse_date_sql("fields[4]")} AS dob, fields[5] AS country,
           CASE lower(fields[6]) WHEN 'true' THEN true WHEN 'false' THEN false END AS is_deleted,
           {_parse_timestamp_sql("fields[7]")} AS ingested_at,
           CASE WHEN len(fields) <> {field_count} THEN 'field_count'
                WHEN fields[2] IS NOT NULL AND source_updated_at IS NULL THEN 'source_updated_at'
                WHEN fields[4] IS NOT NULL AND dob IS NULL THEN 'dob'
                WHEN fields[6] IS NOT NULL AND is_deleted IS NULL THEN 'is_deleted'
                WHEN fields[7] IS NOT NULL AND ingested_at IS NULL THEN 'ingested_at'
           END AS problem
    FROM split
)"""


def csv_drop_preflight(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 3, 16),
    end_date: date = date(2024, 3, 23),
) -> DataFrame:
    """Check that each drop in the inclusive date range has files, valid headers and records."""
    expected_dates = [
        start_date + timedelta(days) for days in range((end_date - start_date).days + 1)
    ]
    lines_df = read_dataset(spark, data_dir, "delta_csv_lines")
    files_df = summarise_lines(
        lines_df, ["drop_date", "file_name"], expected_header(party.CSV_SCHEMA)
    )
    return csv_drop_readiness(files_df, expected_dates)


CSV_DROP_PREFLIGHT_SQL = f"""
SELECT drop_date, count(DISTINCT file_name) AS file_count,
       count(*) FILTER (line_no <> 1 AND line_text <> '') AS record_count,
       file_count - count(*) FILTER (
           line_no = 1 AND line_text = '{CHANGE_COLUMNS.replace(" ", "")}'
       ) AS bad_header_files,
       CASE WHEN file_count = 0 THEN 'no_files'
            WHEN bad_header_files > 0 THEN 'schema_mismatch'
            WHEN record_count = 0 THEN 'no_records'
            ELSE 'ready' END AS status
FROM delta_csv_lines
FULL JOIN (SELECT DATE '2024-03-16' + range::INT AS drop_date FROM range(8)) USING (drop_date)
GROUP BY drop_date
"""


def bulk_csv_ingest_job(
    spark: SparkSession, data_dir: str, num_files: int = DEFAULT_NUM_FILES
) -> DataFrame:
    """Load each day's CSV files atomically into a raw table and return that table."""
    folder = scratch_folder(spark, "bulk-csv")
    raw_table = csv_ingest.raw_table(folder / "raw", party.CSV_SCHEMA)
    csv_ingest.load_drops(
        _restore_drops(folder, data_dir), party.CSV_SCHEMA, raw_table, num_files
    )
    return raw_table.read()


BULK_CSV_INGEST_JOB_SQL = f"""
SELECT drop_date, {CHANGE_COLUMNS}
FROM {_parsed_records_sql()}
QUALIFY count(problem) OVER (PARTITION BY drop_date) = 0
"""


def csv_malformed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid CSV records and return the malformed lines with their location and error."""
    folder = scratch_folder(spark, "tolerant-csv")
    raw_table = csv_ingest.raw_table(folder / "raw", party.CSV_SCHEMA)
    quarantine_table = FolderTable(folder / "quarantine", csv_ingest.BAD_LINE_SCHEMA)
    lines_df = read_dataset(spark, data_dir, "delta_csv_lines")
    csv_ingest.load_lines(
        lines_df, party.CSV_SCHEMA, raw_table, quarantine_table, "delta_csv_lines"
    )
    return quarantine_table.read()


CSV_MALFORMED_QUARANTINE_SQL = f"""
SELECT drop_date, file_name, line_no, line_text, problem FROM {_parsed_records_sql()} WHERE problem IS NOT NULL
"""


def csv_to_curated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the CSV drops, quarantine invalid records and return the curated table."""
    folder = scratch_folder(spark, "csv-to-curated")
    curated_table = party.curated_table(folder / "curated", party.CSV_SCHEMA)
    csv_ingest.curate_drops(
        _restore_drops(folder, data_dir),
        party.CSV_SCHEMA,
        party.HARD_RULES,
        csv_ingest.raw_table(folder / "raw", party.CSV_SCHEMA),
        csv_ingest.quarantine_table(folder / "quarantine", party.CSV_SCHEMA),
        curated_table,
    )
    return curated_table.read()


CSV_TO_CURATED_JOB_SQL = f"""
SELECT {CHANGE_COLUMNS}
FROM {_parsed_records_sql()}
WHERE problem IS NULL AND party_key IS NOT NULL AND source_updated_at IS NOT NULL
  AND (ingested_at < source_updated_at) IS NOT TRUE
{QUALIFY_LATEST}
"""


def csv_schema_evolution_job(
    spark: SparkSession, data_dir: str, approved_columns: tuple[str, ...] = ("channel",)
) -> DataFrame:
    """Load the drops into a raw table, evolving its schema as ``approved_columns`` appear."""
    folder = scratch_folder(spark, "evolving")
    lines_df = read_dataset(spark, data_dir, "delta_csv_lines")
    loader = SchemaEvolutionLoader(folder, party.CSV_SCHEMA, approved_columns)
    loader.load_all(restore_csv_drops(lines_df, folder / "landing", default_header=""))
    empty_approved_df = create_dataframe(
        spark, [], ", ".join(f"`{name}` string" for name in approved_columns)
    )
    return union_all([loader.raw().read(), empty_approved_df])


_HEADER = CHANGE_COLUMNS.replace(" ", "")

_ACCEPTED_LINES = f"""delta_csv_lines JOIN (
    SELECT drop_date, file_name, len(string_split(line_text, ',')) AS names
    FROM delta_csv_lines
    WHERE line_no = 1 AND line_text IN ('{_HEADER}', '{_HEADER},channel')
    GROUP BY ALL
) USING (drop_date, file_name)"""

CSV_SCHEMA_EVOLUTION_JOB_SQL = f"""
SELECT drop_date, {CHANGE_COLUMNS}, fields[8] AS channel
FROM {_parsed_records_sql(_ACCEPTED_LINES, "names")}
WHERE problem IS NULL
"""
