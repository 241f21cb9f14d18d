"""Read named Parquet datasets from a data directory using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeweir import client, party
from changeweir.sources.json_messages import MESSAGE_SCHEMA
from changeweir.sources.paths import SharedPath

SCHEMAS = {
    "party_deltas": party.CHANGE_SCHEMA,
    "party_curated": party.CHANGE_SCHEMA,
    "party_feed": party.FEED_SCHEMA,
    "party_feed_resends": party.FEED_SCHEMA,
    "party_messages": MESSAGE_SCHEMA,
    "delta_csv_lines": "drop_date date, file_name string, line_no bigint, line_text string",
    "client_extracts": f"file_date date, revision int, {client.EXTRACT_SCHEMA}",
    "load_runs": "run_id string, run_date date, revision int, started_at timestamp_ntz",
    "country_ref": "country string, service_region string, review_tier int",
    "lake_files": (
        "file_path string, table_name string, partition_date date, size_bytes bigint, "
        "written_at timestamp_ntz, "
        "file_stats struct<num_records: bigint, min_key: string, max_key: string>"
    ),
    "quality_rules": (
        "rule_name string, column_name string, rule_kind string, allowed_values array<string>, "
        "min_date date, max_date date, mostly decimal(4,3), on_violation string"
    ),
}


def dataset_path(spark: SparkSession, data_dir: str, name: str) -> SharedPath:
    """Return the path of a dataset, which may be a single file or a directory."""
    return SharedPath(spark, data_dir) / f"{name}.parquet"


def read_dataset(
    spark: SparkSession, data_dir: str, name: str, as_stored: bool = False
) -> DataFrame:
    """Read a dataset with its declared schema.

    The schema is inferred from the files if none is declared or if ``as_stored`` is set, for
    checks that need the physical schema.
    """
    reader = (
        spark.read
        if as_stored or name not in SCHEMAS
        else spark.read.schema(SCHEMAS[name])
    )
    return reader.parquet(str(dataset_path(spark, data_dir, name)))
