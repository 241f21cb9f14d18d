"""Queries for duplicate keys, duplicate rows and entity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeweir.functions.text import comparable_name
from changeweir.functions.times import strict_date
from changeweir.operators import duplicates
from changeweir.operators.clusters import cluster_keys
from changeweir.party import CHANGE_SPEC, KEY
from changeweir.queries.common import (
    CHANGE_COLUMNS,
    DOB_DATE,
    read_curated,
    read_deltas,
)
from changeweir.sources.datasets import read_dataset


def duplicate_key_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all raw records with a duplicate key, along with per-key counts and time range."""
    detail_columns = [
        "name",
        "country",
        "source_updated_at",
        "ingested_at",
        "is_deleted",
    ]
    deltas_df = read_deltas(spark, data_dir)
    return duplicates.get_duplicate_key_rows(
        deltas_df, CHANGE_SPEC.keys, CHANGE_SPEC.changed_at, detail_columns
    )


DUPLICATE_KEY_DETAIL_SQL = """
SELECT party_key, count(*) OVER party AS record_count,
       count(DISTINCT source_updated_at) OVER party AS distinct_timestamps,
       min(source_updated_at) OVER party AS earliest_update,
       max(source_updated_at) OVER party AS latest_update,
       name, country, source_updated_at, ingested_at, is_deleted
FROM party_deltas
WHERE party_key IS NOT NULL
WINDOW party AS (PARTITION BY party_key)
QUALIFY record_count > 1
ORDER BY record_count DESC, party_key, source_updated_at DESC NULLS LAST
"""


def curated_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the curated table. The result should be empty."""
    return duplicates.repeated_keys(read_curated(spark, data_dir), CHANGE_SPEC.keys)


CURATED_DUPLICATE_KEYS_SQL = """
FROM (SELECT party_key, count(*) AS duplicate_count FROM party_curated GROUP BY ALL)
WHERE duplicate_count > 1
ORDER BY duplicate_count DESC
"""


def duplicate_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of raw records per key, showing how much deduplication is needed."""
    return duplicates.key_histogram(read_deltas(spark, data_dir), CHANGE_SPEC.keys)


DUPLICATE_HISTOGRAM_SQL = """
SELECT records_per_key, count(*) // records_per_key AS num_keys, count(*) AS total_records
FROM (SELECT count(*) OVER (PARTITION BY party_key) AS records_per_key FROM party_deltas)
GROUP BY records_per_key
ORDER BY records_per_key
"""


def lineitem_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise duplicate line items by their composite key of order key and line number."""
    lineitem_df = read_dataset(spark, data_dir, "lineitem")
    return duplicates.summarise_duplicate_keys(
        lineitem_df, ["l_orderkey", "l_linenumber"], "l_shipdate"
    )


LINEITEM_DUPLICATE_KEYS_SQL = """
SELECT l_orderkey, l_linenumber, count(*) AS record_count,
       count(DISTINCT l_shipdate) AS distinct_timestamps,
       min(l_shipdate) AS earliest_update, max(l_shipdate) AS latest_update
FROM lineitem
GROUP BY ALL
HAVING record_count > 1
"""


def duplicate_kinds_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct versions, exact duplicates, redeliveries and conflicts per event date."""
    return duplicates.classify_duplicates(read_deltas(spark, data_dir), CHANGE_SPEC)


DUPLICATE_KINDS_DAILY_SQL = f"""
SELECT update_date, row_count, versions, row_count - arrivals AS exact_copies,
       arrivals - contents AS redeliveries, contents - versions AS conflicts
FROM (
    SELECT source_updated_at::DATE AS update_date, count(*) AS row_count,
           count(DISTINCT ({CHANGE_COLUMNS})) AS arrivals,
           count(DISTINCT (party_key, source_updated_at, name, dob, country, is_deleted))
               AS contents,
           count(DISTINCT (party_key, source_updated_at)) AS versions
    FROM party_deltas
    WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL
    GROUP BY ALL
)
"""


def undecided_latest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return parties whose latest records differ but tie on both event and ingestion time."""
    return duplicates.find_unresolved_ties(read_deltas(spark, data_dir), CHANGE_SPEC)


UNDECIDED_LATEST_TIES_SQL = """
SELECT party_key, source_updated_at, ingested_at, count(*) AS tied_rows,
       count(DISTINCT (name, dob, country, is_deleted)) AS distinct_versions
FROM (
    SELECT * FROM party_deltas
    WHERE party_key IS NOT NULL
    QUALIFY rank() OVER (
        PARTITION BY party_key
        ORDER BY source_updated_at DESC NULLS LAST, ingested_at DESC NULLS LAST
    ) = 1
)
GROUP BY ALL
HAVING distinct_versions > 1
"""


def same_person_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster party keys by matching name and date of birth, transitively across name changes."""
    keyed_df = read_deltas(spark, data_dir).filter(col(KEY) != "")
    match_columns = {
        "name": comparable_name(col("name")),
        "dob": strict_date(col("dob")),
    }
    return cluster_keys(keyed_df, KEY, match_columns)


SAME_PERSON_CLUSTERS_SQL = f"""
WITH RECURSIVE people AS (
    SELECT DISTINCT party_key, {DOB_DATE} AS born, nullif(translate(
        trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '') AS called
    FROM party_deltas
    WHERE party_key <> ''
), links AS (
    SELECT party_key AS here, min(party_key) OVER (PARTITION BY called, born) AS there
    FROM people
    WHERE called IS NOT NULL AND born IS NOT NULL
), reached (party_key, origin) AS (
    SELECT party_key, party_key FROM people
    UNION
    SELECT there, origin
    FROM reached JOIN (FROM links UNION SELECT there, here FROM links) ON here = party_key
    WHERE origin < there
)
SELECT party_key, min(origin) AS cluster_key,
       count(*) OVER (PARTITION BY min(origin)) AS cluster_size
FROM reached
GROUP BY party_key
"""
