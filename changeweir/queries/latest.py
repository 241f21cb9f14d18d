"""Queries for the latest record per key and for current and historical party state."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from changeweir.operators import states
from changeweir.operators.latest import (
    latest_per_key_hot_cold_split,
    latest_per_key_salted,
    latest_per_key,
)
from changeweir.operators.skew import find_hot_keys
from changeweir.party import CHANGE_SPEC, KEY
from changeweir.queries.common import (
    CURRENT_PARTIES,
    QUALIFY_LATEST,
    LATEST_FIRST_ORDER,
    read_deltas,
)
from changeweir.sources.datasets import read_dataset


def latest_per_party(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's latest record by event, then ingestion time. Null keys form one group."""
    return latest_per_key(
        read_deltas(spark, data_dir), CHANGE_SPEC.keys, CHANGE_SPEC.order
    )


LATEST_PER_PARTY_SQL = f"SELECT * FROM party_deltas {QUALIFY_LATEST}"


def latest_per_party_skewed(
    spark: SparkSession, data_dir: str, num_salts: int = 10
) -> DataFrame:
    """Return each party's latest record, salting keys into ``num_salts`` buckets to reduce skew."""
    return latest_per_key_salted(
        read_deltas(spark, data_dir), CHANGE_SPEC.keys, CHANGE_SPEC.order, num_salts
    )


LATEST_PER_PARTY_SKEWED_SQL = LATEST_PER_PARTY_SQL


def latest_hot_cold_split(
    spark: SparkSession, data_dir: str, hot_keys: Sequence[str] | None = None
) -> DataFrame:
    """Return each party's latest record, processing hot keys separately and flagging them.

    ``hot_keys`` defaults to the 20 most frequent keys.
    """
    deltas_df = read_deltas(spark, data_dir)
    hot_keys = find_hot_keys(deltas_df, KEY) if hot_keys is None else hot_keys
    return latest_per_key_hot_cold_split(deltas_df, KEY, CHANGE_SPEC.order, hot_keys)


LATEST_HOT_COLD_SPLIT_SQL = f"""
SELECT *, coalesce(party_key IN (
    SELECT party_key FROM party_deltas WHERE party_key IS NOT NULL
    GROUP BY party_key ORDER BY count(*) DESC, party_key LIMIT 20
), false) AS is_hot
FROM ({LATEST_PER_PARTY_SQL})
"""


def latest_order_per_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest order by order date, breaking ties by order key."""
    orders_df = read_dataset(spark, data_dir, "orders").select(
        "o_custkey",
        "o_orderkey",
        "o_orderstatus",
        "o_totalprice",
        "o_orderdate",
        "o_orderpriority",
    )
    return latest_per_key(orders_df, ["o_custkey"], ["o_orderdate", "o_orderkey"])


LATEST_ORDER_PER_CUSTOMER_SQL = """
SELECT o_custkey, o_orderkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority
FROM orders
QUALIFY row_number() OVER (
    PARTITION BY o_custkey ORDER BY o_orderdate DESC NULLS LAST, o_orderkey DESC
) = 1
"""


def active_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current record of every party that is not soft-deleted."""
    return states.active_state(read_deltas(spark, data_dir), CHANGE_SPEC)


ACTIVE_PARTIES_SQL = f"SELECT * FROM ({CURRENT_PARTIES}) WHERE is_deleted IS NOT TRUE"


def deleted_parties_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return soft-deleted parties with the attributes of their latest non-deleted record."""
    return states.deleted_keys(read_deltas(spark, data_dir), CHANGE_SPEC)


DELETED_PARTIES_AUDIT_SQL = f"""
SELECT party_key, latest.source_updated_at AS deleted_at, live.source_updated_at AS last_live_at,
       live.name, live.dob, live.country
FROM ({CURRENT_PARTIES}) AS latest
LEFT JOIN (SELECT * FROM party_deltas WHERE is_deleted IS NOT TRUE {QUALIFY_LATEST}) AS live
    USING (party_key)
WHERE latest.is_deleted
"""


def curated_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2024, 3, 1)
) -> DataFrame:
    """Return a point-in-time snapshot of the curated table from rows ingested before ``as_of``."""
    return states.state_as_of(read_deltas(spark, data_dir), CHANGE_SPEC, as_of)


CURATED_AS_OF_SQL = f"""
SELECT * FROM party_deltas
WHERE party_key IS NOT NULL AND ingested_at < TIMESTAMP '2024-03-01'
{QUALIFY_LATEST}
"""


def party_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each party's SCD Type 2 history with validity periods, including deletes."""
    return states.version_history(read_deltas(spark, data_dir), CHANGE_SPEC)


PARTY_VERSION_HISTORY_SQL = f"""
WITH versions AS (
    SELECT * FROM party_deltas
    WHERE party_key IS NOT NULL AND source_updated_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY party_key, source_updated_at ORDER BY {LATEST_FIRST_ORDER}
    ) = 1
)
SELECT party_key, source_updated_at AS valid_from, lead(source_updated_at) OVER life AS valid_to,
       row_number() OVER life AS version_no, valid_to IS NULL AS is_current,
       name, dob, country, is_deleted, ingested_at
FROM versions
WINDOW life AS (PARTITION BY party_key ORDER BY source_updated_at)
"""
