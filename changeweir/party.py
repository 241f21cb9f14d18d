"""Schemas, ordering, data-quality rules and layers for the party (customer) change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from changeweir.changes import ChangeSpec
from changeweir.functions.times import strict_date
from changeweir.operators.layers import Layer, LayerNames, build_quality_layers
from changeweir.operators.rules import (
    Action,
    DateBetween,
    DateBound,
    DateNotAfter,
    InSet,
    NotBefore,
    NotNull,
    Rule,
    Unique,
)
from changeweir.sources.latest_table import LatestTable
from changeweir.sources.named_table import open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FileOptions

KEY = "party_key"
CHANGE_SPEC = ChangeSpec(
    keys=(KEY,),
    changed_at="source_updated_at",
    arrived_at="ingested_at",
    deleted="is_deleted",
    tie_breakers=("name", "dob", "country"),
)

# Timestamps are timezone-naive UTC. The change log keeps dob as a raw string; CSVs require a date.
CHANGE_SCHEMA = (
    "party_key string, source_updated_at timestamp_ntz, name string, dob string, country string, "
    "is_deleted boolean, ingested_at timestamp_ntz"
)
CSV_SCHEMA = (
    "party_key string, source_updated_at timestamp_ntz, name string, dob date, country string, "
    "is_deleted boolean, ingested_at timestamp_ntz"
)
FEED_SCHEMA = (
    "batch_id bigint, party_key string, source_updated_at timestamp_ntz, name string, dob string, "
    "country string, ingested_at timestamp_ntz"
)

# Allowed values and thresholds defined by the business.
ALLOWED_COUNTRIES = ("US", "IN", "UK", "CA")
MIN_BIRTH_DATE = date(1900, 1, 1)
MIN_NAME_COMPLETENESS = Decimal("0.90")

# Table and column names that downstream consumers depend on.
LAYERS = LayerNames(
    bronze="bronze_raw_customers",
    enriched="silver_customers_enriched",
    valid="silver_customers_valid",
    quarantine="silver_customers_quarantine",
    gold="gold_customer_curated",
)
CURATED = "curated_customers_latest"
BUSINESS_COLUMNS = (
    "party_key",
    "name",
    "country",
    "dob",
    "source_updated_at",
    "ingested_at",
)

# A change that violates a hard rule cannot be ordered or keyed, so the whole dataset is rejected.
HARD_RULES = (
    NotNull("party_key_null", KEY),
    NotNull("source_updated_at_null", "source_updated_at"),
    NotBefore("ingested_before_source", "ingested_at", "source_updated_at"),
)

# Soft rule violations indicate declining source quality and only produce warnings.
NAME_COMPLETENESS_RULE = NotNull(
    "name_mostly_not_null", "name", mostly=MIN_NAME_COMPLETENESS
)
ALLOWED_COUNTRY_RULE = InSet("invalid_country", "country", ALLOWED_COUNTRIES)
SOFT_RULES = (NAME_COMPLETENESS_RULE, ALLOWED_COUNTRY_RULE)

# Required metadata columns. A null in any of them fails the stream.
CRITICAL_EXPECTATIONS = (
    NotNull("party_key_not_null", KEY, action=Action.FAIL),
    NotNull("source_updated_at_not_null", "source_updated_at", action=Action.FAIL),
    NotNull("ingested_at_not_null", "ingested_at", action=Action.FAIL),
)


def pre_ingestion_rules(today: DateBound) -> tuple[Rule, ...]:
    """Return the rules whose violations are counted before a change log is ingested."""
    return (*HARD_RULES, ALLOWED_COUNTRY_RULE, DateNotAfter("dob_future", "dob", today))


def expectation_suite(today: DateBound) -> tuple[Rule, ...]:
    """Return the batch-level expectations that a batch must meet to be accepted."""
    return (
        NotNull("party_key_not_null", KEY),
        Unique("party_key_unique", KEY),
        InSet("valid_country", "country", ALLOWED_COUNTRIES),
        NotNull("source_updated_at_not_null", "source_updated_at"),
        DateBetween("dob_in_range", "dob", MIN_BIRTH_DATE, today, optional=True),
        NAME_COMPLETENESS_RULE,
    )


def quarantine_rules(today: DateBound) -> tuple[Rule, ...]:
    """Return the rules that quarantine a row when violated. A null country is allowed."""
    return (
        NotNull("party_key_null", KEY),
        ALLOWED_COUNTRY_RULE,
        NotNull("source_updated_at_null", "source_updated_at"),
        NotNull("ingested_at_null", "ingested_at"),
        DateBetween("dob_invalid_or_future", "dob", last=today, nulls_fail=True),
        NotNull("name_null", "name"),
    )


def row_expectations(
    today: DateBound, action: Action = Action.WARN
) -> tuple[Rule, ...]:
    """Return the row-level expectations for a stream. All nulls fail, including a null country."""
    return (
        NotNull("party_key_not_null", KEY, action=action),
        InSet(
            "valid_country",
            "country",
            ALLOWED_COUNTRIES,
            nulls_fail=True,
            action=action,
        ),
        NotNull("source_updated_at_not_null", "source_updated_at", action=action),
        NotNull("ingested_at_not_null", "ingested_at", action=action),
        DateBetween(
            "dob_not_future", "dob", last=today, nulls_fail=True, action=action
        ),
        NotNull("name_not_null", "name", action=action),
    )


def layers(
    today: DateBound,
    checked_at: Column,
    rules: Sequence[Rule] | None = None,
    carry: Sequence[str] = (),
    names: LayerNames = LAYERS,
) -> list[Layer]:
    """Build the medallion layers for party changes, passing ``carry`` columns through to gold."""
    return build_quality_layers(
        names,
        quarantine_rules(today) if rules is None else rules,
        checked_at,
        gold_columns=[*carry, *BUSINESS_COLUMNS],
        derived={"dob_date": strict_date(col("dob"))},
        watched=row_expectations(today),
    )


def curated_table(
    path: SharedPath,
    schema: StructType | str = CHANGE_SCHEMA,
    namespace: str | None = None,
    file_options: FileOptions | None = None,
) -> LatestTable:
    """Open the table at ``path`` that stores the latest change for each party."""
    storage = open_table(path, schema, namespace, file_options)
    return LatestTable(storage, CHANGE_SPEC.keys, CHANGE_SPEC.order)
