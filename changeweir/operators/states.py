"""Derive current state, point-in-time state, deleted keys and version history from a change log.

Soft deletes are treated like any other change. Rows with a null key identify no entity and are
excluded.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from changeweir.changes import ChangeSpec
from changeweir.functions.rows import all_not_null
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.operators.latest import max_row_by, latest_per_key
from changeweir.operators.ordered import NEXT, with_running_aggregates, sum_before


def current_state(changes_df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the latest row for each key, including soft deletes."""
    return latest_per_key(changes_df.filter(spec.has_key()), spec.keys, spec.order)


def state_as_of(changes_df: DataFrame, spec: ChangeSpec, as_of: datetime) -> DataFrame:
    """Return the ``current_state`` using only rows that arrived before ``as_of``."""
    return current_state(
        changes_df.filter(col(spec.arrived_at) < timestamp_ntz_literal(as_of)), spec
    )


def active_state(changes_df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return the ``current_state`` without deleted keys, never falling back to their older rows."""
    return current_state(changes_df, spec).filter(~spec.is_delete())


def deleted_keys(changes_df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Return currently deleted keys with ``deleted_at`` and their last active row's attributes."""
    cdc_columns = {*spec.keys, spec.changed_at, spec.arrived_at, spec.deleted}
    keyed_df = changes_df.filter(spec.has_key())
    per_key_df = keyed_df.groupBy(*spec.keys).agg(
        max_row_by(changes_df, spec.keys, spec.order).alias("_latest"),
        max_row_by(changes_df, spec.keys, spec.order, where=~spec.is_delete()).alias(
            "_live"
        ),
    )
    return per_key_df.filter(col("_latest")[spec.deleted]).select(
        *spec.keys,
        col("_latest")[spec.changed_at].alias("deleted_at"),
        col("_live")[spec.changed_at].alias("last_live_at"),
        *[f"_live.{name}" for name in changes_df.columns if name not in cdc_columns],
    )


def latest_valid_state(
    changes_df: DataFrame, spec: ChangeSpec, is_valid: Column
) -> DataFrame:
    """Return the latest valid row for each key; ``newer_row_rejected`` flags possibly stale rows."""
    flagged_df = changes_df.filter(spec.has_key()).withColumn("_valid", is_valid)
    valid_flag = col("_valid")
    per_key_df = flagged_df.groupBy(*spec.keys).agg(
        max_row_by(changes_df, spec.keys, spec.order, where=valid_flag).alias(
            "_latest"
        ),
        F.max(when(~valid_flag, col(spec.changed_at))).alias("_rejected_at"),
    )
    latest_valid_df = per_key_df.filter(isnotnull("_latest")).select(
        *spec.keys, "_latest.*", "_rejected_at"
    )
    has_newer_rejection = (col("_rejected_at") > col(spec.changed_at)).eqNullSafe(True)
    return latest_valid_df.select(
        *changes_df.columns, has_newer_rejection.alias("newer_row_rejected")
    )


def version_history(changes_df: DataFrame, spec: ChangeSpec) -> DataFrame:
    """Build an SCD Type 2 history with one version per key and business time.

    Versions are numbered from 1 and are valid until the next one begins. Rows with the same key and
    business time are deduplicated to the latest. Rows with a null business time cannot be ordered
    and are excluded.
    """
    version_keys = [*spec.keys, spec.changed_at]
    versions_df = with_running_aggregates(
        changes_df.filter(all_not_null(*version_keys)),
        spec.keys,
        [spec.changed_at],
        collapse=[max_row_by(changes_df, version_keys, spec.order).alias("_state")],
        running={"_earlier_versions": sum_before(lit(1))},
    )
    return versions_df.select(
        *spec.keys,
        col(spec.changed_at).alias("valid_from"),
        col(NEXT)[spec.changed_at].alias("valid_to"),
        (col("_earlier_versions") + 1).alias("version_no"),
        isnull(NEXT).alias("is_current"),
        *[f"_state.{name}" for name in changes_df.columns if name not in version_keys],
    )
