"""Upsert changes into a target table and preview the effect of a merge."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnull, lit, struct

from changeweir.changes import ChangeSpec
from changeweir.frames import union_all
from changeweir.functions.rows import (
    all_not_null,
    first_matching_label,
    matching_labels,
)
from changeweir.operators.latest import max_row_by, latest_per_key
from changeweir.operators.lookup import (
    fits_broadcast,
    join_salt_counts,
    salted_join,
    salted_lookup,
)
from changeweir.plans.sizing import BROADCAST_LIMIT_BYTES


def upsert_overwrite(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    max_broadcast_bytes: int = BROADCAST_LIMIT_BYTES,
) -> DataFrame:
    """Upsert like a SQL MERGE that updates all matched rows and inserts unmatched ones.

    ``source_df`` must have one row per key, as returned by ``latest_per_key``. It overwrites every
    matching target row regardless of which is newer, so duplicate target keys are preserved.
    Source rows with a null key are dropped: they never match, so each rerun would reinsert them.

    A source of up to ``max_broadcast_bytes`` is broadcast to avoid shuffling the target's rows.
    Pass 0 to skip both the size check and the broadcast.
    """
    value_columns = [name for name in target_df.columns if name not in keys]
    cast_columns = [col(field.name).cast(field.dataType) for field in target_df.schema]
    source_df = source_df.select(*cast_columns).filter(all_not_null(*keys))
    incoming_df = source_df.select(*keys, struct(*value_columns).alias("_incoming"))
    if max_broadcast_bytes and fits_broadcast(source_df, max_broadcast_bytes):
        # To identify inserts, shuffle only the target keys that also appear in the source.
        source_keys_df = broadcast(source_df.select(*keys))
        matched_keys_df = target_df.select(*keys).join(
            source_keys_df, list(keys), "left_semi"
        )
        inserts_df = incoming_df.join(
            broadcast(matched_keys_df.distinct()), list(keys), "left_anti"
        )
        joined_df = union_all(
            [target_df.join(broadcast(incoming_df), list(keys), "left"), inserts_df]
        )
    elif (salt_counts := join_salt_counts(target_df, incoming_df, keys)) is None:
        joined_df = target_df.join(incoming_df, list(keys), "full")
    else:
        # Salting replicates source rows, so unmatched ones need a separate anti join.
        inserts_df = incoming_df.join(
            target_df.select(*keys).distinct(), list(keys), "left_anti"
        )
        joined_df = union_all(
            [salted_join(target_df, incoming_df, keys, "left", salt_counts), inserts_df]
        )
    merged_df = joined_df.withColumn(
        "_row", coalesce("_incoming", struct(*value_columns))
    )
    return merged_df.select(
        *[name if name in keys else f"_row.{name}" for name in target_df.columns]
    )


def upsert_newest(
    target_df: DataFrame,
    changes_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Return the latest row by ``order_by`` for each non-null key across the target and changes.

    A stale change never overwrites a newer row, so the upsert is idempotent and order-independent.
    """
    combined_df = target_df.unionByName(changes_df.select(*target_df.columns))
    return latest_per_key(combined_df.filter(all_not_null(*keys)), keys, order_by)


def preview_merge(
    target_df: DataFrame, changes_df: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Compare the latest change for each incoming key with its latest target row.

    ``action`` is insert, unchanged, stale (the change is older), delete, restore or update.
    ``changed_columns`` lists the columns that differ, and is empty for an insert.
    """

    def get_latest_rows(df: DataFrame, alias: str) -> DataFrame:
        latest_row = max_row_by(changes_df, spec.keys, spec.order)
        return (
            df.filter(spec.has_key()).groupBy(*spec.keys).agg(latest_row.alias(alias))
        )

    new, old = col("_new"), col("_old")
    new_deleted, old_deleted = (
        row[spec.deleted].eqNullSafe(True) for row in (new, old)
    )
    action_conditions = {
        "insert": old.isNull(),
        "unchanged": new == old,
        "stale": new < old,
        "delete": new_deleted & ~old_deleted,
        "restore": old_deleted & ~new_deleted,
    }
    column_changed = {
        name: old.isNotNull() & ~new[name].eqNullSafe(old[name])
        for name in changes_df.columns
        if name not in spec.keys
    }
    joined_df = get_latest_rows(changes_df, "_new").join(
        get_latest_rows(target_df, "_old"), list(spec.keys), "left"
    )
    return joined_df.select(
        *spec.keys,
        first_matching_label(action_conditions, otherwise="update").alias("action"),
        matching_labels(column_changed).alias("changed_columns"),
    )


def compare_with_target(
    changes_df: DataFrame, target_df: DataFrame, spec: ChangeSpec
) -> DataFrame:
    """Compare each change's business timestamp with the latest one in the target for its key.

    Adds ``stored_updated_at`` and ``relation``, which is unknown_key, undated (either timestamp is
    null), newer, same or older.
    """
    target_times_df = target_df.groupBy(*spec.keys).agg(
        F.max(spec.changed_at).alias("stored_updated_at"), lit(True).alias("_known")
    )
    change_time = col(spec.changed_at)
    target_time = col("stored_updated_at")
    conditions = {
        "unknown_key": isnull("_known"),
        "newer": change_time > target_time,
        "same": change_time == target_time,
        "older": change_time < target_time,
    }
    return salted_lookup(changes_df, target_times_df, spec.keys).select(
        *changes_df.columns,
        target_time,
        first_matching_label(conditions, otherwise="undated").alias("relation"),
    )
