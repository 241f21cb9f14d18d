"""Build and maintain the curated table, which holds the latest row per key of a change log."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from changeweir.changes import ChangeSpec
from changeweir.errors import ChecksFailedError, EmptyInputError
from changeweir.frames import collect_control_rows, union_all
from changeweir.operators.audit import change_counts, post_load_checks
from changeweir.operators.lookup import reference_lookup
from changeweir.operators.merge import upsert_newest, upsert_overwrite
from changeweir.operators.states import current_state
from changeweir.plans.sizing import estimate_num_partitions
from changeweir.sources.catalog import BucketSpec, CatalogTable, collect_partition_rows
from changeweir.sources.file_stats import FileStats, list_scanned_files, partition_stats
from changeweir.sources.paths import SharedPath
from changeweir.sources.scratch import stash
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)


def curate(
    spark: SparkSession,
    input_table: str,
    output_table: str,
    spec: ChangeSpec,
    storage: SharedPath | None = None,
    buckets: int | None = None,
) -> None:
    """Upsert the change log ``input_table`` into the catalog table ``output_table``.

    A missing table is created, and published only after it passes the post-load checks. In an
    existing table, each key in the change log is overwritten or inserted; transactional formats
    use their native MERGE. If no row has a key, raises ``EmptyInputError`` and writes nothing.

    A table created with ``buckets`` stays bucketed, so later merges shuffle only the change log.
    A partitioned table takes its partition columns from the change log, and only the partitions
    that lose or gain a row are rewritten.
    """
    changes_df = spark.table(input_table)
    if changes_df.filter(spec.has_key()).isEmpty():
        raise EmptyInputError(
            f"{input_table} has no rows with a key; {output_table} is left as it is"
        )
    latest_df = current_state(changes_df, spec)
    target = CatalogTable(spark, output_table, storage)
    if not target.exists():
        bucket_spec = BucketSpec(buckets, spec.keys) if buckets else None
        target.create(
            latest_df,
            bucket_spec,
            audit=lambda staged_df: assert_matches_rebuild(changes_df, staged_df, spec),
        )
    elif not target.is_parquet():
        target.merge_in_place(latest_df, spec.keys)
    elif target.partition_columns():
        _merge_into_partitions(target, stash(latest_df, "latest"), spec.keys)
    else:
        target.replace(_merged(target, latest_df, spec.keys))
    log.info("%s is up to date with %s", output_table, input_table)


def _merged(
    target: CatalogTable, latest_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    bucket_spec = target.buckets()
    if bucket_spec and bucket_spec.columns == keys:
        # Repartition the changes to match the buckets so that existing rows are not shuffled.
        bucketed_df = bucket_spec.arrange(latest_df)
        return upsert_overwrite(target.read(), bucketed_df, keys, max_broadcast_bytes=0)
    merged_df = upsert_overwrite(target.read(), stash(latest_df, "latest"), keys)
    return bucket_spec.arrange(merged_df) if bucket_spec else merged_df


def _merge_into_partitions(
    target: CatalogTable, latest_df: DataFrame, keys: tuple[str, ...]
) -> None:
    if target.buckets():
        raise ValueError(
            f"{target.name} has both partitions and buckets, which is not supported"
        )
    target.finish_replacing()
    existing_df = target.read()
    partition_values = target.partition_values().alias("values")
    key_partitions_df = existing_df.select(*keys, partition_values)
    matched_df = reference_lookup(
        key_partitions_df, latest_df.select(*keys), keys, "left_semi"
    )
    incoming_df = latest_df.select(
        *[col(c.name).cast(c.dataType) for c in existing_df.schema]
    )
    incoming_counts = dict(
        collect_partition_rows(incoming_df.groupBy(partition_values).count())
    )
    affected_partitions = {
        *incoming_counts,
        *(
            row[0]
            for row in collect_partition_rows(matched_df.select("values").distinct())
        ),
    }

    # Filtering only on partition columns prunes the other partitions before file listing.
    affected_df = existing_df.filter(target.in_partitions(affected_partitions))
    existing_stats = partition_stats(target, affected_df)
    bytes_per_row = FileStats.of(list_scanned_files(latest_df)).total_bytes / sum(
        incoming_counts.values()
    )
    incoming_bytes = {
        part: round(incoming_counts.get(part, 0) * bytes_per_row)
        for part in affected_partitions
    }
    file_counts = {
        part: estimate_num_partitions(
            incoming_bytes[part] + existing_stats[part].total_bytes
        )
        for part in affected_partitions
    }
    target.replace_partitions(
        upsert_overwrite(affected_df, incoming_df, keys), file_counts
    )


def assert_matches_rebuild(
    changes_df: DataFrame, curated_df: DataFrame, spec: ChangeSpec
) -> None:
    """Raise ``ChecksFailedError`` unless post-load checks pass and a rebuild gives the same rows."""
    rebuild_check_df = change_counts(
        curated_df, current_state(changes_df, spec)
    ).select(
        lit("second_run_equal").alias("check_name"),
        (col("rows_added") + col("rows_removed")).alias("violation_count"),
    )
    checks = collect_control_rows(
        union_all([post_load_checks(changes_df, curated_df, spec), rebuild_check_df]),
        "checks",
    )
    if violations := {
        row.check_name: row.violation_count for row in checks if row.violation_count
    }:
        raise ChecksFailedError(
            f"The curated table fails its checks: {violations}", list(violations)
        )


def upsert_latest(
    changes_df: DataFrame,
    target: FolderTable,
    null_key_table: FolderTable,
    spec: ChangeSpec,
    load_id: str,
) -> None:
    """Upsert ``changes_df`` into ``target``, keeping only the latest row per key.

    Existing and incoming rows without a key are first appended to ``null_key_table``.
    """
    null_key_table.append(
        union_all([target.read(), changes_df]).filter(~spec.has_key()), load_id
    )
    target.update(
        lambda existing_df: upsert_newest(
            existing_df, changes_df, spec.keys, spec.order
        )
    )


def check_merge_idempotency(
    changes_df: DataFrame, target: FolderTable, spec: ChangeSpec, num_runs: int = 2
) -> DataFrame:
    """Run the overwriting upsert ``num_runs`` times and report how each run changed the table.

    The merge is idempotent if no run after the first adds or removes a row.
    """
    latest_df = stash(current_state(changes_df, spec), "latest")
    reports = []
    for run_no in range(1, num_runs + 1):
        before_df = target.read()
        target.update(
            lambda existing_df: upsert_overwrite(existing_df, latest_df, spec.keys)
        )
        change_counts_df = change_counts(before_df, target.read())
        reports.append(change_counts_df.select(lit(run_no).alias("run_no"), "*"))
    return union_all(reports)
