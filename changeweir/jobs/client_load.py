"""Daily load of client extracts into a date-partitioned table."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lag, lit, struct, when
from pyspark.sql.types import StructType

from changeweir import client
from changeweir.frames import to_struct_type, union_all
from changeweir.functions.counts import total
from changeweir.functions.rows import all_not_null, first_matching_label
from changeweir.functions.times import timestamp_ntz_literal
from changeweir.operators.latest import max_row_by, latest_per_key
from changeweir.operators.lookup import reference_lookup
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import PartitionedTable

log = logging.getLogger(__name__)

FOLDER_COLUMN = "date"
MAX_CONCURRENT_RUNS = 3


def _utc_now() -> datetime:
    return datetime.now(timezone.utc).replace(tzinfo=None)


@dataclass(frozen=True)
class ClientRun:
    """Metadata for one scheduled run of the load. ``started_at`` is in UTC."""

    run_date: date
    run_id: str
    environment: str
    started_at: datetime = field(default_factory=_utc_now)

    def __str__(self) -> str:
        return f"Run {self.run_id} for {self.run_date} in {self.environment}"


@dataclass(frozen=True)
class RunCounts:
    """Row counts for a run's source folder and for the whole target table after the run."""

    source_count: int
    target_total_count: int


def client_table(
    path: SharedPath, extract_schema: StructType | str = client.EXTRACT_SCHEMA
) -> PartitionedTable:
    """Return the client table at ``path`` for any extract schema that includes a client id.

    The table is created on its first load.
    """
    extract_struct, (date_field, *run_fields) = to_struct_type(
        extract_schema
    ), to_struct_type(client.INGESTION_METADATA_SCHEMA)
    data_fields = [column for column in extract_struct if column.name != client.KEY]
    return PartitionedTable(
        path,
        StructType([extract_struct[client.KEY], date_field, *data_fields, *run_fields]),
        date_field.name,
    )


def load_clients(
    landing: DatePartitionFolders, table: PartitionedTable, run: ClientRun
) -> RunCounts | None:
    """Upsert the run date's extract by client and date. Return None if there is no extract.

    A missing extract is not an error. For each client, the row from the most recently started run
    wins, regardless of the record's age. Retries are therefore idempotent, and runs may overlap or
    finish out of order with the same result. Only the run date's partition is read and rewritten.
    Rows with a null client id are dropped.
    """
    extract_df = _read_extract_with_metadata(landing, table, run)
    if extract_df is None:
        return None
    incoming_df = extract_df.filter(all_not_null(client.KEY)).withColumn(
        "_incoming", lit(True)
    )
    record_order = [name for name in client.RECORD_ORDER if name in table.schema.names]
    order_columns = ["ingestion_ts", "run_id", "_incoming", *record_order]
    table.update_partition(
        run.run_date,
        lambda existing_df: latest_per_key(
            union_all([existing_df, incoming_df]), [client.KEY], order_columns
        ),
    )
    combined_df = union_all(
        [
            extract_df.select(lit(1).alias("source")),
            table.read().select(client.INGESTION_DATE_COLUMN),
        ]
    )
    counts = RunCounts(
        *combined_df.agg(count("source"), count(client.INGESTION_DATE_COLUMN)).first()
    )
    log.info("%s is done: %s", run, counts)
    return counts


def reload_clients(
    landing: DatePartitionFolders, table: PartitionedTable, run: ClientRun
) -> bool:
    """Overwrite the run date's partition with its extract as is. Return False if it has no rows."""
    extract_df = _read_extract_with_metadata(landing, table, run)
    return extract_df is not None and bool(table.overwrite_partitions(extract_df))


def _read_extract_with_metadata(
    landing: DatePartitionFolders, table: PartitionedTable, run: ClientRun
) -> DataFrame | None:
    """Read the run date's extract and add the ingestion metadata columns.

    Returns None only if the folder is missing; an unreadable folder raises an error.
    """
    folder = landing.folder(run.run_date)
    if not folder.exists():
        log.info("%s has no files to load", run)
        return None
    metadata_columns = {
        client.INGESTION_DATE_COLUMN: lit(run.run_date),
        "ingestion_ts": timestamp_ntz_literal(run.started_at),
        "run_id": lit(run.run_id),
    }
    source_schema = StructType(
        [column for column in table.schema if column.name not in metadata_columns]
    )
    return (
        folder.spark.read.schema(source_schema)
        .parquet(str(folder))
        .withColumns(metadata_columns)
    )


def reconcile_runs(extracts_df: DataFrame, runs_df: DataFrame) -> DataFrame:
    """Compute each run's source, inserted and updated row counts, and the table size after it.

    ``extracts_df`` holds the source rows by file_date and revision; ``runs_df`` has run_id,
    run_date, revision and started_at. The counts are derived only from these inputs, in one pass
    for all runs, so they are an independent check on the counts that ``load_clients`` logs.
    """
    client_counts_df = extracts_df.groupBy(
        col("file_date").alias("run_date"), "revision", client.KEY
    ).agg(count("*").alias("rows"))
    run_order = struct("started_at", "run_id")
    is_first_run = run_order == F.min(run_order).over(
        Window.partitionBy("run_date", client.KEY)
    )
    loaded_df = reference_lookup(
        client_counts_df, runs_df, ["run_date", "revision"]
    ).withColumn("is_insert", when(all_not_null(client.KEY), is_first_run))
    run_counts_df = (
        union_all([loaded_df, runs_df])
        .groupBy("run_id", "run_date", "started_at")
        .agg(
            total("rows").alias("source_count"),
            count_if("is_insert").alias("inserted_count"),
            count_if(~col("is_insert")).alias("updated_count"),
        )
    )
    cumulative_window = Window.orderBy("started_at", "run_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    has_source = col("source_count") > 0
    status_conditions = {
        "no_source": ~has_source,
        "created": count_if(has_source).over(cumulative_window) == 1,
    }
    return run_counts_df.select(
        "run_id",
        "run_date",
        first_matching_label(status_conditions, otherwise="merged").alias("status"),
        "source_count",
        "inserted_count",
        "updated_count",
        F.sum("inserted_count").over(cumulative_window).alias("target_total_count"),
    )


def compare_revisions(extracts_df: DataFrame) -> DataFrame:
    """Compare the clients in each revision of a daily extract with the previous revision.

    ``omitted_clients`` counts those missing from the newer revision: an upsert keeps them, while
    a reload removes them.
    """
    key_columns = ["file_date", client.KEY, "revision"]
    revisions_df = (
        extracts_df.select("file_date", "revision")
        .distinct()
        .withColumn("previous", lag("revision").over(_revision_window("file_date")))
    )
    records_df = (
        extracts_df.filter(all_not_null(client.KEY))
        .groupBy(*key_columns)
        .agg(max_row_by(extracts_df, key_columns, client.RECORD_ORDER).alias("record"))
    )
    last_seen = lag(struct("revision", "record")).over(
        _revision_window("file_date", client.KEY)
    )
    match_counts_df = (
        records_df.withColumn("last_seen", last_seen)
        .groupBy(
            "file_date",
            "revision",
            col("last_seen.revision").alias("seen_in"),
            (col("last_seen.record") == col("record")).alias("is_same"),
        )
        .count()
    )
    in_previous_revision = col("seen_in") == col("previous")
    is_same = col("is_same")
    counts_df = (
        revisions_df.join(match_counts_df, ["file_date", "revision"], "left")
        .groupBy(*revisions_df.columns)
        .agg(
            total("count").alias("clients"),
            total("count", where=in_previous_revision & ~is_same).alias(
                "changed_clients"
            ),
            total("count", where=in_previous_revision & is_same).alias(
                "unchanged_clients"
            ),
        )
    )
    retained_count = col("changed_clients") + col("unchanged_clients")
    return counts_df.select(
        "file_date",
        "revision",
        col("previous").alias("previous_revision"),
        (col("clients") - retained_count).alias("added_clients"),
        (lag("clients").over(_revision_window("file_date")) - retained_count).alias(
            "omitted_clients"
        ),
        "changed_clients",
        "unchanged_clients",
    ).filter(all_not_null("previous_revision"))


def _revision_window(*partition_columns: str) -> WindowSpec:
    """Return a window ordered by revision. Assumes one row per revision in each partition."""
    return Window.partitionBy(*partition_columns).orderBy("revision")
