"""Ingest daily CSV drops, either fail-fast one day at a time or permissively with a quarantine."""

from __future__ import annotations

import logging
import re
from collections.abc import Iterable, Sequence
from datetime import date

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    isnull,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import StructType

from changeweir.errors import (
    ChecksFailedError,
    DataValidationError,
    EmptyInputError,
    MalformedInputError,
)
from changeweir.frames import to_struct_type, cached, run_concurrently
from changeweir.functions.rows import first_matching_label
from changeweir.operators.layout import resize_partitions
from changeweir.operators.preflight import READY, csv_drop_readiness
from changeweir.operators.rules import Rule
from changeweir.plans.sizing import (
    DEFAULT_NUM_FILES,
    TARGET_BYTES,
    estimate_num_partitions,
)
from changeweir.sources import csv_records
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.latest_table import LatestTable
from changeweir.sources.named_table import open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)

DROP_DATE = "drop_date"
BAD_LINE_SCHEMA = (
    "drop_date date, file_name string, line_no bigint, line_text string, problem string"
)

_MALFORMED = "Malformed record in "

# This much CSV text compresses to roughly one Parquet file of the target size.
TEXT_BYTES_PER_FILE = 5 * TARGET_BYTES


def raw_table(
    path: SharedPath, schema: StructType | str, namespace: str | None = None
) -> FolderTable:
    """Open the raw table, which has the columns of ``schema`` plus the drop date."""
    return open_table(
        path, f"{DROP_DATE} date, {to_struct_type(schema).toDDL()}", namespace
    )


def quarantine_table(
    path: SharedPath, schema: StructType | str, namespace: str | None = None
) -> FolderTable:
    """Open the table for records ``curate_drops`` rejects, with their parsed fields and reason."""
    error_columns_ddl = "file_name string, line_text string, reason string"
    return open_table(
        path,
        f"{DROP_DATE} date, {to_struct_type(schema).toDDL()}, {error_columns_ddl}",
        namespace,
    )


def assert_drop_ready(
    landing: DatePartitionFolders, day: date, schema: StructType | str
) -> None:
    """Raise ``ChecksFailedError`` unless the day's files exist with a valid header and records."""
    folder, status = landing.folder(day), "no_files"
    if folder.exists():
        file_summary_df = csv_records.summarise_files(
            folder.spark, [folder], csv_records.expected_header(schema)
        )
        status = (
            csv_drop_readiness(file_summary_df.withColumn(DROP_DATE, lit(day)), [day])
            .first()
            .status
        )
    if status != READY:
        raise ChecksFailedError(f"The drop of {day} is not ready: {status}", [status])


def load_drop(
    landing: DatePartitionFolders,
    day: date,
    schema: StructType | str,
    raw: FolderTable,
    files: int | None = DEFAULT_NUM_FILES,
) -> bool:
    """Atomically append one day's files to ``raw``. Return False if the day is already loaded.

    Raises ``MalformedInputError`` as soon as a task hits a malformed record, and
    ``EmptyInputError`` if there are no records. The CSV is parsed once. ``files`` sets the number
    of output files; if None, it is estimated from the input size. The data is shuffled only if it
    has fewer input partitions than output files.
    """
    if raw.has_load(day):
        return False
    folder = landing.folder(day)
    if not folder.exists():
        raise EmptyInputError(f"No files have come for {day}")
    records_df = csv_records.read_files(raw.spark, [folder], schema)
    if records_df.isEmpty():
        raise EmptyInputError(f"The files of {day} hold no record")
    error_message = concat(lit(_MALFORMED), "file_name", lit(": "), "problem")
    # Validate in a projection: a filter would be pushed below the parsing and re-parse every field.
    drop_date_or_error = when(isnull("problem"), day).otherwise(
        raise_error(error_message)
    )
    files = files or estimate_num_partitions(folder.size(), TEXT_BYTES_PER_FILE)
    try:
        return raw.append(
            resize_partitions(
                records_df.withColumn(DROP_DATE, drop_date_or_error), files
            ),
            day,
        )
    except (PySparkException, Py4JJavaError) as error:
        if match := re.search(rf"{_MALFORMED}.*?: \w+", str(error)):
            raise MalformedInputError(match.group()) from error
        raise


def load_drops(
    landing: DatePartitionFolders,
    schema: StructType | str,
    raw: FolderTable,
    files: int | None = DEFAULT_NUM_FILES,
) -> dict[date, DataValidationError]:
    """Run ``load_drop`` for every day that has a folder. Return the validation errors by day."""

    def try_load_drop(day: date) -> DataValidationError | None:
        try:
            load_drop(landing, day, schema, raw, files)
        except DataValidationError as error:
            log.error("The drop of %s was not loaded: %s", day, error)
            return error
        return None

    days = landing.days()
    results = run_concurrently(raw.spark, try_load_drop, days)
    return {day: error for day, error in zip(days, results, strict=True) if error}


def load_lines(
    lines_df: DataFrame,
    schema: StructType | str,
    raw: FolderTable,
    quarantine: FolderTable,
    load_id: str,
) -> None:
    """Parse CSV lines, appending well-formed records to ``raw`` and the rest to ``quarantine``."""
    with cached(csv_records.parse_lines(lines_df, schema)) as records_df:
        quarantine.append(records_df.filter(isnotnull("problem")), load_id)
        raw.append(records_df.filter(isnull("problem")), load_id)


def curate_drops(
    landing: DatePartitionFolders,
    schema: StructType | str,
    hard_rules: Sequence[Rule],
    raw: FolderTable,
    quarantine: FolderTable,
    curated: LatestTable,
    days: Iterable[date] | None = None,
) -> list[date]:
    """Load the files of all pending days into ``curated`` in one pass, and return those days.

    Well-formed records go to ``raw``. Malformed lines and records that violate a hard rule go to
    ``quarantine`` with their ``reason``; the rest are merged. ``raw`` is written last and acts as
    the commit marker for a day, so an interrupted day is reprocessed on the next run.
    """
    pending_days = [
        day
        for day in (landing.days() if days is None else days)
        if not raw.has_load(day)
    ]
    folders = [
        folder for folder in map(landing.folder, pending_days) if folder.exists()
    ]
    if not folders:
        return []
    records_df = csv_records.read_files(raw.spark, folders, schema)
    violated_rule = first_matching_label(
        {rule.name: rule.broken() for rule in hard_rules}
    )
    day = col(DROP_DATE)
    validated_df = records_df.withColumns(
        {
            DROP_DATE: landing.day_of("file_path"),
            "reason": coalesce("problem", violated_rule),
        }
    )
    with cached(validated_df.drop("file_path")) as validated_df:
        quarantine.append_each(validated_df.filter(isnotnull("reason")), day)
        curated.merge(validated_df.filter(isnull("reason")))
        raw.append_each(validated_df.filter(isnull("problem")), day)
    return pending_days
