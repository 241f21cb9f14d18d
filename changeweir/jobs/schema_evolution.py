"""Load CSV drops into a raw table whose schema can evolve only by adding approved columns."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

from pyspark.sql.functions import isnotnull, isnull, lit
from pyspark.sql.types import StringType, StructField, StructType

from changeweir.frames import (
    to_struct_type,
    cached,
    collect_control_rows,
    create_dataframe,
    union_all,
)
from changeweir.jobs.csv_ingest import DROP_DATE
from changeweir.operators.layout import rebalance_by_size
from changeweir.sources import csv_records
from changeweir.sources.day_folders import DatePartitionFolders
from changeweir.sources.named_table import open_table
from changeweir.sources.paths import SharedPath
from changeweir.sources.tables import FolderTable

log = logging.getLogger(__name__)


class SchemaEvolutionLoader:
    """Load CSV files matching ``schema``, plus any trailing ``approved`` columns, into ``folder``.

    ``schema_changes`` records the date each column was added to the raw table. Existing files are
    not rewritten, so their rows read as null in new columns. ``refused_files`` lists files rejected
    for an invalid header, and ``bad_lines`` holds the malformed lines of accepted files.
    """

    def __init__(
        self,
        folder: SharedPath,
        schema: StructType | str,
        approved: Sequence[str],
        namespace: str | None = None,
    ):
        self._folder, self._namespace = folder, namespace
        self._schema = to_struct_type(schema)
        self._approved = set(approved)
        date_ddl = f"{DROP_DATE} date"
        path_ddl = "file_path string"
        self.schema_changes = FolderTable(
            folder / "schema_changes", f"{date_ddl}, column_name string"
        )
        self.refused_files = FolderTable(
            folder / "refused_files", f"{date_ddl}, {path_ddl}, header string"
        )
        self.bad_lines = FolderTable(
            folder / "bad_lines",
            f"{date_ddl}, {path_ddl}, line_text string, problem string",
        )

    def raw(self) -> FolderTable:
        """Return the raw table with its current schema, including all added columns."""
        added_cols = [
            name
            for _, name in sorted(
                collect_control_rows(self.schema_changes.read(), "columns")
            )
        ]
        schema_ddl = f"{DROP_DATE} date, {self._widened(added_cols).toDDL()}"
        return open_table(self._folder / "raw", schema_ddl, self._namespace)

    def load_all(self, landing: DatePartitionFolders) -> list[date]:
        """Load all new date partitions in ascending order and return the dates loaded."""
        return [day for day in landing.days() if self.load(landing, day)]

    def load(self, landing: DatePartitionFolders, day: date) -> bool:
        """Append the valid records from a day's accepted files. Return False if there is nothing to add.

        The raw table is written last, so an interrupted load is retried on the next run.
        """
        if FolderTable(self._folder / "raw", self._schema).has_load(day):
            return False
        spark = self._folder.spark
        paths_by_extra_cols = self._accepted_files(landing.folder(day), day)
        if not paths_by_extra_cols:
            return False
        for column in sorted(set().union(*paths_by_extra_cols)):
            if self.schema_changes.append_rows([(day, column)], load_id=column):
                log.warning("From %s on, the raw table has the column %s", day, column)
        raw_table = self.raw()
        records = union_all(
            csv_records.read_files(spark, paths, self._widened(extra_cols))
            for extra_cols, paths in paths_by_extra_cols.items()
        )
        with cached(records.withColumn(DROP_DATE, lit(day))) as records:
            self.bad_lines.append(
                rebalance_by_size(records.filter(isnotnull("problem"))), day
            )
            valid_df = union_all(
                [
                    create_dataframe(spark, [], raw_table.schema),
                    records.filter(isnull("problem")),
                ]
            )
            return raw_table.append(rebalance_by_size(valid_df), day)

    def _accepted_files(
        self, folder: SharedPath, day: date
    ) -> dict[tuple[str, ...], list[str]]:
        """Return accepted file paths grouped by their extra columns, and record rejected files."""
        header = csv_records.expected_header(self._schema)
        files_df = csv_records.summarise_files(folder.spark, [folder], header)
        accepted, rejected = defaultdict(list), []
        for path, first_line in collect_control_rows(
            files_df.select("file_path", "first_line"), "files"
        ):
            header_cols = (first_line or "").split(",")
            base_cols = header_cols[: len(self._schema)]
            extra_cols = header_cols[len(self._schema) :]
            if base_cols == self._schema.names and len(
                self._approved & set(extra_cols)
            ) == len(extra_cols):
                accepted[tuple(extra_cols)].append(unquote(path))
            else:
                log.error("%s is refused for its header: %s", path, first_line)
                rejected.append((day, path, first_line))
        if rejected:
            self.refused_files.append_rows(rejected, day)
        return accepted

    def _widened(self, extra_cols: Sequence[str]) -> StructType:
        return StructType(
            [*self._schema, *[StructField(name, StringType()) for name in extra_cols]]
        )
