"""Date-partitioned landing zones, where an upstream system writes one directory per day."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

from changeweir.sources.paths import SharedPath


@dataclass(frozen=True)
class DatePartitionFolders:
    """Hive-style date partition directories of the form ``<root>/<column>=<yyyy-MM-dd>``."""

    root: SharedPath
    column: str

    def folder(self, partition_date: date) -> SharedPath:
        return self.root / f"{self.column}={partition_date.isoformat()}"

    def days(self) -> list[date]:
        """List the existing partition dates in ascending order."""
        prefix = f"{self.column}="
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in self.root.names(prefix)
        ]

    def day_of(self, path_column: str) -> Column:
        """Extract the partition date from a file path column."""
        path_suffix = substring_index(path_column, f"/{self.column}=", -1)
        return substring_index(path_suffix, "/", 1).cast("date")
