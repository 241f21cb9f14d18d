"""Parquet tables with atomic writes that are safe to retry.

Every write is staged in a hidden folder and published with a single rename. Published files are
immutable, so a DataFrame keeps reflecting the snapshot it was read from, and a job can read the
table that it is rewriting. The file system must support atomic folder renames.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from copy import copy
from dataclasses import dataclass, field
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from changeweir.errors import WriteConflictError
from changeweir.frames import to_struct_type, create_dataframe
from changeweir.sources.paths import (
    PublishedPath,
    SharedPath,
    StagingPath,
    list_data_files,
)

Transform = Callable[[DataFrame], DataFrame]
Audit = Callable[[DataFrame], None]
FileOptions = Mapping[str, str]

MAX_UPDATE_ATTEMPTS = 10

LOAD_PREFIX = "load="
VERSION_PREFIX = "version="

_METADATA_FILE = "_note.json"
# Holds an empty marker file per replaced load, so its id stays claimed after its folder is deleted.
_CLAIM_MARKER = "_taken"


def _load_folder(load_id: object) -> str:
    return LOAD_PREFIX + quote(str(load_id), safe="")


def version_number(folder: str) -> int:
    """Parse the version number from the end of a version folder's name."""
    return int(folder.rpartition(VERSION_PREFIX)[2])


def _conform_to_schema(
    df: DataFrame, schema: StructType, *extra_columns: Column
) -> DataFrame:
    """Select and cast the columns of ``df`` to match ``schema``, then add ``extra_columns``."""
    if not extra_columns and df.schema.toNullable() == schema:
        return df
    return df.select(
        *[col(column.name).cast(column.dataType) for column in schema], *extra_columns
    )


@dataclass(frozen=True)
class Snapshot:
    """The state of a ``FolderTable`` at a point in time.

    ``current`` maps the names of the active folders to their paths, and ``replaced`` maps each
    superseded folder to the time it was replaced. ``properties`` holds metadata set by writers.
    """

    version: int
    current: Mapping[str, SharedPath]
    replaced: Mapping[str, float] = field(default_factory=dict)
    properties: Mapping[str, object] = field(default_factory=dict)

    @property
    def next_version(self) -> str:
        """The name of the target folder for a rewrite of this snapshot."""
        return f"{VERSION_PREFIX}{self.version + 1}"

    def only(self, folders: Iterable[str]) -> Snapshot:
        """Return a snapshot restricted to ``folders``, for a partial read or rewrite."""
        current = {name: self.current[name] for name in folders}
        return Snapshot(self.version, current, self.replaced, self.properties)


class FolderTable:
    """A table with exactly-once appends by load id and folder-level rewrites.

    ``load=<id>`` holds an appended load, and ``version=<n>`` a rewrite of whole folders. The latest
    version's metadata file lists the replaced folders; all other folders make up the table.

    ``file_options`` are passed to the Parquet writer and are not needed for reading.
    """

    def __init__(
        self,
        path: SharedPath,
        schema: StructType | str,
        file_options: FileOptions | None = None,
    ):
        self.spark = path.spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        self.file_options = dict(file_options or {})
        self.published: dict[str, PublishedPath] = {}

    @classmethod
    def existing(cls, path: SharedPath) -> FolderTable:
        """Open the table at ``path`` with the merged schema of its files."""
        table = FolderTable(path, StructType())
        snapshot = table.snapshot()
        if not snapshot.current:
            raise FileNotFoundError(f"No table at {path}")
        return table.with_stored_columns(snapshot)

    def with_stored_columns(self, snapshot: Snapshot) -> FolderTable:
        """Return this table with its schema extended by any extra columns in the snapshot."""
        if not snapshot.current:
            return self
        reader = self.spark.read.options(recursiveFileLookup=True, mergeSchema=True)
        stored_schema = reader.parquet(*map(str, snapshot.current.values())).schema
        extra_fields = [
            column for column in stored_schema if column.name not in self.schema.names
        ]
        return (
            self.with_schema(StructType([*self.schema, *extra_fields]))
            if extra_fields
            else self
        )

    def with_schema(self, schema: StructType | str) -> FolderTable:
        """Return a copy of this table with ``schema``. Columns missing from a file read as null."""
        table = copy(self)
        table.schema = to_struct_type(schema).toNullable()
        return table

    def snapshot(self) -> Snapshot:
        names = [
            name
            for name in self.path.names()
            if name.startswith((LOAD_PREFIX, VERSION_PREFIX))
        ]
        version = max(
            (version_number(n) for n in names if n.startswith(VERSION_PREFIX)),
            default=0,
        )
        metadata_file = self.path / f"{VERSION_PREFIX}{version}" / _METADATA_FILE
        metadata = (
            json.loads(metadata_file.read_text())
            if version and metadata_file.exists()
            else {}
        )
        replaced_at = metadata.get("replaced", {})
        properties = metadata.get("properties", {})
        replaced = {name: replaced_at[name] for name in names if name in replaced_at}
        current = {name: self.path / name for name in names if name not in replaced}
        if "adopted" in properties and f"{VERSION_PREFIX}1" in current:
            current[f"{VERSION_PREFIX}1"] = SharedPath(
                self.spark, properties["adopted"]
            )
        return Snapshot(version, current, replaced, properties)

    def exists(self) -> bool:
        return bool(self.snapshot().current)

    def has_load(self, load_id: object) -> bool:
        folder = _load_folder(load_id)
        return (self.path / folder).exists() or (
            self.path / _CLAIM_MARKER / folder
        ).exists()

    def read(self, snapshot: Snapshot | None = None) -> DataFrame:
        """Read the table, returning an empty DataFrame if nothing has been written yet."""
        return self._scan(list((snapshot or self.snapshot()).current.values()))

    def read_loads(self, load_ids: Iterable[object]) -> DataFrame:
        """Read the given loads without scanning the rest of the table."""
        return self._scan(
            [path for path in map(self.load_path, set(load_ids)) if path.exists()]
        )

    def load_path(self, load_id: object) -> SharedPath:
        return self.path / _load_folder(load_id)

    def loads_pattern(self) -> SharedPath:
        """Return a glob for the appended loads. A stream reading it is unaffected by rewrites."""
        return self.path / f"{LOAD_PREFIX}*"

    def files(self, snapshot: Snapshot | None = None) -> DataFrame:
        """List the ``file_path`` and ``size_bytes`` of the table's data files."""
        return list_data_files(
            self.spark, list((snapshot or self.snapshot()).current.values())
        )

    def superseded(self) -> list[str]:
        """List the replaced folders. Streams may still need them; see ``retention``."""
        return [str(self.path / name) for name in sorted(self.snapshot().replaced)]

    def adopt(self, source_path: SharedPath) -> None:
        """Create a new table from external Parquet files without copying them.

        The files are treated as read-only and must not change until the table has been rewritten.
        """
        base_snapshot = self.snapshot()
        if base_snapshot.current:
            raise FileExistsError(f"There is already a table at {self.path}")
        with StagingPath(self.path) as staging:
            self.publish_version(
                staging, base_snapshot, properties={"adopted": source_path.qualified()}
            )

    def append(
        self, df: DataFrame, load_id: object = None, audit: Audit | None = None
    ) -> bool:
        """Append ``df`` as one load. Return False without writing if the load already exists.

        A load without an id is always treated as new. ``audit`` receives the staged rows before
        they are published and can abort the load by raising.
        """
        load_id = uuid4().hex if load_id is None else load_id
        with StagingPath(self.path) as staging:
            if not self.has_load(load_id):
                self.stage(df, staging, audit)
            return bool(self.publish_loads(staging, {load_id: None}))

    def append_rows(self, rows: Iterable[Sequence], load_id: object = None) -> bool:
        """Append a small number of metadata rows as a single file. See ``append``."""
        return self.append(
            create_dataframe(self.spark, rows, self.schema).coalesce(1), load_id
        )

    def append_each(self, df: DataFrame, load_id: Column) -> list[str]:
        """Append multiple loads in one Spark job and return the ids of the new ones.

        ``load_id`` assigns each row to a load. Each load is published separately and atomically,
        with a file count that scales with its size.
        """
        with StagingPath(self.path) as staging:
            load_df = _conform_to_schema(
                df, self.schema, load_id.cast("string").alias("load")
            )
            writer = load_df.hint("rebalance", "load").write.options(
                **self.file_options
            )
            writer.partitionBy("load").parquet(str(staging))
            subfolders = {
                unquote(name.removeprefix(LOAD_PREFIX)): name
                for name in staging.names(LOAD_PREFIX)
            }
            return self.publish_loads(staging, subfolders)

    def replace(
        self,
        df: DataFrame,
        base_snapshot: Snapshot | None = None,
        audit: Audit | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Replace the contents of ``base_snapshot`` (by default the whole table) with ``df``.

        Loads appended after the snapshot are preserved. Raises ``WriteConflictError`` if the table
        has been rewritten since the snapshot.
        """
        base_snapshot = base_snapshot or self.snapshot()
        with StagingPath(self.path) as staging:
            self.stage(df, staging, audit)
            self.publish_version(staging, base_snapshot, properties=properties)

    def update(self, transform: Transform) -> None:
        """Replace the table with ``transform(table)``, retrying on write conflicts."""
        self.retrying(
            lambda snapshot: self.replace(transform(self.read(snapshot)), snapshot)
        )

    def retrying(self, rewrite: Callable[[Snapshot], None]) -> None:
        """Call ``rewrite`` with a fresh snapshot, retrying on write conflicts."""
        for attempt in range(1, MAX_UPDATE_ATTEMPTS + 1):
            try:
                return rewrite(self.snapshot())
            except WriteConflictError:
                if attempt == MAX_UPDATE_ATTEMPTS:
                    raise

    def stage(
        self, df: DataFrame, staging: StagingPath, audit: Audit | None = None
    ) -> None:
        """Write ``df`` to a staging path using the table's schema, one file per partition."""
        writer = _conform_to_schema(df, self.schema).write.options(**self.file_options)
        writer.option("maxRecordsPerFile", 0).parquet(str(staging))
        if audit:
            audit(self.read_staged(staging))

    def read_staged(self, staging: StagingPath) -> DataFrame:
        return self._scan([staging / "*.parquet"])

    def publish_loads(
        self, staging: StagingPath, subfolders: Mapping[object, str | None]
    ) -> list:
        """Publish staged data as loads and return the ids of the new ones.

        ``subfolders`` maps each load id to its subfolder, or to None for the whole staging path.
        """
        return [
            load_id
            for load_id, part in subfolders.items()
            if not self.has_load(load_id)
            and self._publish(staging, _load_folder(load_id), part)
        ]

    def publish_version(
        self,
        staging: StagingPath,
        base_snapshot: Snapshot,
        part: str | None = None,
        properties: Mapping[str, object] | None = None,
    ) -> None:
        """Replace the folders of ``base_snapshot`` with the staged files, or those in ``part``."""
        metadata = {
            "replaced": {
                **base_snapshot.replaced,
                **dict.fromkeys(base_snapshot.current, time.time()),
            },
            "properties": {**base_snapshot.properties, **(properties or {})},
        }
        if any(metadata.values()):
            ((staging / part if part else staging) / _METADATA_FILE).write_text(
                json.dumps(metadata)
            )
        for name in base_snapshot.current:
            if name.startswith(LOAD_PREFIX):
                (self.path / _CLAIM_MARKER / name).touch()
        # Retention may have deleted the next version, so a successful rename can hide a conflict.
        is_latest = self.snapshot().version == base_snapshot.version
        if not (is_latest and self._publish(staging, base_snapshot.next_version, part)):
            raise WriteConflictError(
                f"{self.path} has moved on from version {base_snapshot.version}"
            )

    def _publish(self, staging: StagingPath, folder: str, part: str | None) -> bool:
        if published := staging.publish_as(self.path / folder, part):
            self.published[folder] = published
        return published is not None

    def _scan(self, paths: Sequence[SharedPath]) -> DataFrame:
        if not paths:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(str, paths))


class PartitionedTable:
    """A table partitioned by one non-null date or numeric column and versioned per partition.

    Write cost scales with the affected partitions, and writers to different partitions never block
    each other. Filters on the partition column get standard partition pruning.
    """

    def __init__(self, path: SharedPath, schema: StructType | str, column: str):
        self.spark = path.spark
        self.path = path
        self.schema = to_struct_type(schema).toNullable()
        self.column = column

    @classmethod
    def existing(cls, path: SharedPath) -> PartitionedTable:
        """Open the table at ``path``, inferring the schema from its files and partition folders."""
        folders = path.matching(f"*=*/{VERSION_PREFIX}*")
        if not folders:
            raise FileNotFoundError(f"No partitioned table at {path}")
        column = folders[0].partition("=")[0]
        partition_paths = cls(path, StructType(), column).partitions()
        df = path.spark.read.option("basePath", str(path)).parquet(*partition_paths)
        return cls(path, df.drop(VERSION_PREFIX.rstrip("=")).schema, column)

    def partitions(self) -> list[str]:
        """Return the path of the latest version of each partition."""
        versions = sorted(
            self.path.matching(f"{self.column}=*/{VERSION_PREFIX}*"), key=version_number
        )
        latest_versions = {folder.partition("/")[0]: folder for folder in versions}
        return [str(self.path / folder) for folder in sorted(latest_versions.values())]

    def read(self) -> DataFrame:
        folders = self.partitions()
        if not folders:
            return create_dataframe(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", str(self.path))
        return reader.parquet(*folders).select(*self.schema.names)

    def read_partition(self, value: object) -> DataFrame:
        """Read one partition without listing the others."""
        return self._with_value(self._partition(f"{self.column}={value}").read(), value)

    def overwrite_partitions(
        self, df: DataFrame, also: Iterable[object] = (), skip_rebalance: bool = False
    ) -> list[str]:
        """Overwrite the partitions present in ``df`` and return their values as strings.

        Partitions in ``also`` are overwritten even if that leaves them empty. A partition's file
        count scales with its size; with ``skip_rebalance``, each task with rows for it writes one.
        """
        output_df = _conform_to_schema(df, self.schema)
        output_df = (
            output_df if skip_rebalance else output_df.hint("rebalance", self.column)
        )
        with StagingPath(self.path) as staging:
            output_df.write.partitionBy(self.column).parquet(str(staging))
            for value in also:
                staging.make_folder(f"{self.column}={value}")
            names = staging.names(f"{self.column}=")
            for name in names:
                partition = self._partition(name)
                partition.publish_version(staging, partition.snapshot(), part=name)
        return [name.partition("=")[2] for name in names]

    def update_partition(self, value: object, transform: Transform) -> None:
        """Replace one partition with ``transform(partition)``, retrying on write conflicts."""
        partition = self._partition(f"{self.column}={value}")
        partition.update(lambda df: transform(self._with_value(df, value)))

    def _partition(self, folder: str) -> FolderTable:
        data_schema = StructType(
            [column for column in self.schema if column.name != self.column]
        )
        return FolderTable(self.path / folder, data_schema)

    def _with_value(self, df: DataFrame, value: object) -> DataFrame:
        partition_value = lit(str(value)).cast(self.schema[self.column].dataType)
        return df.withColumn(self.column, partition_value).select(*self.schema.names)
