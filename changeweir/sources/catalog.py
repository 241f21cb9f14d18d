"""Tables registered by name in the Spark catalog."""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from itertools import accumulate, takewhile
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    from_json,
    lit,
    nullif,
    pmod,
)
from pyspark.sql.types import StructType

from changeweir.frames import collect_control_rows, create_dataframe
from changeweir.functions.rows import all_of, row_salt
from changeweir.sources.paths import SharedPath, StagingPath
from changeweir.sources.tables import (
    VERSION_PREFIX,
    Audit,
    FolderTable,
    Snapshot,
    version_number,
)

_PARTITION_VALUES_FILE = "_partitions.json"
_IN_CATALOG_MARKER = "_in_catalog"
_TABLE_NAME_FILE = "_name"


def to_sql_literal(value: str | None) -> str:
    """Format a string or None as a Spark SQL literal."""
    if value is None:
        return "NULL"
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def write_table_name(storage: SharedPath, name: str) -> None:
    """Record the table name in its storage directory, for jobs that only receive the path."""
    if not (storage / _TABLE_NAME_FILE).exists():
        with StagingPath(storage) as staging_path:
            staging_path.write_text(name)
            staging_path.publish_as(storage / _TABLE_NAME_FILE)


def read_table_name(storage: SharedPath) -> str | None:
    """Return the table name recorded by ``write_table_name``, or None if there is none."""
    return (
        (storage / _TABLE_NAME_FILE).read_text()
        if (storage / _TABLE_NAME_FILE).exists()
        else None
    )


@dataclass(frozen=True)
class BucketSpec:
    """A bucketing layout that lets a table be joined on ``columns`` without a shuffle."""

    count: int
    columns: tuple[str, ...]

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition to one partition per bucket, so tasks don't write a file for every bucket."""
        return df.repartition(self.count, *self.columns)


class CatalogTable:
    """A catalog table. Parquet tables and partitions are overwritten by swapping their location.

    The location is updated only after the new directory is fully written, so readers see either
    the old rows or the new ones. Version directories live under ``storage``, which defaults to a
    path in the session's warehouse directory. Concurrent writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, name: str, storage: SharedPath | None = None
    ):
        self.spark = spark
        self.name = name
        self._storage = storage

    @property
    def storage(self) -> SharedPath:
        warehouse = SharedPath(
            self.spark, self.spark.conf.get("spark.sql.warehouse.dir")
        )
        on_cluster = not self.spark.sparkContext.master.startswith("local")
        if (
            on_cluster
            and not self._storage
            and warehouse.qualified().startswith("file:")
        ):
            raise RuntimeError(
                "Set spark.sql.warehouse.dir to a folder that all executors share"
            )
        return self._storage or warehouse / f"{self.name}.versions"

    def exists(self) -> bool:
        return self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        return self.spark.table(self.name)

    def location(self) -> SharedPath:
        return SharedPath(self.spark, self._details()["Location"])

    def is_parquet(self) -> bool:
        return self._details().get("Provider", "").lower() == "parquet"

    def partition_columns(self) -> list[str]:
        labels = [label for label, _ in self._description()]
        partition_section = (
            labels[labels.index("# col_name") + 1 :] if "# col_name" in labels else []
        )
        return list(takewhile(bool, partition_section))

    def partition_values(self) -> Column:
        """Return each row's partition values as strings, the way the catalog stores them."""
        values = [col(name).cast("string") for name in self.partition_columns()]
        return array(*[nullif(value, lit("")) for value in values])

    def in_partitions(self, partitions: Iterable[tuple]) -> Column:
        """Return a predicate matching rows whose ``partition_values`` are in ``partitions``."""
        partition_array = from_json(
            lit(json.dumps(list(partitions))), "array<array<string>>"
        )
        return array_contains(partition_array, self.partition_values())

    def buckets(self) -> BucketSpec | None:
        details = self._details()
        if "Num Buckets" not in details:
            return None
        columns = re.findall("`([^`]+)`", details["Bucket Columns"])
        return BucketSpec(int(details["Num Buckets"]), tuple(columns))

    def merge_in_place(self, source_df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``source_df`` on ``keys``. Requires a table format that supports MERGE."""
        merge_condition = all_of(
            col(f"{self.name}.{key}") == col(f"_source.{key}") for key in keys
        )
        merge = source_df.alias("_source").mergeInto(self.name, merge_condition)
        merge.whenMatched().updateAll().whenNotMatched().insertAll().merge()

    def create(
        self,
        df: DataFrame,
        buckets: BucketSpec | None = None,
        audit: Audit | None = None,
    ) -> None:
        """Create the table. ``audit`` validates the staged rows first and can raise to abort."""
        output_df = buckets.arrange(df) if buckets else df
        location = self._write_version(output_df, df.schema, buckets, audit)
        self._register(df.schema, buckets, location)

    def adopt(self, data_path: SharedPath, schema: StructType) -> None:
        """Register existing Parquet files as an external table. The files are never modified."""
        self._register(schema, None, data_path.qualified())

    def create_partitioned(self, df: DataFrame, columns: Sequence[str]) -> None:
        """Create a partitioned table. Each task writes a file per partition it has rows for."""
        location = (self.storage / f"first-{uuid4().hex}").qualified()
        df.write.partitionBy(*columns).saveAsTable(self.name, "parquet", path=location)

    def replace_partitions(
        self, df: DataFrame, file_counts: Mapping[tuple, int]
    ) -> None:
        """Overwrite the given partitions with ``df``, leaving other partitions' files untouched.

        ``file_counts`` maps each partition's ``partition_values`` to its number of output files.
        A listed partition with no rows in ``df`` ends up empty. All partitions are written before
        any location is swapped, and ``finish_replacing`` resumes an interrupted swap.
        """
        file_ranges = zip(
            file_counts,
            file_counts.values(),
            accumulate(file_counts.values(), initial=0),
        )
        plan_df = create_dataframe(
            self.spark,
            [
                (partition_id, *file_range)
                for partition_id, file_range in enumerate(file_ranges)
            ],
            "_partition int, _values array<string>, _files int, _first_file int",
        )
        data_schema = self.read().drop(*self.partition_columns()).schema
        file_id = col("_first_file") + pmod(row_salt(data_schema), "_files").cast("int")
        output_df = (
            df.join(broadcast(plan_df), self.partition_values() == col("_values"))
            .withColumn("_file", file_id)
            .repartitionById(sum(file_counts.values()), col("_file"))
            .select(*[col(c.name).cast(c.dataType) for c in data_schema], "_partition")
        )
        versioned_table = self._versions(data_schema)
        with StagingPath(self.storage) as staging_path:
            output_df.write.option("maxRecordsPerFile", 0).partitionBy(
                "_partition"
            ).parquet(str(staging_path))
            for partition_id in range(len(file_counts)):
                staging_path.make_folder(f"_partition={partition_id}")
            (staging_path / _PARTITION_VALUES_FILE).write_text(
                json.dumps(list(file_counts))
            )
            versioned_table.publish_version(
                staging_path,
                _superseded_versions(versioned_table.snapshot(), set(file_counts)),
            )
        self.finish_replacing()

    def finish_replacing(self) -> None:
        """Point the catalog at the most recently written partitions. No-op if already done."""
        version = FolderTable(self.storage, StructType()).snapshot().version
        latest_dir = self.storage / f"{VERSION_PREFIX}{version}"
        if (
            not (latest_dir / _PARTITION_VALUES_FILE).exists()
            or (latest_dir / _IN_CATALOG_MARKER).exists()
        ):
            return
        columns = self.partition_columns()
        for partition_id, values in enumerate(
            json.loads((latest_dir / _PARTITION_VALUES_FILE).read_text())
        ):
            spec = ", ".join(
                f"`{name}` = {to_sql_literal(value)}"
                for name, value in zip(columns, values)
            )
            location = f"LOCATION {to_sql_literal((latest_dir / f'_partition={partition_id}').qualified())}"
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) ADD IF NOT EXISTS PARTITION ({spec}) {location}"
            )
            self._sql(
                f"ALTER TABLE IDENTIFIER(:name) PARTITION ({spec}) SET {location}"
            )
        self.spark.catalog.refreshTable(self.name)
        (latest_dir / _IN_CATALOG_MARKER).touch()

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which should already be repartitioned by bucket."""
        if not self.is_parquet() or self.partition_columns():
            raise ValueError(f"{self.name} is not a Parquet table without partitions")
        location = self._write_version(df, self.read().schema, self.buckets())
        self._sql(
            f"ALTER TABLE IDENTIFIER(:name) SET LOCATION {to_sql_literal(location)}"
        )
        self.spark.catalog.refreshTable(self.name)

    def forget(self) -> None:
        """Drop the table if it is external. Its files remain, so existing DataFrames still work."""
        if (
            self.exists()
            and self.spark.catalog.getTable(self.name).tableType == "EXTERNAL"
        ):
            self._sql("DROP TABLE IDENTIFIER(:name)")

    def _versions(self, schema: StructType) -> FolderTable:
        write_table_name(self.storage, self.name)
        return FolderTable(self.storage, schema)

    def _sql(self, statement: str) -> DataFrame:
        return self.spark.sql(statement, {"name": self.name})

    def _description(self) -> list[tuple[str, str]]:
        description_df = self._sql("DESCRIBE EXTENDED IDENTIFIER(:name)")
        return [
            (row.col_name, row.data_type)
            for row in collect_control_rows(description_df, "properties")
        ]

    def _details(self) -> dict[str, str]:
        return dict(self._description())

    def _register(
        self, schema: StructType, buckets: BucketSpec | None, location: str
    ) -> None:
        bucket_clause = ""
        if buckets:
            columns = ", ".join(f"`{column}`" for column in buckets.columns)
            bucket_clause = f"CLUSTERED BY ({columns}) INTO {buckets.count} BUCKETS"
        definition = f"({schema.toNullable().toDDL()}) USING parquet {bucket_clause}"
        self._sql(
            f"CREATE TABLE IDENTIFIER(:name) {definition} LOCATION {to_sql_literal(location)}"
        )

    def _write_version(
        self,
        df: DataFrame,
        schema: StructType,
        buckets: BucketSpec | None,
        audit: Audit | None = None,
    ) -> str:
        """Write the table's next version directory and return its location."""
        versioned_table = self._versions(schema)
        base_snapshot = versioned_table.snapshot()
        with StagingPath(self.storage) as staging_path:
            if buckets:
                self._stage_buckets(
                    df.to(versioned_table.schema), buckets, staging_path
                )
            else:
                versioned_table.stage(df, staging_path)
            if audit:
                audit(versioned_table.read_staged(staging_path))
            versioned_table.publish_version(staging_path, base_snapshot)
        return (self.storage / base_snapshot.next_version).qualified()

    def _stage_buckets(
        self, df: DataFrame, buckets: BucketSpec, staging_path: StagingPath
    ) -> None:
        """Stage bucketed files via a temporary table, as ``bucketBy`` requires ``saveAsTable``."""
        temp_table = CatalogTable(self.spark, f"{self.name}_{uuid4().hex}")
        writer = df.write.bucketBy(buckets.count, *buckets.columns)
        try:
            writer.saveAsTable(
                temp_table.name, "parquet", path=staging_path.qualified()
            )
        finally:
            temp_table.forget()


def _superseded_versions(
    snapshot: Snapshot, overwritten_partitions: set[tuple]
) -> Snapshot:
    """Return the versions whose partitions are all overwritten by later versions or this write."""
    superseded = []
    for name in sorted(snapshot.current, key=version_number, reverse=True):
        partitions = json.loads(
            (snapshot.current[name] / _PARTITION_VALUES_FILE).read_text()
        )
        if overwritten_partitions.issuperset(map(tuple, partitions)):
            superseded.append(name)
        overwritten_partitions = overwritten_partitions.union(map(tuple, partitions))
    return snapshot.only(superseded)


def collect_partition_rows(per_partition_df: DataFrame) -> list[tuple]:
    """Collect one row per partition, converting the leading ``partition_values`` to a tuple."""
    return [
        (tuple(values), *rest)
        for values, *rest in collect_control_rows(per_partition_df, "partitions")
    ]


@contextmanager
def temporary_views(frames: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register DataFrames as temp views and drop them on exit. The names must not be in use."""
    with ExitStack() as stack:
        for name, df in frames.items():
            df.createTempView(name)
            stack.callback(df.sparkSession.catalog.dropTempView, name)
        yield


def create_namespace(name: str, location: SharedPath) -> str:
    """Create the namespace if it does not exist and return its name."""
    location_literal = to_sql_literal(location.qualified())
    statement = (
        f"CREATE NAMESPACE IF NOT EXISTS IDENTIFIER(:name) LOCATION {location_literal}"
    )
    location.spark.sql(statement, {"name": name})
    return name
