"""Paths on the cluster's shared file system, and atomic publishing of directories."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import closing
from functools import cached_property
from urllib.parse import urlsplit
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeweir.frames import create_dataframe

# URI schemes of object stores that implement directory rename as a file-by-file copy.
_NON_ATOMIC_RENAME_SCHEMES = (
    "s3",
    "s3a",
    "s3n",
    "gs",
    "wasb",
    "wasbs",
    "oss",
    "cosn",
    "swift",
)


class SharedPath:
    """A file or directory, accessed through the same Hadoop FileSystem that Spark uses for it."""

    def __init__(self, spark: SparkSession, location: object):
        self.spark = spark
        self._location = str(location).rstrip("/")

    def __str__(self) -> str:
        return self._location

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._location.rpartition("/")[2]

    @cached_property
    def _path(self):
        return self._java("org.apache.hadoop.fs.Path")(self._location)

    @cached_property
    def _fs(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def names(self, prefix: str = "") -> list[str]:
        """List sorted entry names starting with ``prefix``; empty if the directory is missing."""
        if not self.exists():
            return []
        entries = self._relative(self._fs.listStatus(self._path))
        return [name for name in entries if name.startswith(prefix)]

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths matching a glob pattern, relative to this directory."""
        return self._relative(self._fs.globStatus((self / pattern)._path))

    def _relative(self, statuses) -> list[str]:
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        if not paths:
            return []
        # Fetch all paths in one Py4J call, as "{a,b}"; a call per path is slow in large directories.
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(f",{listing[1:-1]}".split(f",{self.qualified()}/")[1:])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def touch(self) -> None:
        """Create an empty file if it does not exist."""
        self._fs.createNewFile(self._path)

    def write_text(self, text: str) -> None:
        """Write a small text file. Fails if the file already exists."""
        with closing(self._fs.create(self._path, False)) as stream:
            stream.write(text.encode())


class StagingPath(SharedPath):
    """Context manager for a unique staging path in ``parent_dir`` that Spark readers ignore.

    Anything left unpublished is deleted on exit. The name is always generated here, so only paths
    created by this run are ever moved or deleted.
    """

    def __init__(self, parent_dir: SharedPath):
        super().__init__(parent_dir.spark, parent_dir / f"_staging-{uuid4().hex}")
        if (
            urlsplit(str(self)).scheme or self._fs.getScheme()
        ) in _NON_ATOMIC_RENAME_SCHEMES:
            raise OSError(
                f"{parent_dir} cannot hold a table: its store does not rename atomically"
            )

    def __enter__(self) -> StagingPath:
        return self

    def __exit__(self, *_) -> None:
        self._fs.delete(self._path, True)

    def make_folder(self, name: str) -> None:
        """Create an empty subdirectory if it does not exist."""
        self._fs.mkdirs((self / name)._path)

    def take_from(self, source: StagingPath, names: Iterable[str]) -> None:
        """Move the named files from another staging directory into this one."""
        for name in names:
            if not self._fs.rename((source / name)._path, (self / name)._path):
                raise OSError(f"Could not move {source / name} to {self}")

    def publish_as(
        self, target: SharedPath, subdir: str | None = None
    ) -> PublishedPath | None:
        """Atomically rename this path, or its ``subdir``, to ``target``. Return None if it exists.

        If concurrent writers race for the same target, exactly one succeeds. Hadoop's rename moves
        a directory *into* an existing target, so the source is first given a unique hidden name.
        A losing writer's files then stay invisible inside the target until it moves them back out.
        """
        if target.exists():
            return None
        source = self / subdir if subdir else self
        parent = SharedPath(self.spark, target._path.getParent().toString())
        self._fs.mkdirs(parent._path)
        with StagingPath(parent) as hidden_path:
            if not self._fs.rename(source._path, hidden_path._path):
                raise OSError(f"Could not move {source} to {hidden_path}")
            renamed = self._fs.rename(hidden_path._path, target._path)
            if not renamed and not target.exists():
                raise OSError(f"Could not move {hidden_path} to {target}")
            nested_path = target / hidden_path.name
            if nested_path.exists():
                self._fs.rename(nested_path._path, hidden_path._path)
                return None
            return PublishedPath(self.spark, target) if renamed else None


class PublishedPath(SharedPath):
    """A path staged and published by this run. Only these can be removed after publishing."""

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def list_data_files(spark: SparkSession, paths: Sequence[object]) -> DataFrame:
    """List ``file_path`` and ``size_bytes`` of data files under ``paths`` without opening them."""
    if not paths:
        return create_dataframe(spark, [], "file_path string, size_bytes bigint")
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load([str(path) for path in paths])
        .select(col("path").alias("file_path"), col("length").alias("size_bytes"))
    )
