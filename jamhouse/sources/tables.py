"""Versioned tables with atomic commits.

Spark writes every change to a new folder. A small JSON manifest then lists the folders that make up the table::

    fait_trafic/_versions/00000002.json
    fait_trafic/write=00000001-3f2a9c1e/range_start=2024-12-26/part-....parquet
    fait_trafic/write=00000002-b07d55aa/range_start=2024-12-26/part-....parquet

Readers use the latest manifest, so partial writes are never visible, a job can read the table it is overwriting,
and in-progress reads keep a consistent snapshot. Each table supports only one writer at a time.
"""

import json
from collections.abc import Iterable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from jamhouse.sources.files import PARQUET, FileFormat
from jamhouse.sources.folders import Folder


@dataclass(frozen=True)
class Version:
    """A committed table snapshot. ``notes`` is metadata that lets a job commit its progress together with its data."""

    number: int
    schema: dict[str, Any]
    folders: list[str]
    notes: dict[str, Any]


_UNPUBLISHED = Version(0, {}, [], {})
_CLUSTERED_SUFFIX = "-clustered"


def partition_of(folder: str) -> str:
    """Extract the partition value from a folder name."""
    return folder.rpartition("=")[2]


def _parse_version(folder: str) -> int:
    return int(folder.removeprefix("write=").partition("-")[0])


def is_clustered(folder: str) -> bool:
    """Return whether a folder was written with ``cluster_by``."""
    return _CLUSTERED_SUFFIX in folder


class Table:
    """A file-based table, optionally partitioned by one column whose values need no escaping in a path.

    Each partition is subpartitioned by ``divide_by``, and every file is sorted by ``sort_by``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        file_format: FileFormat = PARQUET,
        divide_by: Sequence[str] = (),
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = partition_by
        self._format = file_format
        self._levels = [partition_by, *divide_by] if partition_by else []
        self._sort_by = sort_by
        self._folder = Folder(spark, path)

    def version(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default), or version 0 if it was never published."""
        manifest_name = self._folder.last_name(
            "_versions/*.json" if number is None else f"_versions/{number:08d}.json"
        )
        return (
            Version(**json.loads(self._folder.read_text(f"_versions/{manifest_name}")))
            if manifest_name
            else _UNPUBLISHED
        )

    def exists(self) -> bool:
        return self._folder.last_name("_versions/*.json") is not None

    def partitions(self) -> list[str]:
        """Return the sorted values of non-empty partitions, as they appear in folder names."""
        return sorted(set(map(partition_of, self.version().folders)))

    def read(
        self, partitions: Iterable[Any] | None = None, after_version: int = 0
    ) -> DataFrame:
        """Read the current snapshot, optionally limited to ``partitions`` or to writes after ``after_version``.

        Excluded folders are pruned before file listing.
        """
        version = self.version()
        if version is _UNPUBLISHED:
            raise FileNotFoundError(f"No table is published at {self.path}.")
        folders = [
            folder
            for folder in version.folders
            if _parse_version(folder) > after_version
        ]
        if partitions is not None:
            requested_partitions = set(map(str, partitions))
            folders = [
                folder
                for folder in folders
                if partition_of(folder) in requested_partitions
            ]
        schema = StructType.fromJson(version.schema)
        reader = self._format.reader(self.spark, schema).option("basePath", self.path)
        return reader.load([f"{self.path}/{folder}" for folder in folders]).selectExpr(
            *schema.names
        )

    def create(self, schema: StructType) -> "Table":
        """Create an empty table if it does not already exist."""
        if not self.exists():
            self._publish(_UNPUBLISHED, schema, [], {})
        return self

    def append(self, rows: DataFrame, **metadata: Any) -> None:
        current = self.version()
        schema = self._matching_schema(current, rows)
        self._publish(
            current, schema, current.folders + self._write(current, rows), metadata
        )

    def replace(self, rows: DataFrame, **metadata: Any) -> None:
        current = self.version()
        self._publish(current, rows.schema, self._write(current, rows), metadata)

    def replace_partitions(
        self,
        rows: DataFrame,
        partitions: Iterable[Any],
        cluster_by: Sequence[Column | str] = (),
        **metadata: Any,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, leaving all other partitions untouched.

        If ``cluster_by`` is set, rows are sorted by it across each partition's files and compressed with Zstandard.
        """
        current = self.version()
        target_partitions = set(map(str, partitions))
        schema = self._matching_schema(current, rows)
        new_folders = self._write(current, rows, cluster_by)
        if (
            unexpected_partitions := set(map(partition_of, new_folders))
            - target_partitions
        ):
            raise ValueError(
                f"Rows for {self.path} lie outside the partitions to replace: {sorted(unexpected_partitions)}."
            )
        retained_folders = [
            folder
            for folder in current.folders
            if partition_of(folder) not in target_partitions
        ]
        self._publish(current, schema, retained_folders + new_folders, metadata)

    def unused_folders(self, since: datetime | None = None) -> list[str]:
        """List unreferenced folders left by overwritten or uncommitted writes.

        If ``since`` is set, list only folders that were already unused at that time, because readers may still be
        using any version that was current then or later.
        """
        oldest_version = self.version()
        referenced_folders = set(oldest_version.folders)
        while (
            since
            and oldest_version.number
            and self._folder.last_written(f"_versions/{oldest_version.number:08d}.json")
            > since
        ):
            oldest_version = self.version(oldest_version.number - 1)
            referenced_folders.update(oldest_version.folders)

        unreferenced_folders, referenced_writes = [], {
            folder.partition("/")[0] for folder in referenced_folders
        }
        for write_folder in self._folder.names("write=*"):
            if write_folder in referenced_writes:
                unreferenced_folders += (
                    folder
                    for folder in self._partitions_in(write_folder)
                    if folder not in referenced_folders
                )
            elif (
                not since
                or _parse_version(write_folder) <= oldest_version.number
                or self._folder.last_written(write_folder) <= since
            ):
                unreferenced_folders.append(write_folder)
        return [f"{self.path}/{folder}" for folder in unreferenced_folders]

    def _matching_schema(self, current: Version, rows: DataFrame) -> StructType:
        if current is _UNPUBLISHED:
            return rows.schema
        stored_schema = StructType.fromJson(current.schema)
        if mismatched_columns := {
            (field.name, field.dataType.simpleString()) for field in stored_schema
        } ^ set(rows.dtypes):
            raise ValueError(
                f"Rows do not match the columns of {self.path}: {sorted(mismatched_columns)}."
            )
        return stored_schema

    def _write(
        self, current: Version, rows: DataFrame, cluster_by: Sequence[Column | str] = ()
    ) -> list[str]:
        write_folder = self._folder.new_name(
            f"write={current.number + 1:08d}", _CLUSTERED_SUFFIX if cluster_by else ""
        )
        if cluster_by:
            rows = rows.repartitionByRange(*self._levels, *cluster_by)
        elif self._levels:
            # Rebalance to coalesce small partitions and split large ones across tasks.
            rows = rows.hint("rebalance", *self._levels)
        if sort_columns := cluster_by or self._sort_by:
            rows = rows.sortWithinPartitions(*self._levels, *sort_columns)
        compression_options = {"compression": "zstd"} if cluster_by else {}
        self._format.writer(rows).save(
            f"{self.path}/{write_folder}",
            partitionBy=self._levels,
            **compression_options,
        )
        return self._partitions_in(write_folder) if self._levels else [write_folder]

    def _partitions_in(self, write_folder: str) -> list[str]:
        return [
            f"{write_folder}/{name}"
            for name in self._folder.names(f"{write_folder}/*=*")
        ]

    def _publish(
        self,
        current: Version,
        schema: StructType,
        folders: list[str],
        metadata: dict[str, Any],
    ) -> None:
        version = Version(
            current.number + 1, schema.jsonValue(), folders, current.notes | metadata
        )
        self._folder.publish_text(
            f"_versions/{version.number:08d}.json", json.dumps(asdict(version))
        )
