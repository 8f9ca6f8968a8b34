"""Versioned Parquet tables that can be overwritten while being read and are not corrupted by failed jobs.

Overwriting Parquet in place deletes the old files before the new ones are complete. Instead, each
write goes to a new subfolder and is committed by a JSON manifest that lists the active subfolders:

    dim_author/write=v2-9f3c41d0/part-....parquet
    dim_author/_versions/0000000002.json

Files are never deleted here; `unused_folders` lists the paths that a retention policy can remove.
"""

import json
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass, field
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from broadsheet.operators.merge import conform_to_schema
from broadsheet.session import get_table_codec
from broadsheet.sources.folders import Folder

Partition = int | str | None

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class _Version:
    number: int = 0
    last_key: int = 0
    folders: list[str] = field(default_factory=list)


@dataclass
class Table:
    """A table snapshot, pinned on first access and advanced only by writes through this instance.

    There is no locking, so callers must ensure that a table has only one writer at a time.

    Attributes:
        schema: DDL schema. Rows are projected and cast to it on write.
        partition_by: Partition column, containing integers or simple strings.
        key_column: Surrogate key column. Its high-water mark is stored as `last_key`.
        rebalance: Whether to shuffle rows into evenly sized files per partition before writing.
        derive: Transform that adds row-level derived columns. It runs after the rebalance, so those
            columns do not need to be shuffled.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    key_column: str | None = None
    rebalance: bool = True
    derive: Callable[[DataFrame], DataFrame] | None = None
    _rows_written: dict[frozenset[str], int] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @property
    def version(self) -> int:
        """The number of committed writes, or 0 if the table has never been written."""
        return self._current.number

    @property
    def last_key(self) -> int:
        """The high-water mark of `key_column`, never less than 0."""
        return self._current.last_key

    def partitions(self) -> list[str]:
        """Return the values of non-empty partitions as strings, with one entry per folder."""
        return sorted(
            _parse_partition_value(folder) for folder in self._current.folders
        )

    def has_rows(self, partitions: Iterable[Partition] | None = None) -> bool:
        """Check whether the table, or any of the given partitions, has rows, without running a Spark job."""
        return bool(self._folders(partitions))

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions. Later writes do not affect the result."""
        return self.read_folders(self._folders(partitions))

    def folders(self) -> set[str]:
        """Return the current version's subfolders. They are immutable, and their names are never reused."""
        return set(self._current.folders)

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given subfolders of the table."""
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
                for column in self._columns
            ]
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")
        options = {"basePath": self.path} if self.partition_by else {}
        return self.spark.read.load(paths, "parquet", self.schema, **options).to(
            self._columns
        )

    def count(self, partitions: Iterable[Partition] | None = None) -> int:
        """Count the rows `read` would return, using cached counts for this instance's writes if selected in full."""
        selected_folders = set(self._folders(partitions))
        cached_counts = {
            folders: count
            for folders, count in self._rows_written.items()
            if folders <= selected_folders
        }
        folders_to_scan = sorted(selected_folders.difference(*cached_counts))
        return sum(cached_counts.values()) + (
            self.read_folders(folders_to_scan).count() if folders_to_scan else 0
        )

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the table with `df` and return the number of rows written."""
        return self._write(df, keep=[])

    def append(self, df: DataFrame) -> int:
        """Append `df` and return the number of rows written."""
        return self._write(df, keep=self._current.folders)

    def replace_partitions(self, partitions: Iterable[Partition], df: DataFrame) -> int:
        """Drop the given partitions and append `df` in a single commit. Return the number of rows written."""
        replaced_folders = set(self._folders(partitions))
        return self._write(
            df,
            keep=[
                folder
                for folder in self._current.folders
                if folder not in replaced_folders
            ],
        )

    def unused_folders(self) -> list[str]:
        """Return paths orphaned by superseded or failed writes. They are safe to delete while no job is running."""
        active_folders = set(self._current.folders)
        active_writes = {folder.split("/")[0] for folder in active_folders}
        unused = [
            name for name in self._root.names("write=*") if name not in active_writes
        ]
        unused += [
            folder
            for name in active_writes
            for folder in self._folders_of(name)
            if folder not in active_folders
        ]
        return [f"{self.path}/{folder}" for folder in sorted(unused)]

    def _write(self, df: DataFrame, keep: list[str]) -> int:
        version_number = self.version + 1
        write_dir = f"write=v{version_number}-{uuid4().hex[:8]}"
        row_count, max_key = self._write_files(df, f"{self.path}/{write_dir}")
        new_folders = self._folders_of(write_dir) if row_count else []
        version = _Version(
            version_number, max(self.last_key, max_key or 0), keep + new_folders
        )
        if version.folders != self._current.folders or self.version == 0:
            self._root.create_text(
                f"_versions/{version_number:010d}.json", json.dumps(asdict(version))
            )
            self._current = version
            self._rows_written[frozenset(new_folders)] = row_count
        return row_count

    def _write_files(self, df: DataFrame, path: str) -> tuple[int, int | None]:
        df = conform_to_schema(df, self._columns)
        if self.partition_by and self.rebalance:
            # Unlike repartition, the rebalance hint splits a skewed partition across multiple tasks.
            df = df.hint("rebalance", self.partition_by)
        if self.derive:
            df = conform_to_schema(self.derive(df), self._columns)
        observation = Observation()
        df = df.observe(
            observation,
            F.expr("count(*) AS count"),
            F.expr(f"max({self.key_column or 0}) AS key"),
        )
        df.write.parquet(
            path, partitionBy=self.partition_by, compression=get_table_codec(self.spark)
        )
        metrics = observation.get
        return metrics["count"], metrics["key"]

    def _folders_of(self, write_dir: str) -> list[str]:
        if self.partition_by is None:
            return [write_dir]
        return [
            f"{write_dir}/{name}"
            for name in self._root.names(f"{write_dir}/{self.partition_by}=*")
        ]

    def _folders(self, partitions: Iterable[Partition] | None) -> list[str]:
        if partitions is None:
            return self._current.folders
        partition_values = {
            _NULL_PARTITION if value is None else str(value) for value in partitions
        }
        return [
            folder
            for folder in self._current.folders
            if _parse_partition_value(folder) in partition_values
        ]

    @cached_property
    def _current(self) -> _Version:
        manifest = self._root.last_name("_versions/*.json")
        return (
            _Version(**json.loads(self._root.read_text(f"_versions/{manifest}")))
            if manifest
            else _Version()
        )

    @cached_property
    def _root(self) -> Folder:
        return Folder(self.spark, self.path)

    @cached_property
    def _columns(self) -> StructType:
        return StructType.fromDDL(self.schema)


def get_partition_values(df: DataFrame, column: str) -> list[Partition]:
    """Collect the distinct values of a partition column. These are days or months, so the result is small."""
    return [row[0] for row in df.select(column).distinct().collect()]


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
