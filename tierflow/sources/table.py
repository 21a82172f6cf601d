"""Parquet datasets with atomic writes.

Spark's built-in overwrite modes delete files that readers are using and cannot empty a partition.
So every write is staged in a new folder with a plain ``DataFrame.write.parquet``, then published.

A ``Table`` is overwritten by partition. A manifest file lists the current folder of each partition,
and replacing the manifest publishes a write::

    <table>/_current.json
    <table>/_data/write=<id>/_date=2024-03-01/part-....parquet

A ``Log`` accepts appends from multiple jobs. Each write is moved into its own folder, so concurrent
jobs never share a file, and any Parquet reader can read the whole dataset.

A partition is identified by its value, or by a tuple if there are several partition columns.
"""

import math
import threading
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from tierflow.session import create_small_df, get_task_count
from tierflow.sources.filesystem import FileSystem, StateFile, OwnFolder

Partition = tuple[str | None, ...]

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# With up to this many files per task, the files are large enough to skip the shuffle.
_FEW_PARTITIONS_THRESHOLD = 8
# The shuffle is also skipped for any number of files if they average at least this many rows.
ROWS_PER_FILE = 10_000
# Each task sorts its rows by partition before writing; this many rows fit in its memory.
ROWS_PER_TASK = 1_000_000
_COMMIT_LOCK = threading.Lock()


@dataclass(frozen=True)
class StagedWrite:
    """An unpublished write: a staging folder with one path suffix per partition in ``leaves``."""

    schema: StructType
    folder: OwnFolder
    leaves: tuple[str, ...]
    row_count: int


class ParquetDataset:
    """Base class providing the storage layout and staged writes for tables and logs.

    Args:
        partition_by: The partition columns.
        tiny_partitions: Whether each partition holds only a few rows at any scale. Writes are then
            bound by file count, so they are spread over all cores instead of being sized by bytes.
        columns: DDL schema. If set, the dataset reads as empty until its first row is written.
        sort_by: Columns to sort by within each file, which enables data skipping for filters.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        tiny_partitions: bool = False,
        columns: str | None = None,
        sort_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.data_path = f"{path}/_data"
        self.partition_by = tuple(partition_by)
        self.files = FileSystem(spark, path)
        self._tiny_partitions = tiny_partitions
        self._columns = columns
        self._sort_by = tuple(sort_by)

    def stage(
        self, df: DataFrame, within: Collection | None = None, expected_rows: int = 0
    ) -> StagedWrite:
        """Write ``df`` to a staging folder that is not visible to readers.

        ``within`` lists the allowed partitions; a row outside them raises an error. The shuffle is
        skipped if there are only a few of them, or if ``expected_rows`` is large enough for every
        task to fill one file per partition.
        """
        # The "w" prefix stops Spark from inferring a random id such as 12e34 as a number.
        staging_folder = self.files.new_folder(self.data_path, "write=w")
        observation = Observation()
        distributed_df = self._spread(df, within, expected_rows)
        observed_df = distributed_df.observe(observation, count("*").alias("rows"))
        if self._sort_by:
            observed_df = observed_df.sortWithinPartitions(
                *self.partition_by, *self._sort_by
            )
        try:
            observed_df.write.partitionBy(*self.partition_by).parquet(
                staging_folder.path
            )
            row_count = observation.get["rows"]
            leaves = self._leaves(staging_folder.path) if row_count else ()
            if within is not None and (
                unexpected := {*map(partition_of, leaves)}
                - _normalize_partitions(within)
            ):
                raise ValueError(
                    f"rows lie outside the partitions to replace: {unexpected}"
                )
        except Exception:
            staging_folder.discard()
            raise
        if not leaves:
            staging_folder.discard()
        return StagedWrite(df.schema.toNullable(), staging_folder, leaves, row_count)

    def _spread(
        self, df: DataFrame, within: Collection | None, expected_rows: int
    ) -> DataFrame:
        """Cluster rows by partition where needed, splitting large partitions across tasks."""
        if not self.partition_by:
            return df
        if self._tiny_partitions:
            return df.repartition(get_task_count(self.spark), *self.partition_by)
        if within is not None:
            if len(within) <= _FEW_PARTITIONS_THRESHOLD:
                return df
            num_cores = self.spark.sparkContext.defaultParallelism
            num_tasks = max(num_cores, math.ceil(expected_rows / ROWS_PER_TASK))
            if expected_rows >= num_tasks * len(within) * ROWS_PER_FILE:
                return df.coalesce(num_tasks)
        return df.hint("rebalance", *self.partition_by)

    def _leaves(
        self, root: str, partitions: set[Partition] | None = None
    ) -> tuple[str, ...]:
        """List the leaf partition folders under ``root`` as suffixes like ``/_date=2024-03-01``."""
        leaves = [""]
        for depth, column in enumerate(self.partition_by, start=1):
            entries = (
                (leaf, name)
                for leaf in leaves
                for name in self.files.children(root + leaf)
            )
            leaves = [
                f"{leaf}/{name}"
                for leaf, name in entries
                if name.startswith(f"{column}=")
            ]
            if partitions is not None:
                prefixes = {partition[:depth] for partition in partitions}
                leaves = [leaf for leaf in leaves if partition_of(leaf) in prefixes]
        return tuple(leaves)

    def _declared(self, like: DataFrame | None) -> StructType:
        if self._columns is None and like is None:
            raise FileNotFoundError(f"there is no table at {self.path}")
        return StructType.fromDDL(self._columns) if self._columns else like.schema

    def _scan(
        self, schema: StructType, base_path: str, paths: Collection[str]
    ) -> DataFrame:
        if not paths:
            return create_small_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*paths).select(*schema.names)


class Table(ParquetDataset):
    """A table written by a single application at a time.

    Published files are immutable, so an interrupted job leaves the table unchanged and a job can
    read the table it is overwriting.
    """

    def exists(self) -> bool:
        """Return whether any write has been published."""
        return self._current()[0] is not None

    def locations(self) -> dict[Partition, str]:
        """Return the folder path of each non-empty partition."""
        return {
            key: f"{self.data_path}/{name}" for key, name in self._current()[1].items()
        }

    def partitions(self) -> set[Partition]:
        """Return the non-empty partitions."""
        return set(self._current()[1])

    def intact_partitions(self, partitions: Iterable | None = None) -> set[Partition]:
        """Return the partitions whose folder still exists, limited to ``partitions`` if given."""
        locations = self.locations()
        selected = (
            locations.keys()
            if partitions is None
            else locations.keys() & _normalize_partitions(partitions)
        )
        return {key for key in selected if self.files.children(locations[key])}

    def read(
        self, partitions: Iterable | None = None, like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing any other folders.

        Raises if the table was never written, unless ``columns`` or ``like`` provides a schema.
        """
        schema, folders = self._current()
        selected = (
            folders.keys() if partitions is None else _normalize_partitions(partitions)
        )
        paths = [
            f"{self.data_path}/{name}"
            for key, name in folders.items()
            if key in selected
        ]
        return self._scan(schema or self._declared(like), self.data_path, paths)

    def overwrite(self, df: DataFrame) -> int:
        """Overwrite the whole table, including its schema. Returns the number of rows written."""
        return self.publish(self.stage(df), None)

    def replace_partitions(
        self, df: DataFrame, partitions: Collection, expected_rows: int = 0
    ) -> int:
        """Overwrite the given partitions with ``df``, emptying any that receive no rows."""
        return self.publish(self.stage(df, partitions, expected_rows), partitions)

    def publish(self, staged: StagedWrite, replacing: Iterable | None) -> int:
        """Commit a staged write, overwriting the partitions in ``replacing``, or all if None.

        The write may also add new partitions. Returns the number of staged rows.
        """
        with _COMMIT_LOCK:
            schema, folders = self._current()
            replaced = (
                folders.keys()
                if replacing is None
                else _normalize_partitions(replacing)
            )
            retained = {
                key: name for key, name in folders.items() if key not in replaced
            }
            if retained and _column_types(schema) != _column_types(staged.schema):
                staged.folder.discard()
                raise ValueError(f"the new rows do not have the columns of {self.path}")
            if conflicts := retained.keys() & {*map(partition_of, staged.leaves)}:
                staged.folder.discard()
                raise ValueError(
                    f"rows lie outside the partitions to replace: {conflicts}"
                )
            added = [staged.folder.name + leaf for leaf in staged.leaves]
            schema_json = (schema if retained else staged.schema).jsonValue()
            self._pointer.write(
                {"schema": schema_json, "folders": [*retained.values(), *added]}
            )
        return staged.row_count

    @property
    def _pointer(self) -> StateFile:
        return StateFile(self.files, f"{self.path}/_current.json")

    def _current(self) -> tuple[StructType | None, dict[Partition, str]]:
        """Load the schema and partition folders from the manifest.

        A corrupt manifest or a non-table folder raises instead of being treated as an empty table.
        """
        if manifest := self._pointer.read():
            folders = {partition_of(name): name for name in manifest["folders"]}
            return StructType.fromJson(manifest["schema"]), folders
        if any(
            not name.startswith(("_", ".")) for name in self.files.children(self.path)
        ):
            raise OSError(f"{self.path} holds files but is not a table of this library")
        return None, {}


class Log(ParquetDataset):
    """A dataset that supports concurrent appends, each written to ``<partition>/write=<name>``."""

    def holds(self, partitions: Iterable | None = None) -> bool:
        """Return whether any of the given partitions (all by default) contains rows."""
        if not self.partition_by:
            return self.files.exists(self._rows_path)
        return bool(
            self._leaves(
                self.path,
                None if partitions is None else _normalize_partitions(partitions),
            )
        )

    def read(self) -> DataFrame:
        """Read all rows using the declared schema."""
        paths = [self._rows_path] if self.holds() else []
        return self._scan(self._declared(None), self._rows_path, paths)

    def append(self, df: DataFrame, name: str | None = None) -> int:
        """Append ``df``. Passing a ``name`` makes repeated appends of the same rows idempotent."""
        return self.publish(self.stage(df), name=name)

    def publish(
        self, staged: StagedWrite, replacing: Iterable = (), name: str | None = None
    ) -> int:
        """Archive the partitions in ``replacing``, then move the staged files into the log.

        Returns the number of staged rows.
        """
        with staged.folder as folder:
            if _column_types(self._declared(None)) != _column_types(staged.schema):
                raise ValueError(f"the new rows do not have the columns of {self.path}")
            replaced = _normalize_partitions(replacing)
            for leaf in self._leaves(self.path, replaced) if replaced else ():
                self.files.move(
                    self.path + leaf, f"{self.path}/_superseded/{folder.name}{leaf}"
                )
            write_folder = f"write={name}" if name else folder.name
            for leaf in staged.leaves:
                if not self.files.exists(
                    target := f"{self._rows_path}{leaf}/{write_folder}"
                ):
                    self.files.move(folder.path + leaf, target)
        return staged.row_count

    @property
    def _rows_path(self) -> str:
        return self.path if self.partition_by else f"{self.path}/rows"


def partition_of(folder: str) -> Partition:
    """Parse partition values after the first segment of a path like ``write=w1/_date=2024-03-01``."""
    values = (unquote(segment.partition("=")[2]) for segment in folder.split("/")[1:])
    return tuple(None if value == NULL_PARTITION else value for value in values)


def _normalize_partitions(partitions: Iterable) -> set[Partition]:
    """Convert partition keys to tuples, formatting values as Spark does in partition paths."""

    def format_value(value: Any) -> str | None:
        if isinstance(value, bool):
            return str(value).lower()
        return None if value is None or value == "" else str(value)

    return {
        tuple(map(format_value, key if isinstance(key, tuple) else (key,)))
        for key in partitions
    }


def _column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}
