"""Parquet tables with atomic multi-table commits.

Plain Parquet directories cannot be replaced atomically, so every write goes to a new directory
under ``data/``, and a versioned manifest under ``commits/`` lists each table's directories.
Uncommitted writes are invisible to readers. Nothing is ever overwritten or deleted. A store
supports only one writer at a time.
"""

import json
from bisect import bisect_left
from collections.abc import Collection, Iterable, Sequence
from urllib.parse import unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from kerbside.sources.filesystem import (
    exists,
    join_path,
    list_names,
    publish_text,
    read_text,
    stored_bytes,
)

_PARTITION = "partition"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Above this many partitions, a shuffle is cheaper than writing one file per task per partition.
_MAX_FILES_PER_TASK = 8
_MAX_FOLDERS_PER_PARTITION = 8


class TableStore:
    """The last committed snapshot of a directory's tables, plus this instance's staged changes."""

    def __init__(self, spark: SparkSession, root_dir: str):
        self.spark = spark
        self.folder = root_dir
        manifest = {"version": 0, "notes": {}, "schemas": {}, "folders": {}}
        if latest_version := self._latest_version():
            manifest = json.loads(read_text(spark, self._commit_path(latest_version)))
        self.version: int = manifest["version"]
        # Small metadata values committed with the tables, such as a stream's last batch ID.
        self.notes: dict[str, object] = manifest["notes"]
        self._schemas: dict[str, dict] = manifest["schemas"]
        self._folders: dict[str, dict[str, list[str]]] = manifest["folders"]

    def has(self, table: str) -> bool:
        """Return whether the table exists."""
        return table in self._schemas

    def read(self, table: str, partitions: Iterable | None = None) -> DataFrame:
        """Read a table, scanning only ``partitions`` if given."""
        if not self.has(table):
            raise FileNotFoundError(f"{self.folder} holds no table named {table}")
        partition_dirs = self._folders[table]
        keys = (
            partition_dirs
            if partitions is None
            else {_format_partition_value(value) for value in partitions}
        )
        return self._read(
            table, [subdir for key in keys for subdir in partition_dirs.get(key, [])]
        )

    def read_with(
        self, table: str, df: DataFrame, partitions: Iterable | None = None
    ) -> DataFrame:
        """Union ``df`` with the table's existing rows, if any, as the input to a merge."""
        return df.unionByName(self.read(table, partitions)) if self.has(table) else df

    def locations(self, table: str, partitions: Iterable | None = None) -> list[str]:
        """Return the data directories of a table or of the given partitions."""
        partition_dirs = self._folders.get(table, {})
        keys = (
            partition_dirs
            if partitions is None
            else {_format_partition_value(value) for value in partitions}
        )
        return [
            join_path(self.folder, subdir)
            for key in keys
            for subdir in partition_dirs.get(key, [])
        ]

    def size(self, table: str, partitions: Iterable | None = None) -> int:
        """Return the on-disk size in bytes of a table or of the given partitions."""
        return sum(
            stored_bytes(self.spark, path) for path in self.locations(table, partitions)
        )

    def append(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | str | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Append ``df`` to a table and return the written rows.

        Partitions that accumulate too many directories are compacted. Files are sorted by
        ``order`` to enable data skipping for filters on those columns.
        """
        written_df = self.replace(table, df, partition_by, partitions=(), order=order)
        partition_dirs = self._folders[table].values()
        fragmented = (
            subdirs
            for subdirs in partition_dirs
            if len(subdirs) > _MAX_FOLDERS_PER_PARTITION
        )
        if to_compact := [
            subdir for subdirs in fragmented for subdir in self._take_newest(subdirs)
        ]:
            self.replace(table, self._read(table, to_compact), partition_by, (), order)
        return written_df

    def replace(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | str | None = None,
        partitions: Collection | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a table, or the given partitions, with ``df`` and return the written rows."""
        rebalance = partitions is not None and len(partitions) > _MAX_FILES_PER_TASK
        new_dirs = self._write(table, df, partition_by, rebalance or bool(order), order)
        partition_dirs = self._folders.setdefault(table, {})
        for key in (
            list(partition_dirs)
            if partitions is None
            else map(_format_partition_value, partitions)
        ):
            partition_dirs.pop(key, None)
        for key, subdir in new_dirs.items():
            partition_dirs.setdefault(key, []).append(subdir)
        self._schemas[table] = df.schema.jsonValue()
        return self._read(table, new_dirs.values())

    def split_off(self, table: str, partition: object, new_table: str) -> None:
        """Move a partition into its own table as a metadata-only operation."""
        self._schemas[new_table] = self._schemas[table]
        self._folders[new_table] = {
            _NULL_PARTITION: self._folders[table].pop(
                _format_partition_value(partition), []
            )
        }

    def commit(self) -> None:
        """Atomically publish all changes staged since the last commit."""
        version = self.version + 1
        manifest = {
            "version": version,
            "notes": self.notes,
            "schemas": self._schemas,
            "folders": self._folders,
        }
        publish_text(self.spark, self._commit_path(version), json.dumps(manifest))
        self.version = version

    def unused_folders(self) -> list[str]:
        """List the data directories that no table references, for a retention policy to expire.

        Call this only when no job is writing, since its uncommitted directories would be listed too.
        """
        unreferenced = []
        referenced = {path for table in self._folders for path in self.locations(table)}
        referenced_parents = {path.rpartition("/")[0] for path in referenced}
        for table_dir in self._inside(join_path(self.folder, "data")):
            for write_dir in self._inside(table_dir):
                candidates = (
                    self._inside(write_dir, f"{_PARTITION}=")
                    if write_dir in referenced_parents
                    else [write_dir]
                )
                unreferenced += [path for path in candidates if path not in referenced]
        return unreferenced

    def _inside(self, path: str, prefix: str = "") -> list[str]:
        names = list_names(self.spark, path)
        return [join_path(path, name) for name in names if name.startswith(prefix)]

    def _commit_path(self, version: int) -> str:
        return join_path(self.folder, "commits", f"{version:012d}.json")

    def _latest_version(self) -> int:
        """Find the latest commit version by exponential search.

        Versions are contiguous, so there is no need to list every commit.
        """

        def is_missing(version: int) -> bool:
            return not exists(self.spark, self._commit_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _take_newest(self, subdirs: list[str]) -> list[str]:
        """Remove the newest directories from ``subdirs`` and return them for compaction.

        Leading directories are skipped while each is larger than all newer ones combined.
        """
        sizes = [
            stored_bytes(self.spark, join_path(self.folder, subdir))
            for subdir in subdirs
        ]
        start = 0
        while start < len(sizes) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        to_compact = subdirs[start:]
        del subdirs[start:]
        return to_compact

    def _write(
        self,
        table: str,
        df: DataFrame,
        partition_by: Column | str | None,
        rebalance: bool,
        order: Sequence[str],
    ) -> dict[str, str]:
        """Write ``df`` to a new directory and return the relative path of each partition."""
        subdir = join_path("data", table, uuid4().hex)
        path = join_path(self.folder, subdir)
        if partition_by is None:
            (df.sortWithinPartitions(*order) if order else df).write.parquet(path)
            return {_NULL_PARTITION: subdir}
        partition_col = (
            col(partition_by) if isinstance(partition_by, str) else partition_by
        )
        df = df.withColumn(_PARTITION, partition_col)
        if rebalance:
            df = df.hint("rebalance", _PARTITION)
        if order:
            df = df.sortWithinPartitions(_PARTITION, *order)
        df.write.partitionBy(_PARTITION).parquet(path)
        prefix = f"{_PARTITION}="
        return {
            unquote(name.removeprefix(prefix)): join_path(subdir, name)
            for name in list_names(self.spark, path)
            if name.startswith(prefix)
        }

    def _read(self, table: str, subdirs: Iterable[str]) -> DataFrame:
        paths = [join_path(self.folder, subdir) for subdir in subdirs]
        return self.spark.read.schema(
            StructType.fromJson(self._schemas[table])
        ).parquet(*paths)


def collect_partition_values(df: DataFrame, partition_by: Column | str) -> list:
    """Collect the distinct partition values in ``df``. The table layout bounds the result size."""
    return [value for (value,) in df.select(partition_by).distinct().collect()]


def _format_partition_value(value: object) -> str:
    """Format a partition value as Spark does in directory names."""
    if value is None:
        return _NULL_PARTITION
    return str(value).lower() if isinstance(value, bool) else str(value)
