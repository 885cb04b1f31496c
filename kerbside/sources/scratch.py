"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Whatever is stored here outlives the executors that computed it.
"""

import tempfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from copy import copy
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.filesystem import hadoop_path, join_path

CHECKPOINT_DIR = "spark.checkpoint.dir"
_CONCURRENT_JOBS = 8


def shared_folder(spark: SparkSession) -> str:
    """Return the scratch directory, setting the context's checkpoint directory if needed.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="kerbside-"))
    return configured_dir or sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return join_path(shared_folder(spark), f"{prefix}-{uuid4().hex}")


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame, preserving its partitioning and row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Checkpoint DataFrames from the same session concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    shared_folder(spark)
    return dict(
        zip(dfs, run_concurrently(spark, [df.checkpoint for df in dfs.values()]))
    )


def run_concurrently(spark: SparkSession, actions: Sequence[Callable]) -> list:
    """Run Spark actions concurrently and return their results in order.

    Use this for actions that are too small to saturate the executors individually.
    """
    with ThreadPoolExecutor(_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, which provides size statistics and column pruning."""
    return ScratchTable(df).rows


class ScratchTable:
    """A DataFrame written to its own scratch directory, which can be deleted once superseded.

    As a context manager, it returns the DataFrame on entry and deletes the files on exit.
    """

    def __init__(self, df: DataFrame):
        self._schema = df.schema
        self._folder = new_folder(df.sparkSession, "table")
        df.write.parquet(self._folder)
        self.rows = self.read(df.sparkSession)

    def __enter__(self) -> DataFrame:
        return self.rows

    def __exit__(self, *_) -> None:
        self.discard()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table in the given session."""
        return spark.read.schema(self._schema).parquet(self._folder)

    def view(self, spark: SparkSession, columns: Sequence[str]) -> "ScratchTable":
        """Return a view of the same files in ``spark``, with ``rows`` projected to ``columns``."""
        projected = copy(self)
        projected.rows = self.read(spark).select(*columns)
        return projected

    def replace_with(self, df: DataFrame) -> "ScratchTable":
        """Write ``df``, which may depend on this table, to a new table, then delete this one."""
        replacement = ScratchTable(df)
        self.discard()
        return replacement

    def discard(self) -> None:
        """Delete this table's directory."""
        filesystem, jpath = hadoop_path(self.rows.sparkSession, self._folder)
        filesystem.delete(jpath, True)
