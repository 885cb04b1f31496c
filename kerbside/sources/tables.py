"""Input tables.

A data directory holds each table as ``<name>.parquet``, either a file or a directory of files. It
may also be a ``TableStore`` written by a load or repair job.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.sources.filesystem import join_path
from kerbside.sources.store import TableStore


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Return the path of the named table."""
    (path,) = TableStore(spark, data_dir).locations(name) or [
        _default_table_path(data_dir, name)
    ]
    return path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named table with its stored schema rather than an expected one."""
    store = TableStore(spark, data_dir)
    return (
        store.read(name)
        if store.has(name)
        else spark.read.parquet(_default_table_path(data_dir, name))
    )


def _default_table_path(data_dir: str, name: str) -> str:
    return join_path(data_dir, f"{name}.parquet")
