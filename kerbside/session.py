"""SparkSession helpers and library-specific configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.kerbside.broadcastBytes"
MIN_TASK_ROWS = "spark.kerbside.minTaskRows"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every column expression makes building a plan much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs reuse more plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(name: str, settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a job's session. The master and resources are left to ``spark-submit``."""
    config = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName(name).config(map=config).getOrCreate()


def derive_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone ``spark`` and apply ``overrides``, leaving the caller's configuration unchanged."""
    # newSession() would lose configuration set at runtime, such as bucket credentials.
    derived = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in overrides.items():
        derived.conf.set(key, value)
    return derived


def bulk_load_session(spark: SparkSession) -> SparkSession:
    """Return a session for reading data that will be written to a few large partitions.

    Each task keeps one writer open per output partition, avoiding the default pre-write sort.
    """
    return derive_session(spark, {"spark.sql.maxConcurrentOutputFileWriters": "24"})


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum uncompressed size, in bytes, of a table that may be broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES, str(32 * 2**20)))


def min_task_rows(spark: SparkSession) -> int:
    """Return the minimum rows per task, below which overhead outweighs the extra parallelism."""
    return int(spark.conf.get(MIN_TASK_ROWS, "50000"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS))
