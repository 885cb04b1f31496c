"""Streaming Parquet sources that read a landing directory or replay a stored table."""

import math

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.sizes import input_bytes
from kerbside.sources.filesystem import is_file, join_path
from kerbside.streaming.sinks import start

# By default, Spark silently skips files modified more than a week before the newest one.
_MAX_FILE_AGE = "3650000d"
_MIN_FILE_BYTES = 256 * 1024
_FILES_PER_COPY = 100_000


def read_landing_stream(
    spark: SparkSession, landing_dir: str, schema: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` with an explicit schema, regardless of file age."""
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": _MAX_FILE_AGE}
    return spark.readStream.schema(schema).options(**options).parquet(landing_dir)


def replay_table(
    spark: SparkSession, path: str, schema: str, job_dir: str, num_batches: int = 3
) -> DataFrame:
    """Replay a table as a stream of about ``num_batches`` batches, regardless of its file count.

    A batch consists of whole files, so the table is first copied into smaller files under
    ``job_dir``. The copy is itself a checkpointed stream, so each call copies only new files. Use
    ``read_landing_stream`` to stream a table without copying it.
    """
    source_df = spark.read.schema(schema).parquet(path)
    # Write enough files for each batch to saturate the executors, but avoid tiny files.
    max_files_per_batch = 1 + input_bytes(source_df) // (num_batches * _MIN_FILE_BYTES)
    num_files = num_batches * min(
        max_files_per_batch, spark.sparkContext.defaultParallelism
    )
    # The streaming file source rejects a single file path, but accepts a glob that matches it.
    source_path = f"{path[:-1]}[{path[-1]}]" if is_file(spark, path) else path
    replay_dir = join_path(job_dir, "replay")
    staging_dir = join_path(replay_dir, "pieces")
    writer = read_landing_stream(
        spark, source_path, schema, _FILES_PER_COPY
    ).writeStream.format("parquet")
    writer = writer.options(
        path=staging_dir, maxRecordsPerFile=math.ceil(source_df.count() / num_files)
    )
    start(writer, replay_dir, interval=None).awaitTermination()
    num_staged_files = len(spark.read.schema(schema).parquet(staging_dir).inputFiles())
    return read_landing_stream(
        spark, staging_dir, schema, max(math.ceil(num_staged_files / num_batches), 1)
    )
