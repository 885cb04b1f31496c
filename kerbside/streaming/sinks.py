"""Streaming sinks with exactly-once semantics."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbside.session import SHUFFLE_PARTITIONS, derive_session, shuffle_partitions
from kerbside.sources.filesystem import join_path
from kerbside.sources.store import TableStore

_LAST_BATCH_KEY = "last_batch"
_MAX_STATE_PARTITIONS = 32


def start(
    writer: DataStreamWriter, job_dir: str, interval: str | None
) -> StreamingQuery:
    """Start a query with its checkpoint in ``job_dir``."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint_dir = join_path(job_dir, "checkpoint")
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def start_update_sink(
    stream_df: DataFrame,
    job_dir: str,
    process_batch: Callable[[TableStore, DataFrame], object],
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch`` on each batch and commit its changes to the store at ``job_dir``.

    The batch ID is committed with the tables, which makes the sink idempotent when Spark replays
    a batch after a restart.
    """
    store = TableStore(stream_df.sparkSession, job_dir)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_batch_id = store.notes.get(_LAST_BATCH_KEY, -1)
        if batch_id < last_batch_id:
            raise RuntimeError(
                f"the checkpoint in {job_dir} is older than the tables beside it"
            )
        if batch_id == last_batch_id:
            # A stateful operator saves its state only when its output is consumed.
            batch_df.write.format("noop").mode("append").save()
            return
        process_batch(store, batch_df)
        store.notes[_LAST_BATCH_KEY] = batch_id
        store.commit()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(commit_batch)
    return start(writer, job_dir, interval)


def start_overwrite_sink(
    aggregated_df: DataFrame, job_dir: str, table: str, interval: str | None = None
) -> StreamingQuery:
    """Overwrite a table after each batch with the complete output of a low-cardinality aggregation.

    Spark saves one state store per shuffle partition after every batch, so with a large cluster's
    partition count most of them would be empty. The query therefore runs in a separate session
    with fewer shuffle partitions.
    """
    spark = aggregated_df.sparkSession

    def overwrite_table(store: TableStore, batch_df: DataFrame) -> None:
        store.replace(table, batch_df)

    num_partitions = min(
        shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    query_session = derive_session(
        spark, {SHUFFLE_PARTITIONS: str(min(num_partitions, _MAX_STATE_PARTITIONS))}
    )
    view_name = f"aggregate_{uuid4().hex}"
    aggregated_df.createGlobalTempView(view_name)
    stream_df = query_session.table(f"global_temp.{view_name}")
    spark.catalog.dropGlobalTempView(view_name)
    return start_update_sink(
        stream_df, job_dir, overwrite_table, interval, output_mode="complete"
    )
