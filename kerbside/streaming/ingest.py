"""Incremental ingestion of delivered trip files."""

from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, when
from pyspark.sql.streaming import StreamingQuery

from kerbside.analytics.enrichment import enrich_trips
from kerbside.analytics.tallies import aggregate_trips
from kerbside.functions.calendar import year_month
from kerbside.functions.literals import typed_literal
from kerbside.operators.joins import lookup
from kerbside.operators.skew import repartition_small_input
from kerbside.sources.deliveries import (
    OK,
    list_deliveries,
    read_deliveries,
    scan_deliveries,
    add_validation_columns,
)
from kerbside.sources.store import TableStore
from kerbside.streaming.sinks import start_update_sink

_TRIPS_TABLE = "delivered_trips"
_QUARANTINE_TABLE = "refused_files"
_LOAD_LOG_TABLE = "load_record"


def start_ingest(
    deliveries: DataFrame, zones: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Enrich and store trips from valid files, quarantine invalid files, and log both."""
    return start_update_sink(
        deliveries, job_dir, partial(_load_deliveries, zones=zones), interval
    )


def ingest_folder(
    landing_dir: str, zones: DataFrame, job_dir: str, files_per_batch: int = 1000
) -> None:
    """Ingest the CSV files in ``landing_dir`` not yet in the load log, as ``start_ingest`` would.

    Spark's file source reads each path only once and skips empty files, which would lose
    deliveries. The directory is therefore listed on each call, so archive loaded files
    periodically. Each batch is committed with its load log entries, so calling again resumes an
    interrupted run.
    """
    spark = zones.sparkSession
    store = TableStore(spark, job_dir)
    files = list_deliveries(spark, landing_dir)
    if store.has(_LOAD_LOG_TABLE):
        id_col = explode(typed_literal(list(files), "array<bigint>")).alias(
            "delivery_id"
        )
        listed_ids = spark.sql("SELECT 1").select(id_col)
        logged_ids = store.read(_LOAD_LOG_TABLE).select("delivery_id")
        for (delivery_id,) in lookup(
            logged_ids, listed_ids, "delivery_id", "left_semi"
        ).collect():
            del files[delivery_id]
    pending_files = iter(files.items())
    while batch := dict(islice(pending_files, files_per_batch)):
        _load_deliveries(store, read_deliveries(spark, batch), zones)
        store.commit()


def read_delivered_trips(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the enriched trips loaded so far, each with its ``delivery_id``."""
    return TableStore(spark, job_dir).read(_TRIPS_TABLE)


def read_quarantined_files(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the quarantined deliveries in full, with their rejection reasons."""
    return TableStore(spark, job_dir).read(_QUARANTINE_TABLE)


def read_load_log(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the load log: one row per delivery with its acceptance status and load metrics."""
    return TableStore(spark, job_dir).read(_LOAD_LOG_TABLE)


def _load_deliveries(
    store: TableStore, deliveries: DataFrame, zones: DataFrame
) -> None:
    """Read and validate each file once, then append to the trip, quarantine and load log tables.

    Trips are partitioned by month.
    """
    validated_df = add_validation_columns(
        repartition_small_input(deliveries, "delivery_id")
    ).persist()
    is_accepted = col("status") == OK
    try:
        store.append(_QUARANTINE_TABLE, validated_df.filter(~is_accepted))
        trips = enrich_trips(scan_deliveries(validated_df), zones)
        written_df = store.append(_TRIPS_TABLE, trips, year_month(col("date")))
        read_metrics = validated_df.select(
            "delivery_id",
            is_accepted.alias("accepted"),
            when(is_accepted, col("data_lines")).otherwise(0).alias("lines_read"),
        )
        write_metrics = aggregate_trips(written_df, "delivery_id").selectExpr(
            "delivery_id", "trip_count AS rows_stored", "driver_pay_sum"
        )
        store.append(
            _LOAD_LOG_TABLE,
            read_metrics.join(write_metrics, "delivery_id", "left").fillna(
                {"rows_stored": 0}
            ),
        )
    finally:
        validated_df.unpersist()
