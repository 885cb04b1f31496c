"""Streaming jobs over enriched trips, produced by applying ``enrich_trips`` to a raw stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, sequence
from pyspark.sql.streaming import StreamingQuery

from kerbside.analytics.reports import top_routes_by_business
from kerbside.analytics.tallies import (
    FINANCIAL_TOTAL_COLUMNS,
    mean_expr,
    aggregate_trips,
)
from kerbside.functions.calendar import interval_start, to_utc_date, year_month
from kerbside.sources.filesystem import join_path
from kerbside.sources.scratch import ScratchTable
from kerbside.sources.store import TableStore, collect_partition_values
from kerbside.streaming.sinks import start, start_overwrite_sink, start_update_sink

_TRIPS_TABLE = "enriched_trips"
_TOTALS_TABLE = "running_totals"
_LEADERBOARD_TABLE = "top_routes"
_WAIT_WINDOWS_TABLE = "wait_windows"


def start_trip_table(
    trips: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append trips to a table. The file sink's metadata log hides uncommitted files."""
    writer = trips.writeStream.format("parquet").option(
        "path", join_path(job_dir, _TRIPS_TABLE)
    )
    return start(writer, job_dir, interval)


def read_trip_table(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the trips appended so far."""
    return spark.read.parquet(join_path(job_dir, _TRIPS_TABLE))


def start_running_totals(
    trips: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish trip count, profit and driver pay per business and month number after each batch.

    State is bounded at one row per business and month number.
    """
    totals = aggregate_trips(trips, "business", "month").select(
        "business", "month", *FINANCIAL_TOTAL_COLUMNS
    )
    return start_overwrite_sink(totals, job_dir, _TOTALS_TABLE, interval)


def read_running_totals(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the latest published running totals."""
    return TableStore(spark, job_dir).read(_TOTALS_TABLE)


def start_leaderboard(
    trips: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Publish the ten busiest zone routes after each batch. The state is one row per route."""
    return start_overwrite_sink(
        top_routes_by_business(trips), job_dir, _LEADERBOARD_TABLE, interval
    )


def read_leaderboard(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the latest published ranking of the busiest routes."""
    return TableStore(spark, job_dir).read(_LEADERBOARD_TABLE)


def start_wait_monitor(
    trips: DataFrame,
    job_dir: str,
    interval: str | None = None,
    window_seconds: int = 3600,
    slide_seconds: int = 900,
) -> StreamingQuery:
    """Maintain trip counts and wait times per pickup borough over sliding event-time windows.

    Requires a ``pickup_seconds`` column. Each batch is pre-aggregated per slide interval, then
    exploded into the overlapping windows. The stored table holds the state, partitioned by month:
    a late trip rewrites only the affected months, and the others are not read.
    """
    if window_seconds % slide_seconds:
        raise ValueError("a window must last a whole number of slides")
    metric_cols = ("trip_count", "wait_sum", "wait_count")
    slide_start = interval_start(col("pickup_seconds"), slide_seconds).alias("slide")
    earliest_start = col("slide") - window_seconds + slide_seconds
    window_start = explode(sequence(earliest_start, "slide", lit(slide_seconds))).alias(
        "window_start"
    )
    month = year_month(to_utc_date(col("window_start")))

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        slide_totals = aggregate_trips(batch_df, slide_start, "pickup_borough")
        with ScratchTable(
            slide_totals.select("slide", "pickup_borough", *metric_cols)
        ) as staged_df:
            deltas = staged_df.select(
                window_start, "pickup_borough", *metric_cols
            ).withColumn("month", month)
            months = collect_partition_values(deltas, "month")
            window_totals = (
                store.read_with(_WAIT_WINDOWS_TABLE, deltas, months)
                .groupBy("month", "window_start", "pickup_borough")
                .agg(*(F.sum(name).alias(name) for name in metric_cols))
            )
            store.replace(_WAIT_WINDOWS_TABLE, window_totals, "month", months)

    return start_update_sink(
        trips.filter(isnotnull("pickup_seconds")), job_dir, process_batch, interval
    )


def read_wait_windows(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read trip count and mean wait per pickup borough and ``window_start`` (in Unix seconds)."""
    window_totals = TableStore(spark, job_dir).read(_WAIT_WINDOWS_TABLE)
    average_wait = mean_expr("wait").alias("average_wait")
    return window_totals.select(
        "window_start", "pickup_borough", "trip_count", average_wait
    )
