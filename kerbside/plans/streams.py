"""Streaming jobs, backfilled from the stored tables. Each returns the final contents of its sink.

Rerunning a job with the same ``output`` resumes it and processes files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.enrichment import enrich_trips, with_pickup_seconds
from kerbside.functions.calendar import format_date_column
from kerbside.plans.common import (
    SECONDS_SQL,
    ENRICHED_CTE_SQL,
    enrichment_sql,
    resolve_output_folder,
)
from kerbside.plans.files import DELIVERED_LINES_SQL
from kerbside.plans.reports import ENRICHED_TRIPS_SQL, TOP_ROUTES_BY_BUSINESS_SQL
from kerbside.plans.warehouse import TRIP_CORRECTIONS_MERGE_SQL
from kerbside.schema import DELIVERY_SCHEMA, MESSAGE_SCHEMA, TRIP_SCHEMA
from kerbside.sources.tables import read_table, table_path
from kerbside.streaming import feed, ingest, trips
from kerbside.streaming.sources import replay_table


def stream_enriched_trips(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Enrich trips as they arrive and append them to a table exactly once."""
    folder = resolve_output_folder(spark, output)
    trips.start_trip_table(
        _read_enriched_stream(spark, data_dir, folder), folder
    ).awaitTermination()
    return format_date_column(trips.read_trip_table(spark, folder))


STREAM_ENRICHED_TRIPS_SQL = ENRICHED_TRIPS_SQL


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain running totals of trips, profit and driver pay per business and month."""
    folder = resolve_output_folder(spark, output)
    trips.start_running_totals(
        _read_enriched_stream(spark, data_dir, folder), folder
    ).awaitTermination()
    return trips.read_running_totals(spark, folder)


STREAM_MONTHLY_TOTALS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, month, count(*) AS trip_count, sum(rideshare_profit) AS profit_sum,
       sum(driver_total_pay) AS driver_pay_sum
FROM enriched GROUP BY 1, 2"""


def stream_top_routes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a leaderboard of the top ten zone routes by trip count."""
    folder = resolve_output_folder(spark, output)
    trips.start_leaderboard(
        _read_enriched_stream(spark, data_dir, folder), folder
    ).awaitTermination()
    return trips.read_leaderboard(spark, folder)


STREAM_TOP_ROUTES_SQL = TOP_ROUTES_BY_BUSINESS_SQL


def stream_sliding_wait(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track trip count and mean wait per pickup borough in 1-hour windows sliding by 15 minutes."""
    folder = resolve_output_folder(spark, output)
    raw_trips = _replay_input_table(spark, data_dir, "trips", TRIP_SCHEMA, folder)
    enriched_trips = _enrich(with_pickup_seconds(raw_trips), data_dir)
    trips.start_wait_monitor(enriched_trips, folder).awaitTermination()
    return trips.read_wait_windows(spark, folder)


STREAM_SLIDING_WAIT_SQL = f"""{ENRICHED_CTE_SQL},
windows AS (
  SELECT *, floor(seconds / 900)::BIGINT * 900 - unnest([0, 900, 1800, 2700]) AS window_start
  FROM enriched WHERE date IS NOT NULL)
SELECT window_start, pickup_borough, count(*) AS trip_count, avg(request_to_pickup) AS average_wait
FROM windows GROUP BY 1, 2"""


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest trip files as they arrive, quarantine invalid ones, and return the load log."""
    folder = resolve_output_folder(spark, output)
    deliveries = _replay_input_table(
        spark, data_dir, "trip_files", DELIVERY_SCHEMA, folder
    )
    ingest.start_ingest(
        deliveries, read_table(spark, data_dir, "zones"), folder
    ).awaitTermination()
    return ingest.read_load_log(spark, folder)


STREAM_CSV_INGEST_SQL = f"""WITH {DELIVERED_LINES_SQL}, {enrichment_sql("delivered")}
SELECT delivery_id, accepted, if(accepted, len(parsed) - 1, 0) AS lines_read,
       count(pickup_location) AS rows_stored, sum(driver_total_pay) AS driver_pay_sum
FROM checked LEFT JOIN enriched USING (delivery_id) GROUP BY 1, 2, 3"""


def stream_corrected_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain daily borough totals, handling corrections, voided trips and duplicates."""
    folder = resolve_output_folder(spark, output)
    messages = _replay_input_table(spark, data_dir, "trip_feed", MESSAGE_SCHEMA, folder)
    zones = read_table(spark, data_dir, "zones")
    feed.start_corrected_totals(messages, zones, folder).awaitTermination()
    return format_date_column(feed.read_corrected_totals(spark, folder))


STREAM_CORRECTED_TOTALS_SQL = f"""WITH {enrichment_sql(f"({TRIP_CORRECTIONS_MERGE_SQL})")}
SELECT pickup_borough, date, count(*) AS trip_count, sum(driver_total_pay) AS driver_pay_sum
FROM enriched GROUP BY 1, 2"""


def stream_late_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate messages and report hourly lateness metrics per business."""
    folder = resolve_output_folder(spark, output)
    messages = _replay_input_table(spark, data_dir, "trip_feed", MESSAGE_SCHEMA, folder)
    feed.start_lateness_monitor(messages, folder).awaitTermination()
    return feed.read_hourly_lateness(spark, folder)


STREAM_LATE_MESSAGES_SQL = f"""
WITH delays AS (
  SELECT DISTINCT message_id, business, epoch(date_trunc('hour', sent_at))::BIGINT AS sent_hour,
         floor(epoch(sent_at))::BIGINT - {SECONDS_SQL} AS delay
  FROM trip_feed)
SELECT business, sent_hour, count(*) AS messages, count(*) FILTER (delay > 3600) AS late_messages,
       count(*) - count(delay) AS undated_messages, max(delay) AS max_delay
FROM delays GROUP BY 1, 2"""


def _replay_input_table(
    spark: SparkSession, data_dir: str, table: str, schema: str, folder: str
) -> DataFrame:
    return replay_table(spark, table_path(spark, data_dir, table), schema, folder)


def _read_enriched_stream(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    return _enrich(
        _replay_input_table(spark, data_dir, "trips", TRIP_SCHEMA, folder), data_dir
    )


def _enrich(stream: DataFrame, data_dir: str) -> DataFrame:
    static_trips, zones = (
        read_table(stream.sparkSession, data_dir, name) for name in ("trips", "zones")
    )
    return enrich_trips(stream, zones, history=static_trips)
