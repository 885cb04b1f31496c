"""Warehouse table loads. Each writes a table and returns a result read back from it."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.plans.common import (
    TRIP_FIELDS_SQL,
    ENRICHED_CTE_SQL,
    enrichment_sql,
    open_output_store,
    read_enriched,
)
from kerbside.plans.files import DELIVERED_LINES_SQL
from kerbside.session import bulk_load_session
from kerbside.sources.tables import read_table
from kerbside.warehouse.backlog import process_backlog
from kerbside.warehouse.cube import DIMENSIONS, read_cube, store_cube
from kerbside.warehouse.current_trips import current_trips, merge_messages
from kerbside.warehouse.daily_counts import monthly_pickup_counts, store_daily_counts
from kerbside.warehouse.enriched_table import load_months, summarize_months
from kerbside.warehouse.monthly_totals import apply_deliveries, read_monthly_totals
from kerbside.warehouse.trip_history import record_versions, trip_versions


def enriched_table_load(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    backfill: str = "2023-01",
) -> DataFrame:
    """Write enriched trips partitioned by month, backfill one month, and summarize the table."""
    store = open_output_store(spark, output)
    trips = read_enriched(bulk_load_session(spark), data_dir)
    for months in (None, [backfill]):
        load_months(store, trips, months)
        store.commit()
    return summarize_months(store)


ENRICHED_TABLE_LOAD_SQL = f"""{ENRICHED_CTE_SQL}
SELECT year_month, count(*) AS row_count, count(DISTINCT date) AS days,
       sum(driver_total_pay) AS driver_pay_sum
FROM enriched GROUP BY 1"""


def daily_count_rollup(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily route counts and roll them up to monthly pickup counts."""
    store = open_output_store(spark, output)
    store_daily_counts(store, read_enriched(spark, data_dir))
    store.commit()
    return monthly_pickup_counts(store)


DAILY_COUNT_ROLLUP_SQL = f"""{ENRICHED_CTE_SQL}
SELECT year_month, business, pickup_location, count(*) AS trip_count,
       count(DISTINCT [date, dropoff_location]) AS daily_rows
FROM enriched GROUP BY 1, 2, 3"""


def trip_cube(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a cube of trip aggregates over business, month, boroughs and time of day."""
    store = open_output_store(spark, output)
    store_cube(store, read_enriched(spark, data_dir))
    store.commit()
    return read_cube(store)


_GROUPED_SQL = ", ".join(
    f"if(grouping({name}) = 0, '{name}', NULL)" for name in DIMENSIONS
)
TRIP_CUBE_SQL = f"""{ENRICHED_CTE_SQL}
SELECT coalesce(nullif(concat_ws(',', {_GROUPED_SQL}), ''), 'all') AS grouped_by,
       {", ".join(DIMENSIONS)}, count(*) AS trip_count,
       count(DISTINCT [pickup_location, dropoff_location]) AS route_count,
       sum(rideshare_profit) AS profit_sum, sum(driver_total_pay) AS driver_pay_sum,
       avg(request_to_pickup) AS average_wait
FROM enriched GROUP BY CUBE ({", ".join(DIMENSIONS)}) HAVING count(*) > 0"""


def incremental_monthly_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Update the stored monthly totals from delivered trip files in incremental batches."""
    deliveries = read_table(spark, data_dir, "trip_files")
    apply_batch = partial(apply_deliveries, zones=read_table(spark, data_dir, "zones"))
    store = process_backlog(
        open_output_store(spark, output), deliveries, "received_at", apply_batch, runs
    )
    return read_monthly_totals(store)


INCREMENTAL_MONTHLY_TOTALS_SQL = f"""WITH {DELIVERED_LINES_SQL},
latest AS (
  SELECT delivery_id FROM checked WHERE accepted QUALIFY
  row_number() OVER (PARTITION BY file_name ORDER BY received_at DESC, delivery_id DESC) = 1),
{enrichment_sql("delivered JOIN latest USING (delivery_id)")}
SELECT business, year_month, count(*) AS trip_count, sum(rideshare_profit) AS profit_sum,
       sum(driver_total_pay) AS driver_pay_sum
FROM enriched GROUP BY 1, 2"""


def trip_corrections_merge(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Merge the trip feed into the current trips table in incremental batches."""
    messages = read_table(spark, data_dir, "trip_feed")
    store = process_backlog(
        open_output_store(spark, output), messages, "sent_at", merge_messages, runs
    )
    return current_trips(store)


TRIP_CORRECTIONS_MERGE_SQL = f"""
SELECT trip_id, message_id, {TRIP_FIELDS_SQL} FROM trip_feed
QUALIFY row_number() OVER (PARTITION BY trip_id ORDER BY sent_at DESC, message_id DESC) = 1
        AND voided IS NOT TRUE"""


def trip_version_history(
    spark: SparkSession, data_dir: str, output: str | None = None, runs: int = 2
) -> DataFrame:
    """Apply the trip feed to the SCD Type 2 trip history table in incremental batches."""
    messages = read_table(spark, data_dir, "trip_feed")
    store = process_backlog(
        open_output_store(spark, output), messages, "sent_at", record_versions, runs
    )
    return trip_versions(store)


TRIP_VERSION_HISTORY_SQL = f"""
SELECT trip_id, row_number() OVER history AS version, message_id,
       floor(epoch(sent_at))::BIGINT AS valid_from, lead(valid_from) OVER history AS valid_to,
       voided IS TRUE AS voided, {TRIP_FIELDS_SQL}
FROM (SELECT DISTINCT * FROM trip_feed)
WINDOW history AS (PARTITION BY trip_id ORDER BY sent_at, message_id)"""
