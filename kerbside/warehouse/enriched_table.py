"""Enriched trips in a typed, month-partitioned table, so raw strings are parsed only once."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from kerbside.functions.calendar import month_start, year_month
from kerbside.sources.store import TableStore

_TABLE = "enriched_trips"


def load_months(
    store: TableStore, trips: DataFrame, months: Sequence[str] | None = None
) -> None:
    """Overwrite the whole table, or only the given ``yyyy-MM`` partitions, with enriched trips."""
    output_df = trips.withColumn("year_month", year_month(col("date")))
    partition_dates = _month_start_dates(months)
    if partition_dates is not None:
        output_df = output_df.filter(month_start("date").isin(partition_dates))
    # Each task sorts its rows by partition key, which is much faster for dates than for strings.
    store.replace(_TABLE, output_df, month_start("date"), partition_dates)


def read_months(
    store: TableStore, months: Sequence[str | None] | None = None
) -> DataFrame:
    """Read all trips, or only the given months. Null dates are in the ``None`` partition."""
    return store.read(_TABLE, _month_start_dates(months))


def summarize_months(store: TableStore) -> DataFrame:
    """Return row count, distinct days and total driver pay per month, for load reconciliation."""
    return (
        read_months(store)
        .groupBy("year_month")
        .agg(
            count("*").alias("row_count"),
            count_distinct("date").alias("days"),
            F.sum("driver_total_pay").alias("driver_pay_sum"),
        )
    )


def _month_start_dates(months: Sequence[str | None] | None) -> list[date | None] | None:
    if months is None:
        return None
    return [
        None if month is None else date.fromisoformat(f"{month}-01") for month in months
    ]
