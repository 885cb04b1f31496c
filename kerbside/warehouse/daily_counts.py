"""Daily trip counts by business and route, pre-aggregated to serve coarser rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from kerbside.analytics.tallies import aggregate_trips
from kerbside.functions.calendar import year_month
from kerbside.schema import ROUTE_COLUMNS
from kerbside.sources.store import TableStore

_TABLE = "daily_counts"


def store_daily_counts(store: TableStore, trips: DataFrame) -> None:
    """Aggregate the enriched trips and overwrite the daily counts table."""
    group_keys = ("date", "business", *ROUTE_COLUMNS)
    store.replace(
        _TABLE, aggregate_trips(trips, *group_keys).select(*group_keys, "trip_count")
    )


def monthly_pickup_counts(store: TableStore) -> DataFrame:
    """Return trip counts and daily row counts by month, business and pickup location."""
    return (
        store.read(_TABLE)
        .groupBy(
            year_month(col("date")).alias("year_month"), "business", "pickup_location"
        )
        .agg(F.sum("trip_count").alias("trip_count"), count("*").alias("daily_rows"))
    )
