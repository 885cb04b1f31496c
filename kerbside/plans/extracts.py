"""Trip-level extracts for downstream teams and tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, try_divide

from kerbside.analytics.enrichment import cast_trip_columns, alias_zone_columns
from kerbside.functions.calendar import format_date_column
from kerbside.functions.labels import (
    borough_route_label,
    business_month_label,
    zone_route_label,
)
from kerbside.operators.joins import lookup
from kerbside.plans.common import (
    TRIP_FIELDS_SQL,
    ENRICHED_CTE_SQL,
    read_enriched,
    read_trips_and_zones,
)
from kerbside.schema import MEASURE_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS
from kerbside.sources.tables import read_table

_NAMES_WITH_UNITS = {
    "trip_length": "length_miles",
    "request_to_pickup": "wait_seconds",
    "date": "pickup_unix_seconds",
}


def trip_preview(spark: SparkSession, data_dir: str, rows: int = 20) -> DataFrame:
    """Return up to ``rows`` arbitrary raw trips, scanning only as many files as needed."""
    return read_table(spark, data_dir, "trips").limit(rows)


def trip_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer, date and driver pay amount for each enriched trip."""
    trips = format_date_column(read_enriched(spark, data_dir))
    return trips.select(
        col("business").alias("payer"),
        col("date").alias("paid_on"),
        col("driver_total_pay").alias("amount"),
    )


TRIP_PAYMENTS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business AS payer, date AS paid_on, driver_total_pay AS amount FROM enriched"""


def trips_with_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw trips with columns renamed to include their units."""
    return read_table(spark, data_dir, "trips").withColumnsRenamed(_NAMES_WITH_UNITS)


TRIPS_WITH_UNITS_SQL = """
SELECT * RENAME (trip_length AS length_miles, request_to_pickup AS wait_seconds,
                 date AS pickup_unix_seconds)
FROM trips"""


def trips_without_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop pay and profit from the raw trips so they can be shared with transport planners."""
    return read_table(spark, data_dir, "trips").drop(
        "driver_total_pay", "rideshare_profit"
    )


TRIPS_WITHOUT_MONEY_SQL = (
    "SELECT * EXCLUDE (driver_total_pay, rideshare_profit) FROM trips"
)


def trips_with_pickup_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join raw trips to their pickup zone, keeping trips with an unmatched drop-off location."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    return lookup(trips, alias_zone_columns(zones, "pickup"), "pickup_location")


TRIPS_WITH_PICKUP_ZONE_SQL = """
SELECT trips.*, borough AS pickup_borough, zone AS pickup_zone, service_zone AS pickup_service_zone
FROM trips JOIN zones ON locationid = pickup_location"""


def trip_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw trip's business and its four measures cast to numeric values."""
    return _read_typed_trips(spark, data_dir).select("business", *MEASURE_COLUMNS)


TRIP_MEASURES_SQL = (
    f"{ENRICHED_CTE_SQL} SELECT business, {', '.join(MEASURE_COLUMNS)} FROM typed"
)


def trip_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and UTC date of each raw trip."""
    return _read_typed_trips(spark, data_dir).select(*ROUTE_COLUMNS, "date")


TRIP_DAYS_SQL = (
    f"{ENRICHED_CTE_SQL} SELECT pickup_location, dropoff_location, date FROM typed"
)


def trips_of_month(spark: SparkSession, data_dir: str, month: int = 1) -> DataFrame:
    """Return typed trips for the given month (January by default) across all years."""
    return (
        _read_typed_trips(spark, data_dir)
        .filter(col("month") == month)
        .select(*TRIP_COLUMNS)
    )


TRIPS_OF_MONTH_SQL = (
    f"{ENRICHED_CTE_SQL} SELECT {TRIP_FIELDS_SQL} FROM typed WHERE month = 1"
)


def losses_in_period(
    spark: SparkSession, data_dir: str, period: str = "night"
) -> DataFrame:
    """Return typed trips with negative profit for the given time of day (night by default)."""
    is_loss_in_period = (col("time_of_day") == period) & (col("rideshare_profit") < 0)
    return (
        _read_typed_trips(spark, data_dir)
        .filter(is_loss_in_period)
        .select(*TRIP_COLUMNS)
    )


LOSSES_IN_PERIOD_SQL = f"""{ENRICHED_CTE_SQL}
SELECT {TRIP_FIELDS_SQL} FROM typed WHERE time_of_day = 'night' AND rideshare_profit < 0"""


def borough_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched trip's pickup and drop-off boroughs, flagging cross-borough trips."""
    borough_cols = ("pickup_borough", "dropoff_borough")
    trips = read_enriched(spark, data_dir).select(
        "business", *borough_cols, "trip_length"
    )
    return trips.withColumn(
        "left_borough", col(borough_cols[0]) != col(borough_cols[1])
    )


BOROUGH_CROSSINGS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, pickup_borough, dropoff_borough, trip_length,
       pickup_borough <> dropoff_borough AS left_borough
FROM enriched"""


def trip_report_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip's driver pay with its grouping labels in the monthly and borough reports."""
    return read_enriched(spark, data_dir).select(
        business_month_label().alias("business_month"),
        borough_route_label().alias("borough_route"),
        "driver_total_pay",
    )


TRIP_REPORT_LABELS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT concat_ws('-', business, month) AS business_month,
       concat_ws(' to ', pickup_borough, dropoff_borough) AS borough_route, driver_total_pay
FROM enriched"""


def trip_route_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enriched trip's zone route label, which is null if either zone name is null."""
    trips = read_enriched(spark, data_dir)
    return trips.select("business", *ROUTE_COLUMNS, zone_route_label().alias("route"))


TRIP_ROUTE_NAMES_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, pickup_location, dropoff_location, pickup_zone || ' to ' || dropoff_zone AS route
FROM enriched"""


def trip_pay_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute driver pay per mile for each raw trip; null for zero-length trips."""
    rate = try_divide("driver_total_pay", "trip_length").alias("pay_per_mile")
    return _read_typed_trips(spark, data_dir).select(
        "business", "trip_length", "driver_total_pay", rate
    )


TRIP_PAY_PER_MILE_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, trip_length, driver_total_pay,
       driver_total_pay::DOUBLE / nullif(trip_length, 0)::DOUBLE AS pay_per_mile
FROM typed"""


def _read_typed_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return format_date_column(cast_trip_columns(read_table(spark, data_dir, "trips")))
