"""Trip-level ranking queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import rankings
from kerbside.functions.calendar import format_date_column
from kerbside.plans.common import ENRICHED_CTE_SQL, read_enriched


def best_paid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 trips by driver pay across the full history."""
    return format_date_column(rankings.best_paid_trips(read_enriched(spark, data_dir)))


BEST_PAID_TRIPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT date, business, pickup_location, dropoff_location, driver_total_pay
FROM enriched ORDER BY driver_total_pay DESC, 1, 2, 3, 4 LIMIT 30"""


def longest_waits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five longest wait times per pickup location and month."""
    return format_date_column(rankings.longest_waits(read_enriched(spark, data_dir)))


LONGEST_WAITS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, month, date, business, request_to_pickup FROM enriched
QUALIFY row_number() OVER (PARTITION BY pickup_location, month
                           ORDER BY request_to_pickup DESC, date, business) <= 5"""


def pay_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to trips by descending driver pay within each pickup location."""
    return format_date_column(rankings.pay_positions(read_enriched(spark, data_dir)))


PAY_POSITIONS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location,
       row_number() OVER (PARTITION BY pickup_location
                          ORDER BY driver_total_pay DESC, date, business) AS pay_position,
       driver_total_pay, date, business
FROM enriched"""


def trips_by_month_and_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to all trips, ordered by month and profit, both descending."""
    return format_date_column(
        rankings.trips_by_month_and_profit(read_enriched(spark, data_dir))
    )


TRIPS_BY_MONTH_AND_PROFIT_SQL = f"""{ENRICHED_CTE_SQL}
SELECT row_number() OVER (ORDER BY month DESC, rideshare_profit DESC, date, business,
                                   pickup_location) AS sort_position,
       month, rideshare_profit, date, business, pickup_location
FROM enriched"""
