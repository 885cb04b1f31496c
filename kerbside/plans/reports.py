"""The enriched trips and the standard reports built from them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reports
from kerbside.functions.calendar import format_date_column
from kerbside.jobs.trip_reports import export_monthly, check_exports_absent
from kerbside.plans.common import (
    TRIP_FIELDS_SQL,
    ENRICHED_CTE_SQL,
    resolve_output_folder,
    read_enriched,
)
from kerbside.sources.scratch import checkpoint


def enriched_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips with pickup and drop-off zone attributes, date, month and typed measures."""
    return format_date_column(read_enriched(spark, data_dir))


ENRICHED_TRIPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT {TRIP_FIELDS_SQL}, pickup_borough, pickup_zone, pickup_service_zone,
       dropoff_borough, dropoff_zone, dropoff_service_zone, month
FROM enriched"""


def enriched_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the trips that match both zone lookups."""
    return reports.enriched_trip_count(read_enriched(spark, data_dir))


ENRICHED_TRIP_COUNT_SQL = (
    f"{ENRICHED_CTE_SQL} SELECT count(*) AS row_count FROM enriched"
)


def monthly_trip_counts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Trips per business and month, also exported as ``trip_counts1.csv``."""
    return _compute_and_export(reports.monthly_trip_counts, spark, data_dir, output)


MONTHLY_TRIP_COUNTS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT concat_ws('-', e.business, month) AS business, count(*) AS count
FROM enriched e GROUP BY e.business, month"""


def monthly_profit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return operator profit per business and month, and export it as ``profits.csv``."""
    return _compute_and_export(reports.monthly_profit, spark, data_dir, output)


MONTHLY_PROFIT_SQL = f"""{ENRICHED_CTE_SQL}
SELECT concat_ws('-', e.business, month) AS business, sum(rideshare_profit) AS profit_sum
FROM enriched e GROUP BY e.business, month"""


def monthly_driver_pay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Driver pay per business and month, also exported as ``driver_pay.csv``."""
    return _compute_and_export(reports.monthly_driver_pay, spark, data_dir, output)


MONTHLY_DRIVER_PAY_SQL = f"""{ENRICHED_CTE_SQL}
SELECT concat_ws('-', e.business, month) AS business, sum(driver_total_pay) AS driver_pay_sum
FROM enriched e GROUP BY e.business, month"""


def top_pickup_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five pickup boroughs by trip count."""
    return reports.top_pickup_boroughs(read_enriched(spark, data_dir))


TOP_PICKUP_BOROUGHS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_borough, month, count(*) AS trip_count FROM enriched GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, pickup_borough) <= 5"""


def top_dropoff_boroughs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each month's top five drop-off boroughs by trip count."""
    return reports.top_dropoff_boroughs(read_enriched(spark, data_dir))


TOP_DROPOFF_BOROUGHS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT dropoff_borough, month, count(*) AS trip_count FROM enriched GROUP BY 1, 2
QUALIFY row_number() OVER (PARTITION BY month ORDER BY trip_count DESC, dropoff_borough) <= 5"""


def top_borough_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 30 directed borough routes by total driver pay."""
    return reports.top_borough_routes(read_enriched(spark, data_dir))


TOP_BOROUGH_ROUTES_SQL = f"""{ENRICHED_CTE_SQL}
SELECT concat_ws(' to ', pickup_borough, dropoff_borough) AS route,
       sum(driver_total_pay) AS total_profit
FROM enriched GROUP BY pickup_borough, dropoff_borough
ORDER BY total_profit DESC, pickup_borough, dropoff_borough LIMIT 30"""


def avg_pay_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average driver pay by time of day."""
    return reports.avg_pay_by_time_of_day(read_enriched(spark, data_dir))


AVG_PAY_BY_TIME_OF_DAY_SQL = f"""{ENRICHED_CTE_SQL}
SELECT time_of_day, avg(driver_total_pay) AS average_driver_total_pay FROM enriched GROUP BY 1"""


def avg_length_by_time_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return average trip length by time of day."""
    return reports.avg_length_by_time_of_day(read_enriched(spark, data_dir))


AVG_LENGTH_BY_TIME_OF_DAY_SQL = f"""{ENRICHED_CTE_SQL}
SELECT time_of_day, avg(trip_length) AS average_trip_length FROM enriched GROUP BY 1"""


def earning_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return driver earnings per mile by time of day."""
    return reports.earning_per_mile(read_enriched(spark, data_dir))


EARNING_PER_MILE_SQL = f"""{ENRICHED_CTE_SQL}
SELECT time_of_day,
       avg(driver_total_pay)::FLOAT::DOUBLE / nullif(avg(trip_length)::FLOAT::DOUBLE, 0)
         AS average_earning_per_mile
FROM enriched WHERE time_of_day IS NOT NULL GROUP BY 1"""


def daily_wait_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average wait time for each day in January, longest first."""
    return format_date_column(reports.daily_wait_time(read_enriched(spark, data_dir)))


DAILY_WAIT_TIME_SQL = f"""{ENRICHED_CTE_SQL}
SELECT date, avg(request_to_pickup) AS request_to_pickup FROM enriched WHERE month = 1 GROUP BY 1"""


def low_volume_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (pickup borough, time of day) groups with at most 1,000 trips."""
    return reports.low_volume_pickups(read_enriched(spark, data_dir))


LOW_VOLUME_PICKUPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_borough, time_of_day, count(*) AS trip_count
FROM enriched GROUP BY 1, 2 HAVING trip_count <= 1000"""


def evening_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count evening trips per pickup borough."""
    return reports.evening_pickups(read_enriched(spark, data_dir))


EVENING_PICKUPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_borough, time_of_day, count(*) AS trip_count
FROM enriched WHERE time_of_day = 'evening' GROUP BY 1, 2"""


def corridor_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trips from Brooklyn to Staten Island, with their pickup zones."""
    return reports.corridor_trips(read_enriched(spark, data_dir))


CORRIDOR_TRIPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_borough, dropoff_borough, pickup_zone
FROM enriched WHERE pickup_borough = 'Brooklyn' AND dropoff_borough = 'Staten Island'"""


def corridor_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of trips from Brooklyn to Staten Island."""
    return reports.corridor_trip_count(read_enriched(spark, data_dir))


CORRIDOR_TRIP_COUNT_SQL = f"SELECT count(*) AS trip_count FROM ({CORRIDOR_TRIPS_SQL})"


def routes_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per directed zone route, pivoted by business and zero-filled."""
    return reports.routes_by_business(read_enriched(spark, data_dir))


ROUTES_BY_BUSINESS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_zone || ' to ' || dropoff_zone AS route,
       count(*) FILTER (business = 'Uber') AS uber_count,
       count(*) FILTER (business = 'Lyft') AS lyft_count,
       uber_count + lyft_count AS total_count
FROM enriched GROUP BY 1"""


def top_routes_by_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten directed zone routes by trip count, pivoted by business."""
    return reports.top_routes_by_business(read_enriched(spark, data_dir))


TOP_ROUTES_BY_BUSINESS_SQL = (
    f"{ROUTES_BY_BUSINESS_SQL} ORDER BY total_count DESC, route LIMIT 10"
)


def _compute_and_export(
    report: Callable[[DataFrame], DataFrame],
    spark: SparkSession,
    data_dir: str,
    output: str | None,
) -> DataFrame:
    """Export and return a monthly report, checkpointing it to avoid recomputation."""
    folder = resolve_output_folder(spark, output)
    check_exports_absent(spark, folder, [report.__name__])
    report_df = checkpoint(report(read_enriched(spark, data_dir)))
    export_monthly(report.__name__, report_df, folder)
    return report_df
