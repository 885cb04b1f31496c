"""Basic aggregations for exploring a trips table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kerbside.analytics.enrichment import cast_trip_columns
from kerbside.analytics.tallies import mean_expr, aggregate_trips
from kerbside.operators.ranking import descending_order
from kerbside.plans.common import ENRICHED_CTE_SQL, read_enriched
from kerbside.schema import ROUTE_COLUMNS
from kerbside.sources.tables import read_table


def raw_trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips, for reconciliation with the row count after enrichment."""
    return read_table(spark, data_dir, "trips").agg(count("*").alias("row_count"))


RAW_TRIP_COUNT_SQL = "SELECT count(*) AS row_count FROM trips"


def seasonal_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw trips per month across all years, grouping unparseable dates under null."""
    trips = cast_trip_columns(read_table(spark, data_dir, "trips"))
    return aggregate_trips(trips, "month").select("month", "trip_count")


SEASONAL_VOLUME_SQL = (
    f"{ENRICHED_CTE_SQL} SELECT month, count(*) AS trip_count FROM typed GROUP BY 1"
)


def service_class_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per pair of pickup and drop-off service zones."""
    keys = ("pickup_service_zone", "dropoff_service_zone")
    return aggregate_trips(read_enriched(spark, data_dir), *keys).select(
        *keys, "trip_count"
    )


SERVICE_CLASS_FLOWS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_service_zone, dropoff_service_zone, count(*) AS trip_count
FROM enriched GROUP BY 1, 2"""


def profit_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum profit per business and pickup location."""
    keys = ("business", "pickup_location")
    return aggregate_trips(read_enriched(spark, data_dir), *keys).select(
        *keys, "profit_sum"
    )


PROFIT_BY_LOCATION_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, pickup_location, sum(rideshare_profit) AS profit_sum FROM enriched GROUP BY 1, 2"""


def takings_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue (driver pay plus operator profit) per pickup location."""
    revenue = (col("driver_pay_sum") + col("profit_sum")).alias("takings")
    location_totals = aggregate_trips(read_enriched(spark, data_dir), "pickup_location")
    return location_totals.select(
        "pickup_location", "driver_pay_sum", "profit_sum", revenue
    )


TAKINGS_BY_LOCATION_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, sum(driver_total_pay) AS driver_pay_sum,
       sum(rideshare_profit) AS profit_sum, driver_pay_sum + profit_sum AS takings
FROM enriched GROUP BY 1"""


def wait_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean wait time per business and pickup borough."""
    keys = ("business", "pickup_borough")
    mean_wait = mean_expr("wait").alias("average_wait")
    return aggregate_trips(read_enriched(spark, data_dir), *keys).select(
        *keys, mean_wait
    )


WAIT_BY_BOROUGH_SQL = f"""{ENRICHED_CTE_SQL}
SELECT business, pickup_borough, avg(request_to_pickup) AS average_wait
FROM enriched GROUP BY 1, 2"""


def routes_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct routes served by each business."""
    return read_enriched(spark, data_dir).select("business", *ROUTE_COLUMNS).distinct()


ROUTES_SERVED_SQL = f"""{ENRICHED_CTE_SQL}
SELECT DISTINCT business, pickup_location, dropoff_location FROM enriched"""


def rare_routes(spark: SparkSession, data_dir: str, max_trips: int = 5) -> DataFrame:
    """Return routes with at most ``max_trips`` trips, too few to publish statistics on."""
    routes = aggregate_trips(read_enriched(spark, data_dir), *ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS, "trip_count"
    )
    return routes.filter(col("trip_count") <= max_trips)


RARE_ROUTES_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_location, dropoff_location, count(*) AS trip_count
FROM enriched GROUP BY 1, 2 HAVING trip_count <= 5"""


def zones_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone name, sorted alphabetically with nulls first."""
    return _count_zone_pickups(spark, data_dir).orderBy("pickup_zone")


_ZONE_PICKUPS_SQL = f"""{ENRICHED_CTE_SQL}
SELECT pickup_zone, count(*) AS trip_count FROM enriched GROUP BY 1"""
ZONES_BY_NAME_SQL = f"{_ZONE_PICKUPS_SQL} ORDER BY pickup_zone NULLS FIRST"


def zones_by_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone name, sorted by descending trip count."""
    return _count_zone_pickups(spark, data_dir).orderBy(
        *descending_order("trip_count", "pickup_zone")
    )


ZONES_BY_PICKUPS_SQL = f"{_ZONE_PICKUPS_SQL} ORDER BY trip_count DESC, pickup_zone"


def _count_zone_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_trips(read_enriched(spark, data_dir), "pickup_zone").select(
        "pickup_zone", "trip_count"
    )
