"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import estimates, waits
from kerbside.functions.calendar import format_date_column
from kerbside.plans.common import read_enriched
from kerbside.sources.tables import read_table


def approx_wait_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of wait time per pickup location."""
    return waits.approx_wait_percentiles(read_enriched(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct spot-to-spot routes, per month and overall."""
    return estimates.approx_distinct_routes(read_table(spark, data_dir, "spot_trips"))


def heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: spot-to-spot routes that account for at least 0.1% of all trips."""
    return estimates.heavy_routes(read_table(spark, data_dir, "spot_trips"))


HEAVY_ROUTES_SQL = """
SELECT src, dst, count(*) AS trip_estimate
FROM spot_trips WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY 1, 2
QUALIFY 1000 * count(*) >= sum(count(*)) OVER ()"""


def stratified_trip_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 1% sample stratified by business and pickup borough."""
    trips = read_enriched(spark, data_dir)
    return format_date_column(estimates.stratified_trip_sample(trips, seed=seed))
