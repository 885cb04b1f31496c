"""Route-level metrics. A route is a directed pair of pickup and drop-off locations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, greatest, least, try_divide

from kerbside.analytics.tallies import mean_expr, aggregate_trips
from kerbside.functions.parsing import is_finite
from kerbside.operators.joins import lookup
from kerbside.operators.quantiles import exact_median
from kerbside.schema import ROUTE_COLUMNS
from kerbside.sources.scratch import materialize


def route_summary(trips: DataFrame) -> DataFrame:
    """Build the origin-destination matrix with volume, distance, wait, pay and profit metrics."""
    return aggregate_trips(trips, *ROUTE_COLUMNS).select(
        *ROUTE_COLUMNS,
        "trip_count",
        mean_expr("length").alias("average_trip_length"),
        mean_expr("wait").alias("average_wait"),
        mean_expr("driver_pay").alias("average_driver_total_pay"),
        "profit_sum",
        try_divide(mean_expr("driver_pay"), mean_expr("length")).alias(
            "earning_per_mile"
        ),
    )


def route_imbalance(trips: DataFrame) -> DataFrame:
    """Compare trip counts in both directions per route and period to show where cars return empty.

    ``imbalance`` ranges from -1 (all trips from b to a) to 1 (all trips from a to b).
    """
    pickup, dropoff = map(col, ROUTE_COLUMNS)
    forward_count = col("a_to_b")
    reverse_count = col("b_to_a")
    return (
        trips.filter(pickup != dropoff)
        .groupBy(
            least(pickup, dropoff).alias("location_a"),
            greatest(pickup, dropoff).alias("location_b"),
            "time_of_day",
        )
        .agg(
            count_if(pickup < dropoff).alias("a_to_b"),
            count_if(pickup > dropoff).alias("b_to_a"),
        )
        .withColumn(
            "imbalance",
            (forward_count - reverse_count) / (forward_count + reverse_count),
        )
    )


def route_pay_outliers(
    trips: DataFrame, factor: float = 2.0, min_trips: int = 3
) -> DataFrame:
    """Find trips whose pay falls outside ``[median / factor, median * factor]`` for their route.

    Routes with fewer than ``min_trips`` finite pay values or a non-positive median are skipped.
    The medians are joined back to the trips with a lookup, which avoids sorting trips by route.
    """
    pay = col("driver_total_pay")
    median = col("route_median")
    route_medians = (
        exact_median(trips, ROUTE_COLUMNS, "driver_total_pay")
        .filter((col("value_count") >= min_trips) & (col("median") > 0))
        .select(*ROUTE_COLUMNS, col("median").alias("route_median"))
    )
    trip_pay = trips.select(*ROUTE_COLUMNS, "date", "business", pay)
    return lookup(trip_pay, materialize(route_medians), ROUTE_COLUMNS).filter(
        ~pay.between(median / factor, median * factor) & is_finite(pay)
    )
