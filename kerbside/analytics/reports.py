"""Standard reports on trip volume, financials, rankings and wait times.

Each accepts enriched trips, or pre-aggregated trips that include its grouping columns. ``month`` is
the month number, so the same month in different years falls into one group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc, isnotnull, try_divide

from kerbside.analytics.tallies import mean_expr, aggregate_trips, trip_count_expr
from kerbside.functions.labels import (
    borough_route_label,
    business_month_label,
    zone_route_label,
)
from kerbside.operators.pivot import pivot_sum
from kerbside.operators.ranking import descending_order, top_k, top_n_per_group

# Default businesses and borough corridor for the reports.
BUSINESSES = ("Uber", "Lyft")
CORRIDOR = ("Brooklyn", "Staten Island")


def enriched_trip_count(trips: DataFrame) -> DataFrame:
    """Return the trip count after both zone joins, as a single row."""
    return aggregate_trips(trips).select(col("trip_count").alias("row_count"))


def monthly_trip_counts(trips: DataFrame) -> DataFrame:
    """Count trips per business and month, sorted lexicographically by labels such as ``Uber-1``."""
    return _build_monthly_report(trips, col("trip_count").alias("count"))


def monthly_profit(trips: DataFrame) -> DataFrame:
    """Sum operator profit per business and month, labelled like ``monthly_trip_counts``."""
    return _build_monthly_report(trips, col("profit_sum"))


def monthly_driver_pay(trips: DataFrame) -> DataFrame:
    """Sum driver pay per business and month, labelled like ``monthly_trip_counts``."""
    return _build_monthly_report(trips, col("driver_pay_sum"))


def top_pickup_boroughs(trips: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` pickup boroughs by trip count per month, latest month first."""
    return _top_boroughs_per_month(trips, "pickup_borough", n)


def top_dropoff_boroughs(trips: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` drop-off boroughs by trip count per month, latest month first."""
    return _top_boroughs_per_month(trips, "dropoff_borough", n)


def top_borough_routes(
    trips: DataFrame, k: int = 30, total: str = "driver_pay_sum"
) -> DataFrame:
    """Return the top ``k`` directed borough pairs by earnings.

    ``total_profit`` holds driver pay by default; pass ``total="profit_sum"`` for operator profit.
    """
    routes = aggregate_trips(trips, "pickup_borough", "dropoff_borough")
    top_routes = top_k(
        routes, descending_order(total, "pickup_borough", "dropoff_borough"), k
    )
    return top_routes.select(
        borough_route_label().alias("route"), col(total).alias("total_profit")
    )


def avg_pay_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Compute mean driver pay for each period of the day."""
    mean = mean_expr("driver_pay").alias("average_driver_total_pay")
    return aggregate_trips(trips, "time_of_day").select("time_of_day", mean)


def avg_length_by_time_of_day(trips: DataFrame) -> DataFrame:
    """Compute mean trip length for each period of the day."""
    mean = mean_expr("length").alias("average_trip_length")
    return aggregate_trips(trips, "time_of_day").select("time_of_day", mean)


def earning_per_mile(trips: DataFrame) -> DataFrame:
    """Divide mean pay by mean length per non-null period, both at the measures' float precision."""
    ratio = try_divide(
        mean_expr("driver_pay").cast("float"), mean_expr("length").cast("float")
    )
    period_totals = aggregate_trips(
        trips.filter(isnotnull("time_of_day")), "time_of_day"
    )
    return period_totals.select("time_of_day", ratio.alias("average_earning_per_mile"))


def daily_wait_time(trips: DataFrame, month: int = 1) -> DataFrame:
    """Compute the mean wait for each date in the given month of any year, longest first."""
    return (
        aggregate_trips(trips.filter(col("month") == month), "date")
        .select("date", mean_expr("wait").alias("request_to_pickup"))
        .orderBy(*descending_order("request_to_pickup", "date"))
    )


def low_volume_pickups(trips: DataFrame, max_trips: int = 1000) -> DataFrame:
    """Return the (pickup borough, period) pairs with 1 to ``max_trips`` trips, inclusive."""
    return _pickups_by_period(trips).filter(col("trip_count") <= max_trips)


def evening_pickups(trips: DataFrame, period: str = "evening") -> DataFrame:
    """Count trips per pickup borough in the given period of the day."""
    return _pickups_by_period(trips.filter(col("time_of_day") == period))


def corridor_trips(trips: DataFrame, corridor: tuple[str, str] = CORRIDOR) -> DataFrame:
    """Return each trip in the corridor with its pickup zone. Requires unaggregated trips."""
    return filter_by_corridor(trips, corridor).select(
        "pickup_borough", "dropoff_borough", "pickup_zone"
    )


def corridor_trip_count(
    trips: DataFrame, corridor: tuple[str, str] = CORRIDOR
) -> DataFrame:
    """Return the number of trips from one borough to another, as a single row."""
    return aggregate_trips(filter_by_corridor(trips, corridor)).select("trip_count")


def filter_by_corridor(
    trips: DataFrame, corridor: tuple[str, str] = CORRIDOR
) -> DataFrame:
    """Filter to rows matching the (pickup borough, drop-off borough) pair in ``corridor``."""
    origin, destination = corridor
    return trips.filter(
        (col("pickup_borough") == origin) & (col("dropoff_borough") == destination)
    )


def routes_by_business(
    trips: DataFrame, businesses: Sequence[str] = BUSINESSES
) -> DataFrame:
    """Count trips per directed zone route, with one column per listed business and a total.

    Routes are keyed by name, so zones with the same name are merged. Unlisted businesses are
    excluded from the counts, but their routes still appear. This is a single aggregation, so
    ``trips`` may be a streaming DataFrame.
    """
    pivot_values = {
        f"{business_column_name(business)}_count": business for business in businesses
    }
    if len(pivot_values.keys() - {"total_count"}) < len(businesses):
        raise ValueError(
            f"the businesses {list(businesses)} do not give distinct column names"
        )
    route = zone_route_label().alias("route")
    counts = pivot_sum(
        trips, [route], "business", pivot_values, trip_count_expr(trips)
    ).fillna(0)
    return counts.withColumn("total_count", sum(map(col, pivot_values)))


def top_routes_by_business(
    trips: DataFrame, businesses: Sequence[str] = BUSINESSES, k: int = 10
) -> DataFrame:
    """Return the top ``k`` rows of ``routes_by_business`` by total trip count."""
    return top_k(
        routes_by_business(trips, businesses),
        descending_order("total_count", "route"),
        k,
    )


def business_column_name(business: str) -> str:
    """Sanitise a business name for use in a column name."""
    return "".join(char if char.isalnum() else "_" for char in business.lower())


def _build_monthly_report(trips: DataFrame, metric: Column) -> DataFrame:
    monthly_totals = aggregate_trips(trips, "business", "month")
    return monthly_totals.select(
        business_month_label().alias("business"), metric
    ).orderBy("business")


def _top_boroughs_per_month(trips: DataFrame, borough_col: str, n: int) -> DataFrame:
    order = descending_order("trip_count", borough_col)
    counts = aggregate_trips(trips, borough_col, "month").select(
        borough_col, "month", "trip_count"
    )
    return top_n_per_group(counts, ["month"], order, n).orderBy(desc("month"), *order)


def _pickups_by_period(trips: DataFrame) -> DataFrame:
    keys = ("pickup_borough", "time_of_day")
    return aggregate_trips(trips, *keys).select(*keys, "trip_count")
