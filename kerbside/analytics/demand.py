"""Trip demand and market share by location, time and business."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    explode,
    isnotnull,
    least,
    lit,
    map_from_entries,
    month,
    rank,
    sequence,
    struct,
    try_element_at,
    year,
    zeroifnull,
)

from kerbside.analytics.tallies import (
    FINANCIAL_TOTAL_COLUMNS,
    mean_expr,
    aggregate_trips_by_month,
    aggregate_trips,
)
from kerbside.functions.calendar import (
    HOURS_PER_DAY,
    hour_of_week,
    month_start,
    year_month,
)

_HOURS_PER_WEEK = 7 * HOURS_PER_DAY


def monthly_business_trend(trips: DataFrame) -> DataFrame:
    """Compute each business's totals per calendar month and its month-over-month trip ratio.

    ``trips_vs_previous`` is null if the previous month has no trips.
    """
    month_window = Window.partitionBy("business").orderBy(
        year("start") * 12 + month("start")
    )
    previous_count = F.sum("trip_count").over(month_window.rangeBetween(-1, -1))
    monthly_totals = aggregate_trips(
        trips.filter(isnotnull("date")), "business", month_start("date").alias("start")
    )
    return monthly_totals.select(
        "business",
        year_month(col("start")).alias("year_month"),
        *FINANCIAL_TOTAL_COLUMNS,
        (col("trip_count") / previous_count).alias("trips_vs_previous"),
    )


def zone_market_share(trips: DataFrame) -> DataFrame:
    """Compute each business's pickup share and rank per location and calendar month."""
    market_window = Window.partitionBy("pickup_location", "year_month")
    return aggregate_trips_by_month(
        trips.filter(isnotnull("date")), "pickup_location", "business"
    ).select(
        "pickup_location",
        "year_month",
        "business",
        "trip_count",
        (col("trip_count") / F.sum("trip_count").over(market_window)).alias(
            "trip_share"
        ),
        rank().over(market_window.orderBy(desc("trip_count"))).alias("standing"),
    )


def hourly_demand_profile(trips: DataFrame) -> DataFrame:
    """Compute trip count and mean wait per pickup location for all 168 hours of the week.

    Includes hours with no trips. Requires ``pickup_seconds`` (``enrichment.with_pickup_seconds``).
    """
    seconds = col("pickup_seconds")
    hour_slot = hour_of_week(seconds)
    metrics = struct("trip_count", mean_expr("wait").alias("average_wait"))
    metrics_by_hour = map_from_entries(collect_list(struct("slot", metrics)))
    return (
        aggregate_trips(
            trips.filter(seconds.isNotNull()),
            "pickup_location",
            hour_slot.alias("slot"),
        )
        .groupBy("pickup_location")
        .agg(metrics_by_hour.alias("week"))
        .withColumn("slot", explode(sequence(lit(0), lit(_HOURS_PER_WEEK - 1))))
        .withColumn("hour", try_element_at("week", "slot"))
        .select(
            "pickup_location",
            (col("slot") / HOURS_PER_DAY + 1).cast("int").alias("weekday"),
            (col("slot") % HOURS_PER_DAY).alias("hour_of_day"),
            zeroifnull("hour.trip_count").alias("trip_count"),
            "hour.average_wait",
        )
    )


def daily_net_inflow(trips: DataFrame) -> DataFrame:
    """Compute net vehicle inflow (drop-offs minus pickups) for each location and day with both.

    Unpivoting gives both counts in one scan and one shuffle, avoiding a join of two aggregates.
    """
    return (
        trips.filter(isnotnull("date"))
        .unpivot("date", ["pickup_location", "dropoff_location"], "end", "location_id")
        .groupBy("location_id", "date")
        .agg(
            count_if(col("end") == "pickup_location").alias("pickups"),
            count_if(col("end") == "dropoff_location").alias("dropoffs"),
        )
        .filter(least("pickups", "dropoffs") > 0)
        .withColumn("net_inflow", col("dropoffs") - col("pickups"))
    )
