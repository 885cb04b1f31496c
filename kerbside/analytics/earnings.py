"""Driver earnings by time of day and trip distance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, when

from kerbside.functions.parsing import is_finite
from kerbside.operators.pivot import pivot_sum
from kerbside.schema import PERIODS

DISTANCE_BAND_STARTS = (0, 1, 2, 5, 10, 20)


def daily_pay_by_period(
    trips: DataFrame, periods: Sequence[str] = PERIODS
) -> DataFrame:
    """Sum daily driver pay per pickup location, pivoted to one column per period of the day."""
    pivot_values = {period: period for period in periods}
    keys = ["pickup_location", "date"]
    return pivot_sum(trips, keys, "time_of_day", pivot_values, col("driver_total_pay"))


def earning_by_distance_band(
    trips: DataFrame, band_starts: Sequence[int] = DISTANCE_BAND_STARTS
) -> DataFrame:
    """Compute pay per mile and the share of loss-making trips per business and distance band.

    Includes only trips with a positive length and finite length, pay and profit.
    """
    length, pay, profit = map(
        col, ("trip_length", "driver_total_pay", "rideshare_profit")
    )
    band = coalesce(
        *(when(length >= start, start) for start in sorted(band_starts)[::-1])
    )
    return (
        trips.filter(
            (length > 0) & is_finite(length) & is_finite(pay) & is_finite(profit)
        )
        .groupBy("business", band.alias("from_miles"))
        .agg(
            count("*").alias("trip_count"),
            (F.sum(pay) / F.sum(length)).alias("earning_per_mile"),
            (count_if(profit < 0) / count("*")).alias("loss_share"),
        )
    )
