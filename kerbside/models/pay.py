"""Estimate each business's driver pay formula from its trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from kerbside.functions.parsing import is_finite


def fit_pay_regressions(trips: DataFrame, min_trips: int = 30) -> DataFrame:
    """Fit a least-squares regression of pay on trip length per business and time of day.

    All fits come from one aggregation of central moments, which are numerically stable for large
    groups. Groups with fewer than ``min_trips`` valid trips or a constant length are omitted.
    """
    length = col("trip_length")
    pay = col("driver_total_pay")
    slope = try_divide("covariance", "length_variance")
    residual_variance = greatest(
        col("pay_variance") - slope * col("covariance"), lit(0.0)
    )
    return (
        trips.filter((length > 0) & is_finite(length) & is_finite(pay))
        .groupBy("business", "time_of_day")
        .agg(
            count("*").alias("trip_count"),
            (F.min(length) < F.max(length)).alias("lengths_differ"),
            avg(length).alias("mean_length"),
            avg(pay).alias("mean_pay"),
            var_pop(length).alias("length_variance"),
            var_pop(pay).alias("pay_variance"),
            covar_pop(length, pay).alias("covariance"),
        )
        .filter((col("trip_count") >= min_trips) & col("lengths_differ"))
        .select(
            "business",
            "time_of_day",
            "trip_count",
            (col("mean_pay") - slope * col("mean_length")).alias("base_pay"),
            slope.alias("pay_per_mile"),
            sqrt(residual_variance).alias("rmse"),
        )
    )
