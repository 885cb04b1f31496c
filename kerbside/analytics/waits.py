"""Passenger pickup wait time metrics. Only finite wait times are included."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    exp,
    get,
    isnotnull,
    log,
    percentile_approx,
    unix_date,
)

from kerbside.analytics.tallies import mean_expr, aggregate_trips
from kerbside.functions.parsing import is_finite
from kerbside.operators.quantiles import exact_percentiles
from kerbside.sources.scratch import materialize

DEFAULT_PERCENTILES = (50, 90, 99)
_WAIT_COLUMN = "request_to_pickup"


def rolling_wait_time(trips: DataFrame, window_days: int = 7) -> DataFrame:
    """Compute each location's daily mean wait and the ``window_days`` mean ending on that day."""
    location_window = Window.partitionBy("pickup_location").orderBy(unix_date("date"))
    rolling_window = location_window.rangeBetween(1 - window_days, 0)
    valid_trips = trips.filter(isnotnull("date") & is_finite(_WAIT_COLUMN))
    return aggregate_trips(valid_trips, "pickup_location", "date").select(
        "pickup_location",
        "date",
        "wait_count",
        mean_expr("wait").alias("day_wait"),
        (
            F.sum("wait_sum").over(rolling_window)
            / F.sum("wait_count").over(rolling_window)
        ).alias("week_wait"),
    )


def disrupted_days(
    trips: DataFrame,
    factor: float = 1.25,
    lookback_days: int = 28,
    min_z_score: float = 4.0,
) -> DataFrame:
    """Find days when a borough's typical wait is at least ``factor`` times its trailing baseline.

    The typical wait is the geometric mean of positive waits, which limits the effect of outliers.
    The baseline covers the preceding ``lookback_days``. The increase must also be at least
    ``min_z_score`` standard errors, to avoid false positives on low-volume days.
    """
    log_wait = col("level")
    count = col("wait_count")
    baseline_window = Window.partitionBy("pickup_borough").orderBy(unix_date("date"))
    baseline_window = baseline_window.rangeBetween(-lookback_days, -1)

    def baseline_mean_expr(daily_mean_col: str) -> Column:
        return F.sum(count * col(daily_mean_col)).over(baseline_window) / F.sum(
            count
        ).over(baseline_window)

    log_ratio = log_wait - col("usual_level")
    variance = baseline_mean_expr("square") - baseline_mean_expr("level") ** 2
    return (
        trips.filter(
            isnotnull("date") & (col(_WAIT_COLUMN) > 0) & is_finite(_WAIT_COLUMN)
        )
        .withColumn("level", log(_WAIT_COLUMN))
        .groupBy("pickup_borough", "date")
        .agg(
            F.count("*").alias("wait_count"),
            avg(log_wait).alias("level"),
            avg(log_wait * log_wait).alias("square"),
        )
        .withColumn("usual_level", baseline_mean_expr("level"))
        .withColumn(
            "noise", variance * (1 / count + 1 / F.sum(count).over(baseline_window))
        )
        .filter(
            (log_ratio >= math.log(factor))
            & (log_ratio**2 >= min_z_score**2 * col("noise"))
        )
        .select(
            "pickup_borough",
            "date",
            count,
            exp(log_wait).alias("typical_wait"),
            exp("usual_level").alias("usual_wait"),
        )
    )


def wait_time_percentiles(
    trips: DataFrame, percentiles: Sequence[int] = DEFAULT_PERCENTILES
) -> DataFrame:
    """Compute exact wait time percentiles per pickup borough and period.

    Wait times have low cardinality, so the trips are scanned once to build a histogram.
    """
    keys = ["pickup_borough", "time_of_day"]
    histogram = materialize(trips.groupBy(*keys, _WAIT_COLUMN).count())
    result = exact_percentiles(
        histogram, keys, _WAIT_COLUMN, percentiles, weight="count"
    )
    return result.withColumnRenamed("value_count", "wait_count")


def approx_wait_percentiles(
    trips: DataFrame,
    percentiles: Sequence[int] = DEFAULT_PERCENTILES,
    accuracy: int = 1000,
) -> DataFrame:
    """Estimate wait time percentiles per pickup location in one pass, using a mergeable sketch.

    Each is a wait observed at that location, with a relative rank error of at most ``1 / accuracy``.
    """
    estimates = percentile_approx(
        _WAIT_COLUMN, [percentile / 100 for percentile in percentiles], accuracy
    )
    percentile_cols = [
        get("estimates", i).alias(f"p{percentile}")
        for i, percentile in enumerate(percentiles)
    ]
    return (
        trips.filter(is_finite(_WAIT_COLUMN))
        .groupBy("pickup_location")
        .agg(F.count("*").alias("wait_count"), estimates.alias("estimates"))
        .select("pickup_location", "wait_count", *percentile_cols)
    )
