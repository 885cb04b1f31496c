"""Trip anomaly scoring for fraud and meter review.

Each measure is compared with the trip's peer group. Length is conditioned on route, pay on length
and profit on pay, so the deviations are nearly independent. A trip scores highly when its
combination of values is unusual, even if each value is common on its own.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    log,
    sqrt,
    when,
    zeroifnull,
)

from kerbside.functions.arithmetic import signed_log
from kerbside.functions.parsing import is_finite
from kerbside.operators.grouping import aggregate_grouping_sets
from kerbside.operators.joins import lookup
from kerbside.schema import MEASURE_COLUMNS, ROUTE_COLUMNS

# Peer group keys for each measure, coarsest first. Rare businesses fall back on the coarser group.
_PEER_GROUP_KEYS = {
    "trip_length": [ROUTE_COLUMNS],
    "request_to_pickup": [("pickup_location", "time_of_day")],
    "driver_total_pay": [("length_band",), ("business", "time_of_day", "length_band")],
    "rideshare_profit": [("business", "time_of_day", "pay_band")],
}
# Log-scale bands, each about 10% wide.
_BANDS_PER_UNIT = 10
# Pseudo-count for smoothing a peer group towards the next coarser group, or the citywide moments.
_PRIOR_TRIPS = 2
# Differences under about 2% are never anomalous, however low the peer group's variance is.
_MIN_STDDEV = 0.02
# Roughly the z-score of a tenfold outlier at the minimum standard deviation.
_NOT_FINITE_DEVIATION = 100.0


def anomaly_scores(trips: DataFrame) -> DataFrame:
    """Add ``anomaly_score`` and its ``main_reason`` to every enriched trip.

    The score is the Euclidean norm of five z-scores: one for each of the four measures and one for
    route rarity. Typical trips score about 2. An infinite or NaN measure gets a very large
    deviation. Null measures contribute nothing; ``quality.with_validation_errors`` reports those.
    """
    df = trips.withColumns(
        {
            f"{name}_log": when(is_finite(name), signed_log(name))
            for name in MEASURE_COLUMNS
        }
    ).withColumns(
        {
            "length_band": floor(col("trip_length_log") * _BANDS_PER_UNIT),
            "pay_band": floor(col("driver_total_pay_log") * _BANDS_PER_UNIT),
        }
    )
    moments = [moment for name in MEASURE_COLUMNS for moment in _moment_exprs(name)]
    grouping_sets = {
        ",".join(keys): keys for keys in chain([()], *_PEER_GROUP_KEYS.values())
    }
    group_stats = aggregate_grouping_sets(
        df, grouping_sets, [F.count("*").alias("route_trips"), *moments]
    )
    city_stats = group_stats[""].fillna(0).first()

    deviations = {"route": _route_rarity_score(group_stats[",".join(ROUTE_COLUMNS)])}
    for name, levels in _PEER_GROUP_KEYS.items():
        df = df.withColumns(_citywide_moments(name, city_stats))
        for keys in levels:
            extra_columns = ["route_trips"] if keys == ROUTE_COLUMNS else []
            peer_stats = group_stats[",".join(keys)].select(
                *keys, *_moment_names(name), *extra_columns
            )
            df = lookup(df, peer_stats, keys, match_nulls=True)
            df = df.withColumns(_peer_statistics(name)).drop(*_moment_names(name))
        non_finite_deviation = when(~is_finite(name), _NOT_FINITE_DEVIATION)
        deviations[name] = non_finite_deviation.otherwise(
            zeroifnull(F.abs(_peer_z_score(name)))
        )

    deviation_columns = {reason: col(f"{reason}_deviation") for reason in deviations}
    max_deviation = greatest(*deviation_columns.values())
    reasons = (
        when(column == max_deviation, reason)
        for reason, column in deviation_columns.items()
    )
    return df.withColumns(
        {f"{reason}_deviation": deviation for reason, deviation in deviations.items()}
    ).select(
        *trips.columns,
        sqrt(sum(column * column for column in deviation_columns.values())).alias(
            "anomaly_score"
        ),
        coalesce(*reasons).alias("main_reason"),
    )


def _moment_names(measure: str) -> list[str]:
    return [f"{measure}_{moment}" for moment in ("count", "sum", "squares")]


def _moment_exprs(measure: str) -> list[Column]:
    value = col(f"{measure}_log")
    moments = F.count(value), F.sum(value), F.sum(value * value)
    return [moment.alias(name) for moment, name in zip(moments, _moment_names(measure))]


def _citywide_moments(measure: str, city_stats: Row | None) -> dict[str, Column]:
    """Return the measure's ``_mean`` and ``_mean_square`` over all trips as literal columns."""
    count, total, sum_squares = (
        city_stats[name] if city_stats else 0 for name in _moment_names(measure)
    )
    sums = {f"{measure}_mean": total, f"{measure}_mean_square": sum_squares}
    return {name: lit(moment_sum / max(count, 1)) for name, moment_sum in sums.items()}


def _peer_statistics(measure: str) -> dict[str, Column]:
    """Return smoothed leave-one-out peer moments, so that an outlier cannot skew its own baseline."""
    value = col(f"{measure}_log")
    count, total, sum_squares = map(col, _moment_names(measure))
    sums = {
        f"{measure}_mean": total - value,
        f"{measure}_mean_square": sum_squares - value * value,
    }
    effective_count = count - 1 + _PRIOR_TRIPS
    return {
        name: (moment_sum + _PRIOR_TRIPS * col(name)) / effective_count
        for name, moment_sum in sums.items()
    }


def _peer_z_score(measure: str) -> Column:
    mean = col(f"{measure}_mean")
    variance = col(f"{measure}_mean_square") - mean * mean
    return (col(f"{measure}_log") - mean) / sqrt(
        greatest(variance, lit(_MIN_STDDEV**2))
    )


def _route_rarity_score(route_stats: DataFrame) -> Column:
    """Return how many standard deviations a route's log volume is below the trip-weighted mean."""
    trip_count = col("route_trips")
    log_volume = log("route_trips")
    moments = (
        zeroifnull(F.sum(trip_count * log_volume**power) / F.sum(trip_count))
        for power in (1, 2)
    )
    mean, mean_square = route_stats.agg(*moments).first()
    stddev = max(mean_square - mean**2, 1.0) ** 0.5
    return greatest((mean - log_volume) / stddev, lit(0.0))
