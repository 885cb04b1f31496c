"""Top-down forecasting of daily pickups per location.

Most locations have too few trips to estimate their own trend or weekly seasonality. A citywide
forecast is therefore allocated by each location's recent share of trips, then adjusted by the
location's own weekday pattern, which is shrunk towards the city's when its volume is low.
"""

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    floor,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from kerbside.analytics.tallies import aggregate_trips
from kerbside.sources.scratch import materialize

_DAYS_PER_WEEK = 7
# Weight of each week in a location's share, relative to the following week.
_DECAY_FACTOR = 0.96
# At this many trips on a weekday, the location's and the city's seasonality have equal weight.
_SEASONALITY_PRIOR_TRIPS = 400
# Holt's damped trend parameters: level smoothing, trend smoothing and trend damping.
_LEVEL_RATE, _TREND_RATE, _DAMPING = 0.6, 0.2, 0.8


def forecast_daily_demand(trips: DataFrame, start: date, days: int = 28) -> DataFrame:
    """Forecast ``days`` days from ``start`` for each location with an earlier pickup, one row per day.

    ``forecast_trips`` uses only the trips before ``start``; ``actual_trips`` is the observed
    count.
    """
    # Offsets are days relative to `start`, so historical days are negative.
    daily_counts = aggregate_trips(
        trips, "pickup_location", datediff("date", lit(start)).alias("offset")
    )
    daily_counts = materialize(
        daily_counts.select("pickup_location", "offset", "trip_count")
    )
    return (
        _build_location_histories(daily_counts, days)
        .withColumn("offset", explode(sequence(lit(0), lit(days - 1))))
        .select(
            "pickup_location",
            date_add(lit(start), "offset").alias("date"),
            zeroifnull(try_element_at("actual", "offset")).alias("actual_trips"),
            _forecast_expr(_collect_city_history(daily_counts), days).alias(
                "forecast_trips"
            ),
        )
    )


def _collect_city_history(daily_counts: DataFrame) -> np.ndarray:
    """Collect historical citywide daily trip counts into a zero-filled array with one row per week."""
    counts = dict(
        daily_counts.filter("offset < 0").groupBy("offset").sum("trip_count").collect()
    )
    history = np.zeros(-(min(counts, default=-1) // _DAYS_PER_WEEK) * _DAYS_PER_WEEK)
    history[list(counts)] = list(counts.values())
    return history.reshape(-1, _DAYS_PER_WEEK)


def _build_location_histories(daily_counts: DataFrame, days: int) -> DataFrame:
    """Aggregate each location's time-decayed ``volume``, weekday ``pattern`` and ``actual`` counts."""
    offset = col("offset")
    count = col("trip_count")
    weeks_ago = -floor(offset / _DAYS_PER_WEEK)
    decayed_count = when(offset < 0, count * F.pow(_DECAY_FACTOR, weeks_ago))
    pattern = (
        zeroifnull(F.sum(when(_weekday() == day, decayed_count)))
        for day in range(_DAYS_PER_WEEK)
    )
    actuals = collect_list(when(offset.between(0, days - 1), struct(offset, count)))
    return (
        daily_counts.groupBy("pickup_location")
        .agg(
            bool_or(offset < 0).alias("has_history"),
            zeroifnull(F.sum(decayed_count)).alias("volume"),
            array(*pattern).alias("pattern"),
            map_from_entries(actuals).alias("actual"),
        )
        .filter("has_history")
    )


def _forecast_expr(city_history: np.ndarray, days: int) -> Column:
    """Return the citywide weekly forecast multiplied by the location's share for that weekday."""
    decayed_counts = _DECAY_FACTOR ** np.arange(len(city_history), 0, -1) @ city_history
    city_volume = float(decayed_counts.sum()) or 1.0
    city_forecast = lit(
        _forecast_damped_trend(
            _full_week_totals(city_history), weeks=days // _DAYS_PER_WEEK + 1
        )
    )
    expected = col("volume") * lit((decayed_counts / city_volume).tolist())[_weekday()]
    correction = (col("pattern")[_weekday()] + _SEASONALITY_PRIOR_TRIPS) / (
        expected + _SEASONALITY_PRIOR_TRIPS
    )
    return (
        city_forecast[(col("offset") / _DAYS_PER_WEEK).cast("int")]
        * expected
        / city_volume
        * correction
    )


def _weekday() -> Column:
    return pmod("offset", lit(_DAYS_PER_WEEK))


def _full_week_totals(history: np.ndarray) -> list[float]:
    """Return weekly totals, skipping a partial first week unless it is the only week."""
    skip_first_week = history[0, 0] == 0 and len(history) > 1
    return history[int(skip_first_week) :].sum(axis=1).tolist()


def _forecast_damped_trend(totals: Sequence[float], weeks: int) -> list[float]:
    """Forecast the next ``weeks`` totals using exponential smoothing with a damped trend."""
    level, trend = totals[0], 0.0
    for total in totals[1:]:
        trend *= _DAMPING
        residual = total - (level + trend)
        level += trend + _LEVEL_RATE * residual
        trend += _LEVEL_RATE * _TREND_RATE * residual
    growth = trend * np.cumsum(_DAMPING ** np.arange(1, weeks + 1))
    return np.maximum(level + growth, 0.0).tolist()
