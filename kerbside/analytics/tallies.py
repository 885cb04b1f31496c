"""Additive trip aggregates.

Each group holds ``trip_count`` plus the sum and non-null count of each measure. These aggregates
can be merged and rolled up to a coarser grain without loss, so multiple reports can share one scan
of the trips and a streaming job can merge each micro-batch into the stored totals.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from kerbside.functions.calendar import month_start, year_month

# The prefix of each measure's ``_sum`` and ``_count`` columns.
_MEASURES_BY_PREFIX = {
    "length": "trip_length",
    "wait": "request_to_pickup",
    "driver_pay": "driver_total_pay",
    "profit": "rideshare_profit",
}
_TRIP_AGG_EXPRS = {
    "trip_count": "count(*)",
    **{
        f"{prefix}_sum": f"sum({measure})"
        for prefix, measure in _MEASURES_BY_PREFIX.items()
    },
    **{
        f"{prefix}_count": f"count({measure})"
        for prefix, measure in _MEASURES_BY_PREFIX.items()
    },
}
_ROLLUP_AGG_EXPRS = {
    name: f"zeroifnull(sum({name}))" if name.endswith("_count") else f"sum({name})"
    for name in _TRIP_AGG_EXPRS
}

FINANCIAL_TOTAL_COLUMNS = ("trip_count", "profit_sum", "driver_pay_sum")


def aggregate_trips(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate enriched or pre-aggregated trips by ``keys``. Spark prunes unused aggregates."""
    return df.groupBy(*keys).agg(*get_agg_exprs(df))


def aggregate_trips_by_month(df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate by ``keys`` and ``year_month``, formatting the month only once per group."""
    monthly_totals = aggregate_trips(df, *keys, month_start("date").alias("year_month"))
    return monthly_totals.withColumn("year_month", year_month(col("year_month")))


def get_agg_exprs(df: DataFrame) -> list[Column]:
    """Return the expressions that aggregate ``df``, or roll it up if it is already aggregated."""
    agg_exprs = _ROLLUP_AGG_EXPRS if _is_aggregated(df) else _TRIP_AGG_EXPRS
    return [F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items()]


def trip_count_expr(df: DataFrame) -> Column:
    """Return an expression for the number of trips that each row represents."""
    return col("trip_count") if _is_aggregated(df) else lit(1)


def mean_expr(prefix: str) -> Column:
    """Return a measure's mean from its sum and count, or null for a group with no values."""
    return try_divide(f"{prefix}_sum", f"{prefix}_count")


def _is_aggregated(df: DataFrame) -> bool:
    return _TRIP_AGG_EXPRS.keys() <= set(df.columns)
