"""Exact percentiles and medians for groups of any size.

Spark's exact ``percentile`` collects all of a group's values in one buffer. Here the first pass
builds a coarse histogram to locate the bucket containing each target rank, and the second pass
resolves only those buckets. A 32-bit float has fewer than 9,000 buckets with fewer than a million
distinct values each, which bounds both windows regardless of group size.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    greatest,
    lit,
    log2,
    signum,
    when,
    zeroifnull,
)
from pyspark.sql.types import FloatType

from kerbside.functions.arithmetic import floor_div, ceil_div
from kerbside.functions.parsing import is_finite
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import materialize

_BUCKETS_PER_DOUBLING = 16
# Less than log2 of the smallest positive 32-bit float.
_MIN_EXPONENT = -150

Position = Callable[[Column], Column]


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    percents: Sequence[int],
    weight: str | None = None,
) -> DataFrame:
    """Return ``value_count`` and a ``p<percent>`` column for each of ``percents``, per group.

    Uses the nearest-rank method over finite values: the smallest value with at least that
    percentage of the group at or below it. ``weight`` names a column of frequency weights.
    """

    def make_position_fn(percent: int) -> Position:
        return lambda count: greatest(ceil_div(count * percent, 100), lit(1))

    if not all(0 <= percent <= 100 for percent in percents):
        raise ValueError("percents must lie between 0 and 100")
    positions = {f"p{percent}": make_position_fn(percent) for percent in percents}
    return _values_at_positions(df, keys, column, positions, weight)


def exact_median(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's ``value_count`` and the ``median`` of its finite values, as a double."""
    positions = {
        "_lower": lambda count: ceil_div(count, 2),
        "_upper": lambda count: floor_div(count, 2) + 1,
    }
    median = (col("_lower").cast("double") + col("_upper").cast("double")) / 2
    middle_values = _values_at_positions(df, keys, column, positions, weight=None)
    return middle_values.select(*keys, "value_count", median.alias("median"))


def _values_at_positions(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    positions: Mapping[str, Position],
    weight: str | None,
) -> DataFrame:
    """Return each group's values at the given ascending ranks, computed from the group's size."""
    if not isinstance(df.schema[column].dataType, FloatType):
        raise TypeError(f"{column} must be a 32-bit float")
    values = df.filter(is_finite(column)).select(
        *keys,
        col(column).alias("_value"),
        _log_bucket(col(column)).alias("_band"),
        (col(weight) if weight else lit(1)).alias("_rows"),
    )
    row_count = F.sum("_rows")
    target_ranks = {
        name: position_fn(col("value_count")) for name, position_fn in positions.items()
    }

    group_window = Window.partitionBy(*keys)
    first_rank = col("_below") + 1
    last_rank = col("_below") + col("_rows")
    target_buckets = (
        values.groupBy(*keys, "_band")
        .agg(row_count.alias("_rows"))
        .withColumn(
            "_below", row_count.over(group_window.orderBy("_band")) - col("_rows")
        )
        .withColumn("value_count", row_count.over(group_window))
        .filter(
            reduce(
                or_,
                (rank.between(first_rank, last_rank) for rank in target_ranks.values()),
            )
        )
        .drop("_rows")
    )

    bucket_window = Window.partitionBy(*keys, "_band").orderBy("_value")
    aggregations = [
        F.min(when(col("_through") >= rank, col("_value"))).alias(name)
        for name, rank in target_ranks.items()
    ]
    return (
        lookup(values, materialize(target_buckets), [*keys, "_band"], match_nulls=True)
        .groupBy(*keys, "_band", "_value", "_below", "value_count")
        .agg(row_count.alias("_rows"))
        .withColumn("_through", col("_below") + row_count.over(bucket_window))
        .groupBy(*keys, "value_count")
        .agg(*aggregations)
    )


def _log_bucket(value: Column) -> Column:
    """Return a non-decreasing log-scale bucket ID. Zero, whose logarithm is null, maps to 0."""
    magnitude = floor((log2(F.abs(value)) - _MIN_EXPONENT) * _BUCKETS_PER_DOUBLING)
    return zeroifnull((signum(value) * magnitude).cast("int"))
