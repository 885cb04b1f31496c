"""Pivot a measure into one column per listed value."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when


def pivot_sum(
    df: DataFrame,
    keys: Sequence[Column | str],
    pivot_column: str,
    pivot_values: Mapping[str, object],
    measure: Column,
) -> DataFrame:
    """Sum ``measure`` per group, with one column for each ``name: value`` in ``pivot_values``.

    Empty cells are null. Rows with an unlisted value contribute to no sum, but their group still
    appears. Conditional aggregation needs one shuffle where ``GroupedData.pivot`` plans two, and it
    also works on streams.
    """
    sums = [
        F.sum(when(col(pivot_column) == value, measure)).alias(name)
        for name, value in pivot_values.items()
    ]
    return df.groupBy(*keys).agg(*sums)
