"""Single-scan aggregation over grouping sets, and duplicate detection for mostly unique rows."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from kerbside.operators.skew import HotKeys
from kerbside.sources.scratch import materialize

_ROWS_PER_TASK = 500_000


def aggregate_grouping_sets(
    df: DataFrame,
    grouping_sets: Mapping[str, Sequence[str]],
    aggregations: Sequence[Column],
) -> dict[str, DataFrame]:
    """Return a materialized DataFrame of ``aggregations`` for each named, distinct grouping set."""
    columns = sorted({key for keys in grouping_sets.values() for key in keys})
    grouped = df.groupingSets([list(keys) for keys in grouping_sets.values()], *columns)
    aggregated = materialize(grouped.agg(F.grouping_id().alias("_set"), *aggregations))

    def select_grouping_set(keys: Sequence[str]) -> DataFrame:
        excluded = [name for name in columns if name not in keys]
        # grouping_id() sets a bit for each excluded column; the last column is the lowest bit.
        grouping_id = sum(
            2**bit for bit, name in enumerate(reversed(columns)) if name in excluded
        )
        return aggregated.filter(col("_set") == grouping_id).drop("_set", *excluded)

    return {name: select_grouping_set(keys) for name, keys in grouping_sets.items()}


def find_duplicate_rows(
    df: DataFrame, count_column: str, rows_per_task: int = _ROWS_PER_TASK
) -> DataFrame:
    """Return each duplicated row once, with its number of occurrences in ``count_column``.

    Map-side aggregation would hold nearly a whole decompressed file split in memory and barely
    reduce the shuffle, so the rows are repartitioned first, with parallelism based on row count.
    """
    keys = df.columns
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(cores, math.ceil(df.count() / rows_per_task))
    is_duplicate = col(count_column) > 1

    def count_occurrences(input_df: DataFrame) -> DataFrame:
        repartitioned = input_df.repartition(num_partitions, *input_df.columns)
        return repartitioned.groupBy(*input_df.columns).agg(
            count("*").alias(count_column)
        )

    hot_keys = HotKeys.find(df, keys, num_partitions)
    if not hot_keys:
        return count_occurrences(df).filter(is_duplicate)
    partial_counts = count_occurrences(
        df.withColumn("_shard", hot_keys.one_shard(keys, spark_partition_id()))
    )
    candidates = partial_counts.filter(is_duplicate | hot_keys.is_divided(keys))
    return (
        candidates.groupBy(*keys)
        .agg(F.sum(count_column).alias(count_column))
        .filter(is_duplicate)
    )
