"""Ranking, row numbering and prefix sums without sorting any group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    monotonically_increasing_id,
    spark_partition_id,
    zeroifnull,
)

from kerbside.functions.literals import typed_literal
from kerbside.operators.joins import lookup
from kerbside.operators.sizes import input_bytes
from kerbside.session import shuffle_partitions
from kerbside.sources.scratch import checkpoint, materialize

# monotonically_increasing_id() stores the row index within a partition in this many low bits.
_ROW_BITS = 33
_MIN_RANGE_BYTES = 2**20
_GROUP_LIMIT_THRESHOLD = "spark.sql.optimizer.windowGroupLimitThreshold"


def descending_order(measure: Column | str, *tiebreakers: str) -> list[Column]:
    """Return the standard ranking order: measure descending, tiebreakers ascending, nulls last."""
    return [desc_nulls_last(measure), *(asc_nulls_last(name) for name in tiebreakers)]


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the first ``k`` rows, in order. Each task emits only its local top ``k``."""
    return df.orderBy(*order).limit(k)


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, and no more even if there are ties.

    For small ``n`` Spark limits each group before the shuffle, so a hot group contributes only
    ``n`` rows per task. Above that optimization's threshold, numbering uses range partitioning.
    """
    if n <= int(df.sparkSession.conf.get(_GROUP_LIMIT_THRESHOLD)):
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        numbered = df.withColumn("_place", row_number)
    else:
        numbered = add_group_row_number(df, keys, order, "_place")
    return numbered.filter(col("_place") <= n).drop("_place")


def add_global_row_number(
    df: DataFrame, order: Sequence[Column], output_column: str
) -> DataFrame:
    """Sort globally and add a 1-based row number as ``output_column``."""
    sorted_df = _range_partition_and_sort(df, order)
    partition_counts = dict(sorted_df.groupBy("_range").count().collect())
    ordered_counts = [
        partition_counts.get(index, 0)
        for index in range(max(partition_counts, default=0))
    ]
    offset = typed_literal(
        list(accumulate(ordered_counts, initial=1)), "array<bigint>"
    )[col("_range")]
    return sorted_df.withColumn(output_column, offset + col("_index")).drop(
        "_range", "_index"
    )


def add_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], output_column: str
) -> DataFrame:
    """Add a 1-based, 64-bit row number within each group as ``output_column``.

    Unlike ``row_number()``, this sorts a large group across many tasks. The window runs only over
    the group's per-partition row counts.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order])
    preceding_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_range")
    ) - col("_rows")
    offsets = (
        sorted_df.groupBy("_range", *keys)
        .agg(count("*").alias("_rows"), F.min("_index").alias("_first"))
        .select("_range", *keys, (preceding_count - col("_first") + 1).alias("_shift"))
    )
    return (
        lookup(sorted_df, materialize(offsets), ["_range", *keys], match_nulls=True)
        .withColumn(output_column, col("_shift") + col("_index"))
        .drop("_range", "_index", "_shift")
    )


def add_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    value_column: str,
    output_column: str,
) -> DataFrame:
    """Add the sum of ``value_column`` over the preceding rows in each group as ``output_column``.

    A large group is sorted and summed across many tasks. Without keys the whole table is one group.
    """
    sorted_df = _range_partition_and_sort(df, [*keys, *order])
    partition_keys = ["_range", *keys]
    frame_bounds = (Window.unboundedPreceding, -1)
    preceding_partitions = (
        Window.partitionBy(*keys).orderBy("_range").rowsBetween(*frame_bounds)
    )
    preceding_rows = (
        Window.partitionBy(*partition_keys).orderBy("_index").rowsBetween(*frame_bounds)
    )
    offsets = (
        sorted_df.groupBy(*partition_keys)
        .agg(F.sum(value_column).alias("_sum"))
        .select(
            *partition_keys,
            zeroifnull(F.sum("_sum").over(preceding_partitions)).alias("_carried")
        )
    )
    local_sums = sorted_df.withColumn(
        output_column, zeroifnull(F.sum(value_column).over(preceding_rows))
    )
    return (
        lookup(
            local_sums,
            materialize(offsets),
            partition_keys,
            match_nulls=True,
            profile=sorted_df,
        )
        .withColumn(output_column, col("_carried") + col(output_column))
        .drop("_range", "_index", "_carried")
    )


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Sort in parallel and add each row's partition ID (``_range``) and ``_index`` within it.

    The input partition ID is the last range key, so that many equal rows can span partitions. The
    partition count is explicit; otherwise adaptive query execution would coalesce those partitions,
    since equal rows compress to almost nothing. Spark resamples the range boundaries on every run,
    so the result is checkpointed to keep them stable.
    """
    spark = df.sparkSession
    target_partitions = max(
        spark.sparkContext.defaultParallelism, input_bytes(df) // _MIN_RANGE_BYTES
    )
    row_index = monotonically_increasing_id().bitwiseAND(2**_ROW_BITS - 1)
    return checkpoint(
        df.withColumn("_origin", spark_partition_id())
        .repartitionByRange(
            min(target_partitions, shuffle_partitions(spark)), *order, "_origin"
        )
        .drop("_origin")
        .sortWithinPartitions(*order)
        .withColumns({"_range": spark_partition_id(), "_index": row_index})
    )
