"""Deterministic, exact-size stratified sampling that shuffles only a small part of the input.

Each stratum's rows form a ring ordered by a seeded hash. The sample consists of evenly spaced
segments of that ring, starting at a seeded offset, so every row has the same inclusion probability
and even heavily duplicated rows are sampled proportionally. Row counts per hash bucket identify the
few buckets that overlap the segments, and only their rows are shuffled and sorted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from kerbside.functions.arithmetic import floor_div, ceil_div
from kerbside.operators.joins import lookup
from kerbside.operators.skew import hash_bucket
from kerbside.sources.scratch import materialize

_STRETCHES = 64
_COPIES_PER_TASK = 100_000


def stratified_sample(
    df: DataFrame,
    strata: Sequence[str],
    one_in: int,
    seed: int = 0,
    buckets: int = 4096,
) -> DataFrame:
    """Sample exactly ceil(n / one_in) rows from each stratum of n rows, without replacement.

    The added ``weight`` is the number of input rows each sampled row represents. The sample depends
    only on the rows and the seed, not on row order. Each stratum is split into ``buckets`` hash
    buckets, which a task sorts one at a time.
    """
    if one_in < 1:
        raise ValueError("one_in must be at least 1")
    columns = df.columns
    bucket_keys = [*strata, "_bucket"]
    hashed = df.withColumn("_hash", xxhash64(lit(seed), *columns))
    hashed = hashed.withColumn("_bucket", hash_bucket(["_hash"], buckets))

    stratum_window = Window.partitionBy(*strata)
    start_offset = pmod(xxhash64(lit(seed), *strata), "_size")
    sampled_buckets = (
        hashed.groupBy(*bucket_keys)
        .agg(count("*").alias("_rows"))
        .withColumn("_size", F.sum("_rows").over(stratum_window))
        .withColumn("_quota", ceil_div(col("_size"), one_in))
        .withColumn(
            "_start",
            start_offset + _count_preceding_rows(stratum_window.orderBy("_bucket")),
        )
        .filter(_draws() > 0)
        .drop("_rows")
    )

    bucket_window = Window.partitionBy(*bucket_keys).orderBy("_hash", *columns)
    sampled = (
        lookup(hashed, materialize(sampled_buckets), bucket_keys, match_nulls=True)
        .groupBy(*columns, "_hash", "_bucket", "_size", "_quota", "_start")
        .agg(count("*").alias("_rows"))
        .withColumn("_start", col("_start") + _count_preceding_rows(bucket_window))
        .withColumns({"weight": col("_size") / col("_quota"), "_draws": _draws()})
        .filter(col("_draws") > 0)
    )
    return _replicate_rows(sampled.select(*columns, "weight", "_draws"), "_draws")


def _count_preceding_rows(window: Window) -> Column:
    return F.sum("_rows").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "_rows"
    )


def _draws() -> Column:
    """Count the sampled ring positions in ``[_start, _start + _rows)``."""
    return _count_sampled_below(col("_start") + col("_rows")) - _count_sampled_below(
        col("_start")
    )


def _count_sampled_below(position: Column) -> Column:
    """Count the sampled positions below ``position``.

    The ring and the sample size are split into the same number of near-equal segments. Each ring
    segment supplies its share of the sample from its first positions.
    """
    stratum_size = col("_size")
    sample_size = col("_quota")
    num_segments = least(sample_size, lit(_STRETCHES))
    segment = floor_div((position + 1) * num_segments - 1, stratum_size)
    offset = position - floor_div(segment * stratum_size, num_segments)
    return least(
        floor_div(segment * sample_size, num_segments) + offset,
        floor_div((segment + 1) * sample_size, num_segments),
    )


def _replicate_rows(df: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row ``count_column`` times, spreading large counts across tasks."""
    chunks = sequence(col(count_column), lit(1), lit(-_COPIES_PER_TASK))
    copies = sequence(lit(1), least("_left", lit(_COPIES_PER_TASK)))
    return (
        df.withColumn("_left", explode(chunks))
        .repartition(*df.columns, "_left")
        .withColumn("_copy", explode(copies))
        .drop(count_column, "_left", "_copy")
    )
