"""Mitigate skew by salting hot join keys and repartitioning unsplittable input files."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from kerbside.functions.literals import typed_literal
from kerbside.operators.sizes import input_bytes
from kerbside.session import min_task_rows

# Use several shards per task so that hashing spreads them evenly. With eight times as many buckets,
# replicating the other side of a join to every shard grows it by at most about an eighth.
_SHARDS_PER_TASK = 4
_BUCKETS_PER_TASK = 8 * _SHARDS_PER_TASK
_ROW_GROUP_BYTES = 128 * 2**20
_MIN_REPARTITION_BYTES = 256 * 2**10


def hash_bucket(keys: Sequence[Column | str], num_buckets: int) -> Column:
    """Hash the keys to a deterministic bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def repartition_small_input(df: DataFrame, key: str) -> DataFrame:
    """Repartition an input that is too small to use every core, ahead of expensive per-row work.

    One task reads a whole Parquet row group. Inputs with a row group per core are left unchanged.
    """
    if df.isStreaming:
        return df
    size_bytes = input_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(cores, size_bytes // _MIN_REPARTITION_BYTES)
    return (
        df.repartition(num_partitions, key)
        if num_partitions > 1 and size_bytes < cores * _ROW_GROUP_BYTES
        else df
    )


@dataclass(frozen=True)
class HotKeys:
    """Shard counts for the skewed hash buckets of a key. Keys in other buckets have one shard."""

    buckets: int
    shards: dict[int, int]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], tasks: int) -> Self:
        """Detect hot keys in ``df`` and size their shards well below one task's share of rows.

        Counting by hash bucket rather than by key bounds both the shuffle and the collected result
        by the number of tasks, regardless of key cardinality.
        """
        num_buckets = _BUCKETS_PER_TASK * tasks
        bucket_counts = dict(
            df.groupBy(hash_bucket(keys, num_buckets)).count().collect()
        )
        target_shard_rows = sum(bucket_counts.values()) / (tasks * _SHARDS_PER_TASK)
        threshold = max(target_shard_rows, min_task_rows(df.sparkSession))
        shard_counts = {
            bucket: math.ceil(count / threshold)
            for bucket, count in bucket_counts.items()
            if count > threshold
        }
        return cls(num_buckets, shard_counts)

    def __bool__(self) -> bool:
        return bool(self.shards)

    def is_divided(self, keys: Sequence[str]) -> Column:
        """Check whether a row's key is salted across multiple shards."""
        return self._shard_count(keys) > 1

    def one_shard(self, keys: Sequence[str], salt: Column) -> Column:
        """Assign a shard to a row on the skewed side. ``salt`` must be stable across task retries."""
        return pmod(salt, self._shard_count(keys)).cast("int")

    def every_shard(self, keys: Sequence[str]) -> Column:
        """Explode a row on the other side of the join into one copy per shard of its key."""
        return explode(sequence(lit(0), self._shard_count(keys) - 1))

    def _shard_count(self, keys: Sequence[str]) -> Column:
        hot_buckets, shard_counts = (
            typed_literal(list(values), "array<int>")
            for values in zip(*self.shards.items())
        )
        count = try_element_at(
            map_from_arrays(hot_buckets, shard_counts), hash_bucket(keys, self.buckets)
        )
        return coalesce(count, lit(1))
