"""Join a large, possibly skewed fact table to a dimension table of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id
from pyspark.sql.types import IntegralType

from kerbside.operators.sizes import fits_broadcast
from kerbside.operators.skew import HotKeys
from kerbside.session import shuffle_partitions

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup(
    facts: DataFrame,
    dimension: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    match_nulls: bool = False,
    profile: DataFrame | None = None,
    broadcast: bool | None = None,
) -> DataFrame:
    """Join on same-named keys, keeping the columns of ``facts`` first and in their original order.

    A small dimension is broadcast. Otherwise both sides are shuffled, and each hot key of ``facts``
    is salted across several tasks. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Checking the dimension's size takes an extra scan, so it should be materialized. ``profile`` is
    a DataFrame with the same hot keys as ``facts`` that is cheaper to scan, such as the one
    ``facts`` was derived from. Streaming input is salted only when given a batch ``profile``.
    Callers that already know the dimension's size can set ``broadcast`` to skip the check.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a lookup cannot be a {how} join")
    keys = [on] if isinstance(on, str) else list(on)
    key_types = [facts.schema[key].dataType for key in keys]
    dim_keys = [f"_dimension_{key}" for key in keys]
    for key, key_type in zip(keys, key_types):
        if dimension.schema[key].dataType != key_type:
            dimension = dimension.withColumn(key, col(key).try_cast(key_type))
    dimension = dimension.withColumnsRenamed(dict(zip(keys, dim_keys)))
    if not match_nulls:
        dimension = dimension.filter(
            " AND ".join(f"`{name}` IS NOT NULL" for name in dim_keys)
        )
    equality_op = "<=>" if match_nulls else "="
    join_condition = " AND ".join(
        f"`{key}` {equality_op} `{dim_key}`" for key, dim_key in zip(keys, dim_keys)
    )

    if broadcast is None:
        broadcast = fits_broadcast(dimension)
    if broadcast:
        if len(keys) > 1 or not isinstance(key_types[0], IntegralType):
            # Hash table probes are several times faster with a single integer key. Keep the exact
            # comparison, wrapped in coalesce so that Spark does not add it to the join key.
            join_condition = f"{_hash_of(keys)} = {_hash_of(dim_keys)} AND coalesce({join_condition}, false)"
        return facts.join(F.broadcast(dimension), expr(join_condition), how).drop(
            *dim_keys
        )

    profile = facts if profile is None else profile
    num_partitions = shuffle_partitions(facts.sparkSession)
    hot_keys = (
        None if profile.isStreaming else HotKeys.find(profile, keys, num_partitions)
    )
    if hot_keys:
        # Salting by input partition ID splits even identical rows and is stable across retries.
        facts = facts.withColumn(
            "_shard", hot_keys.one_shard(keys, spark_partition_id())
        )
        dimension = dimension.withColumn(
            "_dimension_shard", hot_keys.every_shard(dim_keys)
        )
        join_condition += " AND _shard = _dimension_shard"
    joined = facts.join(dimension.hint("merge"), expr(join_condition), how)
    return joined.drop(*dim_keys, "_shard", "_dimension_shard")


def _hash_of(columns: Sequence[str]) -> str:
    return f"xxhash64(`{'`, `'.join(columns)}`)"
