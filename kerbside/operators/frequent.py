"""Find frequent keys (heavy hitters) in high-cardinality data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from kerbside.operators.skew import hash_bucket

# Ratio of the frequency threshold to the average bucket's row count.
_BUCKET_MARGIN = 8


def find_frequent_keys(df: DataFrame, keys: Sequence[str], one_in: int) -> DataFrame:
    """Return the keys that make up at least ``1 / one_in`` of the rows, with their exact ``count``.

    The first pass counts rows in a fixed number of hash buckets. A frequent key can only be in a
    frequent bucket, so the second pass groups just the rows of those buckets, and most rare keys
    are never shuffled (Fang et al., "Computing Iceberg Queries Efficiently", 1998).
    """
    bucket = hash_bucket(keys, _BUCKET_MARGIN * one_in)
    bucket_counts = dict(df.groupBy(bucket).count().collect())
    min_count = math.ceil(sum(bucket_counts.values()) / one_in)
    frequent_buckets = [
        bucket_id for bucket_id, count in bucket_counts.items() if count >= min_count
    ]
    candidates = df.filter(bucket.isin(frequent_buckets))
    return candidates.groupBy(*keys).count().filter(col("count") >= min_count)
