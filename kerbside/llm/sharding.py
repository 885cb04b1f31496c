"""Shuffle a larger-than-memory corpus and write it as shards with balanced row counts.

The first pass partitions the rows by a seeded hash into buckets that fit in memory. The second
shuffles each bucket with Fisher-Yates and writes it. The concatenated buckets form a uniformly
random permutation of the corpus (Rao, 1961; Sandelius, 1962), which is split into shards.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, to_json, xxhash64
from pyspark.sql.types import StructType

from kerbside.llm.corpus import group_by_balanced_ranges, with_duplicate_index
from kerbside.operators.ranking import add_exclusive_prefix_sum
from kerbside.operators.sizes import measured_bytes
from kerbside.operators.skew import hash_bucket
from kerbside.sources.scratch import ScratchTable


def write_shards(
    docs: DataFrame,
    output_dir: str,
    shards: int,
    *,
    seed: int = 0,
    bucket_bytes: int = 8 * 2**20,
    id_column: str = "doc_id",
) -> DataFrame:
    """Write every row to ``output_dir/shard=<n>`` as Parquet and return the written rows.

    ``output_dir`` must not exist. Adds the columns ``slot`` (zero-based position in the shard)
    and ``shard``, replacing any input columns with those names. Shard row counts differ by at
    most one, and a shard's numbered files hold its rows in order. That order depends on the
    rows, ``seed`` and ``bucket_bytes``, but not on the input partitioning.

    Null, empty and long texts are stored unchanged. Rows with a duplicate or null id are
    shuffled like any others. Empty input produces an empty directory.
    """
    if shards < 1 or bucket_bytes < 1:
        raise ValueError("shards and bucket_bytes must be positive")
    num_buckets = max(shards, math.ceil(measured_bytes(docs) / bucket_bytes))
    rows = docs.select(col(id_column).alias("id"), struct("*").alias("row"))
    bucketed = with_duplicate_index(rows, xxhash64(to_json("row"))).withColumn(
        "bucket", hash_bucket([lit(seed), "id", "copy"], num_buckets)
    )
    with ScratchTable(bucketed.groupBy("bucket").count()) as bucket_counts:
        total = bucket_counts.agg(F.sum("count")).first()[0]
        bucket_offsets = add_exclusive_prefix_sum(
            bucket_counts, [], ["bucket"], "count", "start"
        )
        shuffle = partial(_shuffle_bucket, seed, shards, total)
        schema = (
            StructType([rows.schema["row"]]).add("slot", "long").add("shard", "integer")
        )
        data_columns = [
            name for name in docs.columns if name.lower() not in ("slot", "shard")
        ]
        sharded = (
            group_by_balanced_ranges(bucketed, "bucket", num_buckets)
            .cogroup(group_by_balanced_ranges(bucket_offsets, "bucket", num_buckets))
            .applyInArrow(shuffle, schema)
            .select(
                *(col("row")[name].alias(name) for name in data_columns),
                "slot",
                "shard",
            )
        )
        ordered = sharded.sortWithinPartitions("shard", "slot")
        ordered.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return docs.sparkSession.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates(size: int, rng: np.random.Generator) -> list[int]:
    """Return a uniformly random permutation of ``range(size)``."""
    permutation = list(range(size))
    for i, j in enumerate(rng.integers(np.arange(size), size).tolist()):
        permutation[i], permutation[j] = permutation[j], permutation[i]
    return permutation


def _shuffle_bucket(
    seed: int, shards: int, total: int, rows: pa.Table, bucket: pa.Table
) -> pa.Table:
    rng = np.random.default_rng([seed % 2**64, bucket["bucket"][0].as_py()])
    # Input order is nondeterministic, so sort first to keep positions stable across task retries.
    sorted_indices = pc.sort_indices(rows, [("id", "ascending"), ("copy", "ascending")])
    shuffled = rows["row"].take(sorted_indices.take(fisher_yates(len(rows), rng)))
    global_positions = bucket["start"][0].as_py() + np.arange(len(rows))
    shard = global_positions * shards // total
    slot = global_positions - (shard * total + shards - 1) // shards
    return pa.table({"row": shuffled, "slot": slot, "shard": shard.astype(np.int32)})
