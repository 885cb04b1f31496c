"""Exact deduplication of texts that are identical after removing all ASCII whitespace.

Grouping by digest would cause skew by sending every copy of a frequent text to one task. Instead,
Misra-Gries summaries find candidate heavy hitters, and an exact count confirms them and selects the
id to keep for each. That small table is broadcast to resolve their duplicates without a shuffle.
Only the remaining rows are shuffled, and none of their groups is large.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    expr,
    length,
    lit,
    replace,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from kerbside.llm.corpus import WHITESPACE
from kerbside.operators.ranking import top_k, top_n_per_group
from kerbside.session import shuffle_partitions
from kerbside.sources.scratch import ScratchTable, materialize

# By default, no shuffled group exceeds 1 / _COUNTERS_PER_TASK of an average task's rows.
_COUNTERS_PER_TASK = 8


def exact_duplicate_groups(
    docs: DataFrame,
    *,
    counters: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each input row's id, ``keep_id``, ``group_size``, ``kept`` and SHA-256 ``digest``.

    Each group keeps the text with the most characters before whitespace removal, breaking ties by
    lowest id, nulls last. Texts are never truncated, and null is treated as empty.
    Duplicate rows each count in ``group_size``; ``kept`` marks the rows whose id is ``keep_id``.
    Empty input returns an empty result. ``counters`` sets the summary size and so bounds the
    broadcast; it affects the plan but never the result.
    """
    rows = materialize(_compute_digests(docs, id_column, text_column))
    heavy_hitters = broadcast(find_heavy_hitters(rows, counters))
    window = Window.partitionBy("digest")
    infrequent_rows = rows.join(heavy_hitters, "digest", "left_anti").withColumns(
        {
            "keep_id": F.min(_dedup_sort_key()).over(window)["id"],
            "group_size": F.count("*").over(window),
        }
    )
    return infrequent_rows.unionByName(rows.join(heavy_hitters, "digest")).select(
        col("id").alias(id_column),
        "keep_id",
        "group_size",
        expr("id <=> keep_id AS kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    counters: int | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one unchanged row from each group defined by ``exact_duplicate_groups``.

    If several rows share the selected id, their other columns break the tie.
    """
    with ScratchTable(_compute_digests(docs, id_column, text_column)) as digests:
        heavy_hitters = find_heavy_hitters(digests, counters)
    candidates = (
        _compute_digests(docs, id_column, text_column, struct("*").alias("row"))
        .join(broadcast(heavy_hitters), "digest", "left")
        .filter("group_size IS NULL OR id <=> keep_id")
    )
    sort_keys = [_dedup_sort_key(), xxhash64(col("row").cast("string"))]
    return top_n_per_group(candidates, ["digest"], sort_keys, 1).select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return each frequent ``digest`` with its ``keep_id`` and ``group_size``.

    A digest is frequent if it occurs in more than ``1 / (counters + 1)`` of the rows. Each task
    summarises its own partition. Summing the summaries and keeping the largest counters gives a
    summary of the whole table (Agarwal et al., "Mergeable Summaries", 2012).
    """
    counters = counters or _COUNTERS_PER_TASK * shuffle_partitions(digests.sparkSession)
    merged = (
        digests.select("digest")
        .mapInArrow(
            partial(_summarise_partition, counters=counters),
            "digest binary, seen bigint",
        )
        .groupBy("digest")
        .agg(F.sum("seen").alias("seen"))
    )
    candidates = top_k(merged, [desc("seen"), asc("digest")], counters)
    return materialize(
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(
            F.min(_dedup_sort_key())["id"].alias("keep_id"),
            F.count("*").alias("group_size"),
        )
        .filter(col("group_size") > digests.count() // (counters + 1))
    )


def misra_gries(batches: Iterable[Iterable], counters: int) -> Counter:
    """Return up to ``counters`` item counts, each underestimated by at most n / (counters + 1)."""
    summary = Counter()
    for batch in batches:
        summary.update(batch)
        if len(summary) > counters:
            decrement = nlargest(counters + 1, summary.values())[-1]
            summary = Counter(
                {
                    item: count - decrement
                    for item, count in summary.items()
                    if count > decrement
                }
            )
    return summary


def _summarise_partition(
    batches: Iterator[pa.RecordBatch], counters: int
) -> Iterator[pa.RecordBatch]:
    summary = misra_gries(
        (batch[0].to_numpy(zero_copy_only=False) for batch in batches), counters
    )
    if summary:
        yield pa.record_batch({"digest": list(summary), "seen": list(summary.values())})


def _compute_digests(
    docs: DataFrame, id_column: str, text_column: str, *extra_columns: Column
) -> DataFrame:
    text = coalesce(text_column, lit(""))
    normalised_text = reduce(
        lambda acc, char: replace(acc, lit(char)), WHITESPACE, text
    )
    return docs.select(
        col(id_column).alias("id"),
        unhex(sha2(normalised_text, 256)).alias("digest"),
        length(text).alias("length"),
        *extra_columns,
    )


def _dedup_sort_key() -> Column:
    """Sort the row to keep first: longest text, then lowest id, nulls last."""
    return expr("struct(-length AS shortness, id IS NULL AS nameless, id)")
