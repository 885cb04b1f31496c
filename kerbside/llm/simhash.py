"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a trie self-join.

Each text is read once and hashed to 64 bits, and the fingerprints are deduplicated. Spark then
partitions the trie of distinct fingerprints into subtrees, tasks self-join each subtree, and the
resulting edges are merged into connected components.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    struct,
    to_json,
)
from xxhash import xxh64_intdigest

from kerbside.functions.literals import typed_literal
from kerbside.llm.arrays import spanning_forest, iter_text_blocks
from kerbside.llm.corpus import spread, with_component_ids
from kerbside.llm.hamming_trie import HammingTrie
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import top_n_per_group
from kerbside.sources.scratch import ScratchTable, materialize

_HASH_SEED = 42
_SUBTREE_KEYS = ("mask", "path")
# Target number of fingerprints per subtree, which sets the depth at which the trie is split.
_SUBTREE_ROWS = 128


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``fingerprint`` and ``component_id`` of each input row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Each group is a
    connected component identified by its minimum id, or null if all its ids are null. Texts are
    never truncated. Null texts and texts with no words get fingerprint zero and link as usual.
    Duplicate rows get identical results, and empty input returns an empty result.
    """
    fingerprint_col = fingerprint(text_column, shingle_words).alias("fingerprint")
    rows = materialize(
        spread(docs, id_column).select(col(id_column).alias("member"), fingerprint_col)
    )
    distinct = rows.groupBy("fingerprint").agg(F.min("member"), count("*"))
    with ScratchTable(distinct.toDF("id", "first_member", "members")) as vertices:
        edges = link_fingerprints(
            vertices.select(col("id").alias("fingerprint")), max_distance
        )
        components = with_component_ids(vertices, edges)
    # Most documents are their own group's representative and need no lookup entry.
    duplicates = components.filter("members > 1 OR NOT component_id <=> first_member")
    groups = materialize(
        duplicates.select(col("id").alias("fingerprint"), "component_id")
    )
    assignments = lookup(rows, groups, "fingerprint", "left")
    assignments = assignments.withColumn(
        "component_id", coalesce("component_id", "member")
    )
    return assignments.withColumnRenamed("member", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the document with the minimum id in each of the ``near_duplicate_groups``, unchanged.

    Rows that share an id are treated as one document and deduplicated to the row with the longest
    text. Rows with a null id cannot be distinguished, so all are retained.
    """
    groups = near_duplicate_groups(
        docs.select(id_column, text_column).toDF("doc_id", "text"),
        shingle_words=shingle_words,
        max_distance=max_distance,
    )
    affected_ids = materialize(
        groups.groupBy(col("doc_id").alias("id"))
        .agg(expr("any(doc_id = component_id) AS stays"), count("*").alias("copies"))
        .filter("NOT stays OR copies > 1")
    )
    rows = docs.select(id_column, octet_length(text_column), struct("*"))
    rows = rows.toDF("id", "length", "row")
    unaffected = lookup(rows, affected_ids.select("id"), "id", "left_anti")
    duplicates = lookup(
        rows, affected_ids.filter("stays").select("id"), "id", "left_semi"
    )
    deduplicated = top_n_per_group(
        duplicates, ["id"], [desc("length"), to_json("row")], 1
    )
    return unaffected.union(deduplicated).select("row.*")


def fingerprint(text_column: str, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a text column as a signed 64-bit integer.

    ASCII letters are lowercased and the text is split on ASCII whitespace. Each shingle of
    ``shingle_words`` words is hashed with XXH64; a shorter text forms a single shingle. An output
    bit is set if it is set in more than half of the shingle hashes.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    @arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(text.as_py() or b"", shingle_words) for text in texts], "int64"
        )

    return simhash(col(text_column).cast("binary"))


def link_fingerprints(
    fingerprints: DataFrame, max_distance: int, max_subtree: int = 2**16
) -> DataFrame:
    """Return ``src``, ``dst`` edges spanning the near-duplicate groups of distinct fingerprints.

    Each task emits one edge per linked ``fingerprint`` rather than every matching pair, and no
    subtree has more than ``max_subtree`` fingerprints.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63 bits")
    return (
        _partition_into_subtrees(
            fingerprints, max_distance, max(max_subtree, 2**max_distance)
        )
        .repartition(*_SUBTREE_KEYS)
        .sortWithinPartitions(*_SUBTREE_KEYS, "fingerprint")
        .mapInArrow(
            partial(_join_subtrees, budget=max_distance), "src bigint, dst bigint"
        )
    )


def _partition_into_subtrees(
    fingerprints: DataFrame, budget: int, max_size: int
) -> DataFrame:
    """Replicate fingerprints into subtrees so any pair within distance ``budget`` shares one.

    Such a pair matches on at least one of ``budget + 1`` disjoint bit blocks. Each block is used
    in turn as the trie prefix, so no node pairs need to be traversed across those levels.
    A subtree is keyed by the ``mask`` of its prefix bits and by their values, ``path``. Subtrees
    larger than ``max_size`` are split in the same way on their remaining bits.
    """
    rows = fingerprints.select(lit(0).cast("bigint").alias("mask"), "fingerprint")
    largest_by_mask, completed = {0: fingerprints.count()}, []
    while True:
        refined = {
            str(mask): _refine_masks(mask, size, budget + 1)
            for mask, size in largest_by_mask.items()
        }
        masks = typed_literal(refined, "map<string, array<bigint>>")[
            col("mask").cast("string")
        ]
        rows = rows.select(explode(masks).alias("mask"), "fingerprint")
        rows = rows.selectExpr("mask", "mask & fingerprint AS path", "fingerprint")
        if completed:
            # Deduplicate, since the same blocks can be chosen in different orders.
            rows = materialize(rows.distinct())
        if max(largest_by_mask.values()) <= max_size:
            break
        oversized = materialize(
            rows.groupBy(*_SUBTREE_KEYS).count().filter(col("count") > max_size)
        )
        largest_by_mask = dict(oversized.groupBy("mask").max("count").collect())
        if not largest_by_mask:
            break
        completed.append(lookup(rows, oversized, _SUBTREE_KEYS, "left_anti"))
        rows = lookup(rows, oversized, _SUBTREE_KEYS, "left_semi")
    return reduce(DataFrame.union, completed, rows)


def _refine_masks(mask: int, subtree_size: int, num_blocks: int) -> list[int]:
    """Return ``num_blocks`` signed masks, each adding a disjoint block of free bits to ``mask``."""
    free_bits = [
        1 << bit if bit < 63 else -(1 << bit)
        for bit in range(64)
        if not mask >> bit & 1
    ]
    width = min(
        max((subtree_size // _SUBTREE_ROWS).bit_length(), 1),
        len(free_bits) // num_blocks,
    )
    return [
        mask + sum(free_bits[i * width : (i + 1) * width]) for i in range(num_blocks)
    ]


def _join_subtrees(
    batches: Iterator[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    for keys, starts in _iter_complete_subtrees(batches):
        parents = keys[
            spanning_forest(len(keys), HammingTrie(keys, starts).self_join(budget))
        ]
        yield pa.record_batch({"src": keys, "dst": parents}).filter(parents != keys)


def _iter_complete_subtrees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted rows at subtree boundaries, yielding fingerprints and subtree offsets."""
    pending = np.empty((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack(
            [pending, np.stack([column.to_numpy() for column in batch.columns])]
        )
        starts = np.append(
            0, np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0)) + 1
        )
        pending = rows[:, starts[-1] :]
        if len(starts) > 1:
            yield rows[2, : starts[-1]], starts[:-1]
    if pending.size:
        yield pending[2], np.array([0])


def _simhash(text: bytes, shingle_words: int) -> int:
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(hashes)
    return np.packbits(2 * bit_counts > num_shingles).view(np.int64).item()


def _iter_shingles(text: bytes, size: int) -> Iterator[Iterator[bytes]]:
    """For each block of the text, yield an iterator over the shingles that end in it."""
    words, is_short = [], True
    for block in iter_text_blocks(text):
        words += block.lower().split()
        if len(words) >= size:
            yield map(b" ".join, zip(*[words[shift:] for shift in range(size)]))
            words, is_short = words[len(words) - size + 1 :], False
    if is_short and words:
        yield iter([b" ".join(words)])
