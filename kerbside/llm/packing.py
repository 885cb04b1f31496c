"""Pack tokenised documents into fixed-length training sequences with little padding.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups that
fit in memory, and each group is bin-packed by first-fit decreasing (Johnson, 1973).
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    crc32,
    expr,
    inline,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from kerbside.llm.arrays import (
    get_bytes_and_offsets,
    to_binary_array,
    expand_ranges,
    iter_batch_slices,
)
from kerbside.llm.corpus import (
    group_by_balanced_ranges,
    with_duplicate_index,
    spread,
    sanitise_text,
)
from kerbside.llm.tokenizing import BatchTokenizer
from kerbside.sources.filesystem import read_text

TOKEN_BYTES = 4
_TOKEN_TYPE = f"<u{TOKEN_BYTES}"
# Bytes of text that share per-word tokenisation work, and bytes held as token ids at a time.
_SHARED_BYTES = 48 * 2**20
_SLICE_BYTES = 2**20
_SPAN_COLUMNS = ("id", "copy", "start", "length", "doc_tokens")
_SPAN_SCHEMA = ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS)
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, length bigint, tokens binary, "
    f"pieces array<struct<{_SPAN_SCHEMA}, offset bigint>>"
)


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 1,
    pad_id: int = 0,
    seed: int = 0,
    group_bytes: int = 4 * 2**20,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, unpadded ``length``, ``tokens`` and ``pieces``.

    Each document is tokenised in full and terminated with ``end_id``. ``tokens`` holds
    little-endian unsigned 32-bit ids, padded to ``capacity`` with ``pad_id`` unless the length is a
    power of two. Each entry in ``pieces`` maps ``length`` tokens at ``offset`` in the sequence to
    position ``start`` in document ``id``, which has ``doc_tokens`` tokens in total. Sequence ids
    are unique but not consecutive. A group holds about ``group_bytes`` of text.

    A null or empty text yields only ``end_id``. Rows with a duplicate or null id are all packed,
    distinguished by ``copy``, and assigned to groups independently. Pieces of equal length are
    ordered by a seeded hash, so the output is deterministic. Empty input returns an empty result.
    """
    if capacity < 1 or group_bytes < 1:
        raise ValueError("capacity and group_bytes must be positive")
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(read_text(spark, tokenizer_file))
    # Include a fixed per-row memory overhead, which applies regardless of text length.
    total_bytes = (
        docs.agg(F.sum(zeroifnull(octet_length(text_column)) + 64)).first()[0] or 1
    )
    texts = docs.select(col(id_column).cast("bigint"), sanitise_text(text_column)).toDF(
        "id", "text"
    )
    tokenize_partition = partial(_tokenize_and_split, definition, capacity, end_id)

    def pack(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity, pad_id)

    group_count = math.ceil(total_bytes / group_bytes)
    pieces = (
        with_duplicate_index(spread(texts, "id"), xxhash64("text"))
        .mapInArrow(tokenize_partition, f"{_SPAN_SCHEMA}, ids binary")
        .withColumn("luck", xxhash64(lit(seed), "id", "copy", "start"))
        .withColumn("group", pmod("luck", lit(group_count)).cast("int"))
    )
    return group_by_balanced_ranges(pieces, "group", group_count).applyInArrow(
        pack, _SEQUENCE_SCHEMA
    )


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one row per piece with its position, its token ``ids`` and their CRC-32 checksum."""
    ids = expr(f"substring(tokens, {TOKEN_BYTES} * offset + 1, {TOKEN_BYTES} * length)")
    return sequences.select("sequence_id", "tokens", inline("pieces")).select(
        col("id").alias("doc_id"),
        "start",
        "length",
        crc32(ids).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        ids.alias("ids"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[int]:
    """Assign each item, in order, to the first bin with enough space and return the bin indices.

    The leaves of a tournament tree store each bin's free space, and internal nodes store the
    maximum in their subtree, so finding and updating a bin takes logarithmic time.
    """
    leaf_count = 1 << max(len(lengths) - 1, 0).bit_length()
    free_space = [capacity] * (2 * leaf_count)
    bins = []
    for length in lengths:
        node = 1
        while node < leaf_count:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - leaf_count)
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins


def _tokenize_and_split(
    definition: Broadcast, capacity: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Tokenise and split documents, serialising ids in the narrowest type that fits them all."""
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or BatchTokenizer(definition.value)
        id_type = np.promote_types(tokenizer.id_type, np.min_scalar_type(end_id))
        for chunk in iter_batch_slices(batch["text"], _SHARED_BYTES):
            parts = [
                batch[chunk][part]
                for part in iter_batch_slices(batch["text"][chunk], _SLICE_BYTES)
            ]
            for docs, (ids, offsets) in zip(
                parts, tokenizer.encode([p["text"] for p in parts])
            ):
                terminated_ids = np.insert(
                    ids.astype(id_type, copy=False), offsets[1:], end_id
                )
                yield _build_piece_batch(
                    docs, terminated_ids, np.diff(offsets) + 1, capacity
                )
            pa.default_memory_pool().release_unused()


def _build_piece_batch(
    docs: pa.RecordBatch, ids: np.ndarray, doc_tokens: np.ndarray, capacity: int
) -> pa.RecordBatch:
    doc_idx, piece_idx = expand_ranges(0, -(-doc_tokens // capacity))
    start = piece_idx * capacity
    length = np.minimum(doc_tokens[doc_idx] - start, capacity)
    pieces = to_binary_array(ids, np.cumulative_sum(length, include_initial=True))
    span = [
        docs["id"].take(doc_idx),
        docs["copy"].take(doc_idx),
        start,
        length,
        doc_tokens[doc_idx],
    ]
    return pa.record_batch([*span, pieces.cast(pa.binary())], [*_SPAN_COLUMNS, "ids"])


def _pack_group(pieces: pa.Table, capacity: int, pad_id: int) -> pa.Table:
    pieces = pieces.sort_by(
        [("length", "descending"), ("luck", "ascending"), ("id", "ascending")]
    )
    bins = np.array(first_fit(pieces["length"].to_pylist(), capacity))
    pieces = (
        pieces.take(np.argsort(bins, kind="stable")).combine_chunks().to_batches()[0]
    )

    piece_counts = np.bincount(bins)
    bin_offsets = np.cumulative_sum(piece_counts, include_initial=True)
    token_offsets = np.cumulative_sum(pieces["length"].to_numpy(), include_initial=True)
    lengths = np.diff(token_offsets[bin_offsets])
    offsets = token_offsets[:-1] - np.repeat(
        token_offsets[bin_offsets[:-1]], piece_counts
    )
    spans = (
        pieces.select(_SPAN_COLUMNS)
        .append_column("offset", pa.array(offsets))
        .to_struct_array()
    )

    content = get_bytes_and_offsets(pieces["ids"])[0]
    ids = content.view(f"<u{len(content) // token_offsets[-1]}").astype(_TOKEN_TYPE)
    padded_lengths = np.where(np.bitwise_count(lengths) == 1, lengths, capacity)
    ids = np.insert(
        ids, np.repeat(token_offsets[bin_offsets[1:]], padded_lengths - lengths), pad_id
    )
    tokens = to_binary_array(
        ids, np.cumulative_sum(padded_lengths, include_initial=True)
    )
    return pa.table(
        {
            "sequence_id": (pieces["group"][0].as_py() << 32)
            + np.arange(len(piece_counts)),
            "length": lengths,
            "tokens": tokens.cast(pa.binary()),
            "pieces": pa.ListArray.from_arrays(bin_offsets, spans),
        }
    )
