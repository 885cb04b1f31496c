import os
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from kerbside.llm import queries
from kerbside.llm.packing import first_fit, pack_sequences
from kerbside.llm.tokenizing import BatchTokenizer
from kerbside.sources.tables import read_table
from tests.llm.corpora import EDGE_CASE_DOCS, documents, generate_text, make_docs_df
from tests.support import collect_rows

FRAGMENTS = [
    *"aZs9'.<| \n\t\r\x01\x1cé×я\x85\xa0\u1680\u2003\u3000",
    "'ll",
    "  ",
    "<|endoftext|>",
]
EDGE_CASE_TEXT = st.lists(
    st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=30
).map("".join)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def both_tokenizers(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text()
    return BatchTokenizer(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(queries.tokenizer_file())
    return lambda text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 1)


@settings(max_examples=400, deadline=None)
@given(batches=st.lists(st.lists(EDGE_CASE_TEXT, max_size=4), min_size=1, max_size=3))
def test_batch_encoding_matches_single_text_encoding(both_tokenizers, batches):
    batch_tokenizer, reference = both_tokenizers
    arrays = [pa.array(["skipped", *batch], pa.string())[1:] for batch in batches]
    for batch, (token_ids, offsets) in zip(
        batches, batch_tokenizer.encode(arrays), strict=True
    ):
        actual = [
            token_ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])
        ]
        assert actual == [
            reference.encode(text, add_special_tokens=False).ids for text in batch
        ]


@given(st.lists(st.integers(1, 10)))
def test_first_fit_matches_linear_scan(lengths):
    free_space, expected = [10] * len(lengths), []
    for length in lengths:
        expected.append(
            next(index for index, free in enumerate(free_space) if free >= length)
        )
        free_space[expected[-1]] -= length
    assert first_fit(lengths, 10) == expected


def test_edge_case_documents_round_trip_through_packing(any_spark, ids_of):
    docs_df = documents(any_spark, EDGE_CASE_DOCS)
    options = {"capacity": 300, "pad_id": 7, "group_bytes": 100_000}
    sequences = collect_rows(
        pack_sequences(docs_df, queries.tokenizer_file(), **options)
    )
    assert len({sequence_id for sequence_id, *_ in sequences}) == len(sequences)
    tokens_by_doc = defaultdict(dict)
    for _, length, token_bytes, pieces in sequences:
        tokens = np.frombuffer(token_bytes, "<u4").tolist()
        offset = 0
        for piece in pieces:
            assert piece["offset"] == offset
            offset += piece["length"]
            indexed_tokens = enumerate(tokens[piece["offset"] : offset], piece["start"])
            tokens_by_doc[piece["id"], piece["copy"], piece["doc_tokens"]].update(
                indexed_tokens
            )
        assert offset == length
        assert tokens[length:] == (
            [] if length.bit_count() == 1 else [7] * (300 - length)
        )
    actual = [
        (key[0], tuple(ids[n] for n in range(key[2])))
        for key, ids in tokens_by_doc.items()
    ]
    assert Counter(actual) == Counter(
        (row[0], ids_of(row[1])) for row in EDGE_CASE_DOCS
    )


def test_packed_pieces_covers_each_token_once_with_little_padding(
    spark, data_dir, ids_of
):
    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    expected = []
    for doc_id, text in docs:
        ids = np.array(ids_of(text), "<u4")
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected.append(
                (doc_id, start, len(piece), zlib.crc32(piece.tobytes()), len(ids))
            )
    pieces = queries.packed_pieces(spark, data_dir).collect()
    assert sorted(piece[:5] for piece in pieces) == sorted(expected)
    assert max(piece.offset + piece.length for piece in pieces) == 2048
    num_sequences = len({piece.sequence_id for piece in pieces})
    assert sum(piece.length for piece in pieces) > 0.99 * 2048 * num_sequences


def test_tie_breaking_is_independent_of_partitioning(spark):
    docs_df = make_docs_df(
        spark, [generate_text(5 + n % 3, seed=n % 3) for n in range(200)]
    )
    baseline, repartitioned = (
        pack_sequences(
            df, queries.tokenizer_file(), capacity=64, end_id=70_000
        ).collect()
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sorted(baseline) == sorted(repartitioned)
    assert (
        sum((np.frombuffer(row.tokens, "<u4") == 70_000).sum() for row in baseline)
        == 200
    )


def test_empty_table(spark):
    assert pack_sequences(documents(spark, []), queries.tokenizer_file()).count() == 0
