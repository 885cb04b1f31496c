import random
import re
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from kerbside.llm import queries, simhash
from kerbside.llm.hamming_trie import HammingTrie
from kerbside.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_DOCS,
    documents,
    reference_connected_components,
    generate_text,
    make_docs_df,
)
from tests.support import assert_rows_equal, collect_rows, table


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    shingles = (
        " ".join(words[start : start + shingle_size]).encode() for start in starts
    )
    hashes = np.array(
        [xxh64_intdigest(shingle, seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def find_near_duplicate_pairs(fingerprints, budget):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= budget
    ]


def make_clustered_fingerprints(
    rng: random.Random, num_clusters: int, cluster_size: int, num_noisy_bits: int
) -> list[int]:
    fingerprints = set()
    for _ in range(num_clusters):
        centre, noisy_bits = rng.getrandbits(64), rng.sample(range(64), num_noisy_bits)
        for _ in range(cluster_size):
            flip_mask = sum(
                1 << bit for bit in rng.sample(noisy_bits, rng.randint(0, 5))
            )
            fingerprints.add(to_signed_int64(centre ^ flip_mask))
    return sorted(fingerprints)


@given(st.integers(), st.integers(0, 6))
def test_trie_finds_each_near_duplicate_pair_once_and_only_within_runs(seed, budget):
    rng = random.Random(seed)
    run = make_clustered_fingerprints(rng, 3, 15, 10)
    runs = [run, [7], run[::2], [-(2**63), -1, 0, 2**63 - 1]]
    keys = np.concatenate(runs)
    trie = HammingTrie(keys, np.cumsum([0, *map(len, runs[:-1])]))
    batches = (
        zip(keys[a].tolist(), keys[b].tolist()) for a, b in trie.self_join(budget)
    )
    actual = [tuple(sorted(pair)) for batch in batches for pair in batch]
    assert sorted(actual) == sorted(
        pair for run in runs for pair in find_near_duplicate_pairs(run, budget)
    )


def test_dense_trie_self_join_has_bounded_batch_size():
    batches = list(HammingTrie(np.arange(2**11), np.array([0])).self_join(3))
    assert sum(len(left) for left, _ in batches) == 2**10 * (11 + 55 + 165)
    assert max(len(left) for left, _ in batches) <= 2**15


def test_splitting_oversized_subtrees_preserves_connected_components(spark):
    fingerprints = make_clustered_fingerprints(random.Random(0), 3, 120, 24)
    df = table(spark, [(value,) for value in fingerprints], "fingerprint bigint")
    edges = collect_rows(simhash.link_fingerprints(df, 3, max_subtree=100))
    assert reference_connected_components(
        fingerprints, edges
    ) == reference_connected_components(
        fingerprints, find_near_duplicate_pairs(fingerprints, 3)
    )


def test_near_duplicates_query_matches_brute_force(spark, data_dir, tmp_path):
    docs = collect_rows(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    docs += [(-1 - doc_id, f"{text} and a postscript") for doc_id, text in docs[::5]]
    docs_df = table(spark, docs, "doc_id bigint, text string")
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in docs}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    components = reference_connected_components(fingerprints, edges)
    expected = [
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert_rows_equal(queries.near_duplicates(spark, str(tmp_path)), expected)


@pytest.mark.parametrize("size", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark, size):
    actual_df = documents(spark, EDGE_CASE_DOCS).select(
        simhash.fingerprint("text", size)
    )
    assert_rows_equal(
        actual_df,
        [
            (to_signed_int64(reference_fingerprint(row[1], size)),)
            for row in EDGE_CASE_DOCS
        ],
    )


def test_groups_and_deduplicates_edge_case_rows(spark_at_scale):
    docs_df = documents(spark_at_scale, EDGE_CASE_DOCS)
    groups_df = simhash.near_duplicate_groups(docs_df).select("doc_id", "component_id")
    component_ids = [1, 1, 1, 3, 3, 3, 6, 7, 8, None, None, -(2**63), -(2**63)]
    assert_rows_equal(groups_df, zip((row[0] for row in EDGE_CASE_DOCS), component_ids))
    expected = [
        row for index, row in enumerate(EDGE_CASE_DOCS) if index not in (1, 2, 4, 5, 12)
    ]
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df), documents(spark_at_scale, expected)
    )


def test_keeps_one_document_per_near_duplicate_group(spark):
    original = generate_text(5000, seed=7)
    docs_df = make_docs_df(
        spark,
        [generate_text(5000, seed=8), *(f"{original} edit{n}" for n in range(30))],
    )
    assert_rows_equal(
        simhash.drop_near_duplicates(docs_df).select("doc_id"), [(0,), (1,)]
    )


def test_empty_table(spark):
    docs_df = documents(spark, [])
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert (deduplicated_df.columns, deduplicated_df.count()) == (docs_df.columns, 0)
