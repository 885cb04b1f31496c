from collections import Counter
from hashlib import sha256

from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm import exact_dedup, queries
from tests.llm.corpora import EDGE_CASE_DOCS, documents, make_docs_df
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_rows,
    table,
)


@given(st.lists(st.lists(st.integers(0, 12))), st.integers(1, 6))
def test_misra_gries_respects_size_and_error_bounds(batches, counters):
    exact = Counter(item for batch in batches for item in batch)
    summary = exact_dedup.misra_gries(batches, counters)
    assert len(summary) <= counters
    assert all(
        0 <= exact[item] - summary[item] <= exact.total() / (counters + 1)
        for item in exact
    )


def test_query_matches_reference_sql(spark, data_dir):
    result = queries.exact_duplicates(spark, data_dir)
    assert_matches_sql(result, queries.EXACT_DUPLICATES_SQL, data_dir)


def test_only_verified_heavy_hitters_are_broadcast(spark):
    rows = [(n, b"hot" if n % 3 == 0 else b"%d" % (n // 4), n % 7) for n in range(300)]
    digests = table(spark, rows, "id bigint, digest binary, length int").repartition(6)
    assert collect_rows(exact_dedup.find_heavy_hitters(digests, counters=9)) == [
        (b"hot", 6, 100)
    ]


def test_frequent_and_rare_texts_are_deduplicated_consistently(spark_at_scale):
    texts = [
        f"hot{' ' * (n % 5)}text" if n % 3 == 0 else f"rare {n // 6}" for n in range(90)
    ]
    docs = make_docs_df(spark_at_scale, texts)
    no_hot_keys, one_hot_key, all_hot_keys = (
        exact_dedup.exact_duplicate_groups(docs, counters=n) for n in (1, 4, 500)
    )
    assert_rows_equal(
        one_hot_key.filter("group_size = 30").select("keep_id").distinct(), [(9,)]
    )
    assert_rows_equal(no_hot_keys, one_hot_key)
    assert_rows_equal(all_hot_keys, one_hot_key)
    deduplicated = exact_dedup.drop_exact_duplicates(docs, counters=4)
    plan = physical_plan(deduplicated)
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")
    assert_rows_equal(
        deduplicated.select("doc_id"), one_hot_key.filter("kept").select("doc_id")
    )


def test_edge_case_rows(spark):
    rows = [*EDGE_CASE_DOCS, (None, "o ne", None, None), (9, "on e", None, None)]
    docs = documents(spark, rows)
    for counters in (1, None):
        groups = exact_dedup.exact_duplicate_groups(docs, counters=counters)
        empty_digest = sha256(b"").digest()
        expected_blank = [
            (3, 5, 3, False, empty_digest),
            (4, 5, 3, False, empty_digest),
            (5, 5, 3, True, empty_digest),
        ]
        assert_rows_equal(groups.filter("doc_id BETWEEN 3 AND 5"), expected_blank)
        duplicates = groups.filter("doc_id IN (1, 2)").drop("digest")
        assert_rows_equal(
            duplicates, [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False)]
        )
        expected_rows = [
            row for index, row in enumerate(rows) if index not in (1, 2, 3, 4, 11, 13)
        ]
        result = exact_dedup.drop_exact_duplicates(docs, counters=counters)
        assert result.columns == docs.columns
        assert_rows_equal(result, documents(spark, expected_rows))


def test_empty_table(spark):
    assert exact_dedup.exact_duplicate_groups(documents(spark, [])).count() == 0
    assert exact_dedup.drop_exact_duplicates(documents(spark, [])).count() == 0
