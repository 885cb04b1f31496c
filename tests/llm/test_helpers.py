from collections import Counter

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kerbside.llm.arrays import spanning_forest
from kerbside.llm.corpus import with_duplicate_index, sample_ids
from tests.llm.corpora import reference_connected_components
from tests.support import assert_rows_equal, physical_plan, collect_rows, table

EDGE_LISTS = st.lists(st.tuples(st.integers(0, 19), st.integers(0, 19)), min_size=1)


@given(st.lists(EDGE_LISTS))
def test_spanning_forest_preserves_connected_components(batches):
    parents = spanning_forest(20, (np.array(batch).T for batch in batches))
    expected = reference_connected_components(range(20), sum(batches, []))
    assert (
        reference_connected_components(range(20), enumerate(parents.tolist()))
        == expected
    )


def test_spanning_forest_of_star_graph_has_bounded_degree():
    parents = spanning_forest(5000, [(np.full(5000, 7), np.arange(5000))]).tolist()
    assert set(
        reference_connected_components(range(5000), enumerate(parents)).values()
    ) == {0}
    assert max(Counter(parents).values()) <= 32


def test_sample_is_bounded_uniform_and_independent_of_partitioning(spark):
    first, second = (
        sample_ids(spark.range(0, 10_000, 1, num_partitions), 200, seed=0)
        for num_partitions in (1, 9)
    )
    assert_rows_equal(first, second)
    assert first.count() == 200 and 4500 < np.mean(collect_rows(first)) < 5500


def test_duplicates_are_indexed_and_unique_ids_are_not_shuffled(any_spark):
    expected = [
        (1, "b", 1),
        (1, "a", 0),
        (1, "b", 2),
        (2, "a", 0),
        (None, "a", 0),
        (None, "c", 1),
    ]
    df = table(any_spark, [row[:2] for row in expected], "id bigint, text string")
    assert_rows_equal(with_duplicate_index(df, "text"), expected)
    assert "Exchange" not in physical_plan(
        with_duplicate_index(any_spark.range(9), "id")
    )
