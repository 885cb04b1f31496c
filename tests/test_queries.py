"""Check catalog queries against reference SQL on regular and edge-case data, and test empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from kerbside.plans.catalog import discover_queries, get_reference_sql
from tests.awkward_tables import write_tables
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    physical_plan,
    collect_rows,
)

QUERIES = discover_queries()
ORDERED_QUERIES = {
    "best_paid_trips",
    "top_borough_routes",
    "top_ranked_zones",
    "top_routes_by_business",
    "trips_by_month_and_profit",
    "zones_by_name",
    "zones_by_pickups",
}
EMPTY_INPUT_COUNTS = {
    "corridor_trip_count": [(0,)],
    "enriched_trip_count": [(0,)],
    "graph_summary": [(0, 0, 0)],
    "raw_trip_count": [(0,)],
}
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def check_empty(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert not [
        operator for operator in SLOW_OPERATORS if operator in physical_plan(result)
    ]
    assert collect_rows(result) == EMPTY_INPUT_COUNTS.get(name, [])


def check_against_sql(spark, name, folder):
    query = QUERIES[name]
    assert_matches_sql(
        query(spark, folder),
        get_reference_sql(query),
        folder,
        ordered=name in ORDERED_QUERIES,
    )


@pytest.fixture(scope="module")
def checks(request, spark, data_dir, awkward_dir, tmp_path_factory):
    """Yield check futures per selected query, run in parallel as one small query leaves most cores idle."""
    empty_dir = write_tables(tmp_path_factory.mktemp("empty"))
    selected = [item for item in request.session.items if item.function is test_query]
    pool, futures = ThreadPoolExecutor(6), {}
    for name in (item.callspec.params["name"] for item in selected):
        folders = (data_dir, awkward_dir) if get_reference_sql(QUERIES[name]) else ()
        futures[name] = [
            pool.submit(check_against_sql, spark, name, folder) for folder in folders
        ]
        futures[name].append(pool.submit(check_empty, spark, name, empty_dir))
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(checks, name):
    for future in checks[name]:
        future.result()


@pytest.mark.parametrize(
    "wrong",
    [
        [("a", 1.0)],
        [("a", 1.0), ("a", 1.0)],
        [("a", 1.0), ("b", 2.001)],
        [("a", 1.0), ("b", None)],
    ],
)
def test_assert_rows_equal_detects_small_differences(wrong):
    with pytest.raises(AssertionError):
        assert_rows_equal(wrong, [("a", 1.0), ("b", 2.0)])
