from itertools import pairwise
from pathlib import Path

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from kerbside.graph.adjacency import Adjacency, open_adjacency
from kerbside.graph.components import same_area_components, strong_components
from kerbside.graph.pagerank import pagerank, personalized_pagerank, top_ranked
from kerbside.graph.paths import shortest_paths
from kerbside.graph.property_graph import PropertyGraph
from kerbside.graph.triangles import triangle_counts
from kerbside.plans import spot_graph
from kerbside.session import (
    MIN_TASK_ROWS,
    SHUFFLE_PARTITIONS,
    derive_session,
    shuffle_partitions,
)
from kerbside.sources.scratch import ScratchTable, shared_folder
from kerbside.sources.tables import read_table
from tests.awkward_tables import (
    SPOT_SCHEMA,
    SPOT_TRIP_SCHEMA,
    make_edge_case_spot_graph,
    write_tables,
)
from tests.graph_by_hand import ReferenceGraph
from tests.support import assert_rows_equal, physical_plan, collect_rows, table

REFERENCE_IMPLEMENTATIONS = {
    spot_graph.spot_pagerank: ReferenceGraph.pagerank,
    spot_graph.spot_personalized_pagerank: ReferenceGraph.personalized_pagerank,
    spot_graph.shortest_miles_from_hub: ReferenceGraph.shortest_paths,
    spot_graph.strong_components: ReferenceGraph.strong_components,
    spot_graph.same_area_components: ReferenceGraph.same_area_components,
    spot_graph.triangle_counts: ReferenceGraph.triangle_counts,
    spot_graph.spot_communities: ReferenceGraph.label_propagation,
}
parametrize_algorithms = pytest.mark.parametrize("query", REFERENCE_IMPLEMENTATIONS)


def assert_matches_reference(query, spark, folder):
    reference = ReferenceGraph(
        *(collect_rows(read_table(spark, folder, t)) for t in ("spots", "spot_trips"))
    )
    assert_rows_equal(query(spark, folder), REFERENCE_IMPLEMENTATIONS[query](reference))


def build_graphs(spark, spots, trips):
    dfs = table(spark, spots, SPOT_SCHEMA), table(spark, trips, SPOT_TRIP_SCHEMA)
    return PropertyGraph(*dfs), ReferenceGraph(spots, trips)


def build_graphs_from_edges(spark, edges):
    spots = [
        (spot, "A", "Z", "Core")
        for spot in {spot for edge in edges for spot in edge[:2]}
    ]
    return build_graphs(spark, spots, [(*edge, 1.0)[:3] + (None,) for edge in edges])


@pytest.fixture
def steps_taken(monkeypatch):
    """Record one entry per superstep (``Adjacency.spread`` call) of any algorithm."""
    calls, original_spread = [], Adjacency.spread
    monkeypatch.setattr(
        Adjacency, "spread", lambda *args: calls.append(1) or original_spread(*args)
    )
    return calls


@pytest.fixture
def plans_stored(monkeypatch):
    """Record the final physical plan of each scratch table, after any adaptive execution."""
    plans, original_init = [], ScratchTable.__init__

    def record_plan_and_init(scratch_table, df):
        if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
            df.toArrow()
        plans.append(physical_plan(df))
        original_init(scratch_table, df)

    monkeypatch.setattr(ScratchTable, "__init__", record_plan_and_init)
    return plans


@parametrize_algorithms
def test_city_graph(spark, data_dir, query):
    assert_matches_reference(query, spark, data_dir)


@parametrize_algorithms
def test_edge_case_graph_with_sharded_hubs_and_no_broadcast(
    spark_at_scale, awkward_dir, query
):
    assert_matches_reference(query, spark_at_scale, awkward_dir)


@parametrize_algorithms
def test_graph_with_no_valid_trips(spark, tmp_path, query):
    spots = [(4, "A", "Z", "Core"), (2, None, None, None)]
    folder = write_tables(tmp_path, spots=spots, spot_trips=[(4, 99, 1.0, None)])
    assert_matches_reference(query, spark, folder)


def test_connected_components_converge_quickly_on_long_chain(spark, steps_taken):
    graph, reference = build_graphs_from_edges(spark, list(pairwise(range(2000))))
    assert_rows_equal(same_area_components(graph), reference.same_area_components())
    assert len(steps_taken) < 50


def test_strong_components_converge_quickly_on_long_cycle(spark, steps_taken):
    graph, reference = build_graphs_from_edges(
        spark, [*pairwise(range(2000)), (1999, 0), (5, 2000)]
    )
    assert_rows_equal(strong_components(graph), reference.strong_components())
    assert len(steps_taken) < 100


def test_shortest_paths_converge_quickly_on_long_chains(spark, steps_taken):
    forward_edges = [(a, b, 0.25 + a % 3) for a, b in pairwise(range(600))]
    reverse_edges = [(b, a, 1.0) for a, b, _ in forward_edges[:300]]
    graph, reference = build_graphs_from_edges(
        spark, [*forward_edges, *reverse_edges, (10, 200, 5.0), (10, 500, 9000.0)]
    )
    assert_rows_equal(shortest_paths(graph), reference.shortest_paths())
    assert len(steps_taken) < 75


def test_shortest_paths_converge_without_chain_shortcuts(spark, steps_taken):
    layers = [range(start, start + 3) for start in range(0, 120, 3)]
    graph, reference = build_graphs_from_edges(
        spark, [(a, b) for x, y in pairwise(layers) for a in x for b in y]
    )
    assert_rows_equal(shortest_paths(graph), reference.shortest_paths())
    assert len(steps_taken) < 50


@pytest.mark.parametrize("analysis", [PropertyGraph.degrees, triangle_counts])
def test_raw_edges_are_read_once_without_broadcasts(spark_at_scale, analysis):
    graph, _ = build_graphs_from_edges(spark_at_scale, [(1, 2), (2, 3), (3, 1), (3, 1)])
    rows_read = spark_at_scale.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    edges_df = graph.edges.mapInArrow(count_rows, graph.edges.schema)
    assert len(collect_rows(analysis(PropertyGraph(graph.vertices, edges_df)))) == 3
    assert rows_read.value == 4


@pytest.mark.parametrize("analysis", [strong_components, same_area_components])
def test_superseded_scratch_tables_are_deleted(spark, analysis):
    scratch_dir = Path(shared_folder(spark))
    tables_before = set(scratch_dir.glob("table-*"))
    assert analysis(build_graphs(spark, *make_edge_case_spot_graph())[0]).count() == 30
    assert len(set(scratch_dir.glob("table-*")) - tables_before) <= 3


def test_cycles_linked_one_way_are_separate_strong_components(spark):
    edges = [*pairwise(range(24)), *((start + 2, start) for start in range(0, 24, 3))]
    graph, reference = build_graphs_from_edges(spark, edges)
    assert_rows_equal(strong_components(graph), reference.strong_components())


def test_hops_and_miles_are_minimized_independently(spark):
    graph, _ = build_graphs_from_edges(
        spark, [*pairwise(range(12)), (0, 10, 50.0), (0, 11, 0.0)]
    )
    distances = {
        spot: rest for spot, *rest in collect_rows(shortest_paths(graph, source=0))
    }
    assert (distances[0], distances[10], distances[11]) == (
        [0.0, 0],
        [10.0, 1],
        [11.0, 2],
    )


def test_shortest_paths_rejects_unknown_source(spark):
    graph, _ = build_graphs_from_edges(spark, [(1, 2)])
    with pytest.raises(ValueError, match="no vertex"):
        shortest_paths(graph, source=3)


def test_pagerank_parameters(spark):
    graph, reference = build_graphs(spark, *make_edge_case_spot_graph(seed=8))
    assert_rows_equal(
        pagerank(graph, reset=0.5, threshold=0.03), reference.pagerank(0.5, 0.03)
    )
    assert_rows_equal(
        personalized_pagerank(graph, source=7, steps=3),
        reference.personalized_pagerank(7, 3),
    )
    for invalid_kwargs in ({"reset": 0}, {"reset": 1}, {"threshold": 0}):
        with pytest.raises(ValueError):
            pagerank(graph, **invalid_kwargs)


def test_top_ranked_breaks_ties_at_six_decimals_by_smallest_id(spark):
    ranks_df = table(
        spark, [("9", 2.0000002), ("10", 2.0), ("1", 1.0)], "id string, pagerank double"
    )
    assert collect_rows(top_ranked(ranks_df, 2)) == [("10", 2.0), ("9", 2.0000002)]


def test_components_reject_string_ids(spark):
    graph = PropertyGraph(
        table(spark, [], "id string"), table(spark, [], "src string, dst string")
    )
    with pytest.raises(TypeError):
        strong_components(graph)


def test_superstep_uses_one_shuffle_and_cached_edges(spark):
    with open_adjacency(
        spark.range(100).selectExpr("id AS src", "id + 1 AS dst")
    ) as adjacency:
        state_df = adjacency.vertices().withColumn("paths", lit(1))
        for _ in range(3):
            state_df = adjacency.gather(
                adjacency.spread(state_df), "sum(paths) AS paths"
            )
        plan = physical_plan(state_df)
    assert plan.count("ENSURE_REQUIREMENTS") == 3
    # The only other shuffle populated the cache; the plan repeats it under each cache scan.
    assert plan.count("InMemoryRelation") == plan.count("Exchange") - 3 == 4


@pytest.mark.parametrize(
    "query",
    [
        spot_graph.spot_pagerank,
        spot_graph.shortest_miles_from_hub,
        spot_graph.spot_personalized_pagerank,
    ],
)
def test_superstep_shuffle_partitions_are_capped_at_one_task_wave(
    spark, tmp_path, monkeypatch, query
):
    parallelism = max(spark.sparkContext.defaultParallelism, 8)
    session = derive_session(
        spark, {SHUFFLE_PARTITIONS: str(3 * parallelism), MIN_TASK_ROWS: "10"}
    )
    spots = [(spot, "A", "Z", "Core") for spot in range(20 * parallelism)]
    trips = [(spot // 4, spot, 1.0, None) for spot in range(1, 20 * parallelism)]
    partition_counts = set()
    original_spread = Adjacency.spread

    def record_partitions_and_spread(adjacency, state_df):
        partition_counts.add(shuffle_partitions(adjacency.spark))
        return original_spread(adjacency, state_df)

    monkeypatch.setattr(Adjacency, "spread", record_partitions_and_spread)
    assert_matches_reference(
        query, session, write_tables(tmp_path, spots=spots, spot_trips=trips)
    )
    assert partition_counts == {parallelism}


@pytest.mark.parametrize(
    "query",
    [
        spot_graph.shortest_miles_from_hub,
        spot_graph.spot_personalized_pagerank,
        spot_graph.spot_pagerank,
    ],
)
def test_large_vertex_tables_are_not_broadcast(spark, tmp_path, plans_stored, query):
    spots = [(spot, "A", "Z", "Core") for spot in range(70_000)]
    bidirectional_edges = [(spot, spot ^ 1) for spot in range(70_000)]
    chain_from_hub = pairwise(range(0, 64, 2))
    trips = [(*edge, 1.0, None) for edge in (*bidirectional_edges, *chain_from_hub)]
    with ScratchTable(
        query(spark, write_tables(tmp_path, spots=spots, spot_trips=trips))
    ) as result_df:
        assert_rows_equal(
            result_df, REFERENCE_IMPLEMENTATIONS[query](ReferenceGraph(spots, trips))
        )
    assert sum("BroadcastExchange" in plan for plan in plans_stored) == 0


def test_hub_edges_are_split_across_partitions(spark_at_scale):
    with open_adjacency(
        spark_at_scale.range(1, 5001).selectExpr("0L AS src", "id AS dst")
    ) as star:
        messages_df = star.spread(star.vertices()).filter("NOT own")
        partition_sizes = dict(
            collect_rows(messages_df.groupBy(spark_partition_id()).count())
        )
    assert sum(partition_sizes.values()) == 5000
    assert max(partition_sizes.values()) < 2500


def test_pagerank_recovers_from_cache_loss_and_preserves_session_state(
    spark, monkeypatch
):
    jsc = spark.sparkContext._jsc
    original_spread = Adjacency.spread
    conf_before = spark.conf.getAll
    rdd_ids_before = set(jsc.getPersistentRDDs())

    def evict_cache_and_spread(adjacency, state_df):
        for rdd_id in jsc.getPersistentRDDs():
            jsc.sc().env().blockManager().master().removeRdd(rdd_id, True)
        return original_spread(adjacency, state_df)

    monkeypatch.setattr(Adjacency, "spread", evict_cache_and_spread)
    graph, reference = build_graphs(spark, *make_edge_case_spot_graph())
    assert_rows_equal(pagerank(graph), reference.pagerank())
    assert spark.conf.getAll == conf_before
    assert set(jsc.getPersistentRDDs()) <= rdd_ids_before
