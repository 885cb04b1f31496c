import pytest

from kerbside.graph.property_graph import PropertyGraph
from kerbside.schema import MissingColumnsError
from tests.support import assert_rows_equal, collect_rows, table

ROUTES = [("1", "2"), ("1", "2"), ("1", "1"), ("2", "3"), ("5", "5"), ("7", "7")]
DANGLING_ROUTES = [("01", "2"), ("1", None), ("98", "99")]


@pytest.fixture(scope="module")
def graph(spark, zones):
    trips = table(
        spark,
        ROUTES + DANGLING_ROUTES,
        "pickup_location string, dropoff_location string",
    )
    return PropertyGraph.of_zones(trips, zones)


def test_graph_construction_and_edge_merging_preserve_counts(graph):
    assert collect_rows(graph.summary()) == [(8, 9, 3)]
    assert collect_rows(graph.merged().summary()) == [(8, 9, 3)]
    assert_rows_equal(graph.merged().links(), graph.links())


def test_rejects_missing_vertex_id_or_edge_endpoint_columns(graph):
    with pytest.raises(MissingColumnsError, match="vertices lacks .* id"):
        PropertyGraph(graph.vertices.drop("id"), graph.edges)
    with pytest.raises(MissingColumnsError, match="edges lacks .* dst"):
        PropertyGraph(graph.vertices, graph.edges.drop("dst"))


def test_triplets_contain_src_edge_and_dst_structs(graph):
    triplets = graph.triplets()
    assert triplets.count() == 9
    assert triplets.filter("edge.src = '2'").first().asDict(recursive=True) == {
        "src": {
            "id": "2",
            "borough": "Brooklyn",
            "zone": "Heights",
            "service_zone": "Outer",
        },
        "edge": {"src": "2", "dst": "3"},
        "dst": {
            "id": "3",
            "borough": "Staten Island",
            "zone": "Ferry",
            "service_zone": "Outer",
        },
    }


def test_same_attribute_pairs_are_directed_and_never_match_null(graph):
    expected = [("1", "2", "Brooklyn", "Outer"), ("1", "1", "Brooklyn", "Outer")]
    expected += [("7", "7", "Uplands", "Core"), ("7", "7", "Uplands", "Outer")]
    assert_rows_equal(graph.same_attribute_pairs(), expected)


def test_sql_predicate_can_reference_both_endpoints_and_trip_count(graph):
    pairs = graph.pairs_where(
        "src.borough <> dst.borough OR edge.trip_count > 1", ["zone"]
    )
    assert_rows_equal(pairs, [("2", "3", "Heights", 1), ("1", "2", "Docks", 2)])


def test_degrees_count_a_self_loop_in_both_directions(graph):
    degrees = {
        vertex_id: tuple(counts) for vertex_id, *counts in collect_rows(graph.degrees())
    }
    assert (degrees["1"], degrees["4"], degrees["7"]) == (
        (3, 1, 2, 1),
        (0, 0, 0, 0),
        (1, 1, 1, 1),
    )
