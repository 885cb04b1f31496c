"""Single-source shortest paths on the directed trip graph."""

from collections.abc import Iterator
from contextlib import ExitStack
from functools import partial, reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from kerbside.functions.parsing import is_finite
from kerbside.graph.adjacency import STEPS_PER_JOB, Adjacency, open_adjacency
from kerbside.graph.property_graph import (
    ENDPOINT_COLUMNS,
    PropertyGraph,
    compute_degree_products,
)
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import descending_order
from kerbside.sources.scratch import ScratchTable

VertexId = int | str | None

# Rebuilding the adjacency shuffles all edges, so shortcuts are added several levels at a time.
_JOBS_PER_ADJACENCY_BUILD = 4
_SHORTCUT_LEVELS_PER_BUILD = 5
# A vertex in a bidirectional chain has in-degree 2 and out-degree 2.
_MAX_CHAIN_DEGREE_PRODUCT = 4


def choose_source(
    graph: PropertyGraph, links: DataFrame, requested_id: VertexId
) -> VertexId:
    """Return ``requested_id``, or else the vertex with most outgoing trips (smallest id on ties)."""
    if requested_id is not None:
        if graph.vertices.filter(col("id") == requested_id).isEmpty():
            raise ValueError(f"there is no vertex with the id {requested_id!r}")
        return requested_id
    out_degrees = links.groupBy("src").agg(F.sum("trip_count").alias("trips"))
    busiest_origin = out_degrees.orderBy(*descending_order("trips", "src")).first()
    return (busiest_origin or graph.vertices.agg(F.min("id")).first())[0]


def shortest_paths(
    graph: PropertyGraph, source: VertexId = None, weight_col: str = "trip_length"
) -> DataFrame:
    """Return each vertex's minimum ``miles`` and ``hops`` from ``source``, or null if unreachable.

    The source defaults to the busiest origin. Only edges with a finite, positive ``weight_col`` are
    used. Distances propagate one edge per step, which converges quickly on graphs with hubs. Until
    they converge, progressively longer shortcut edges are added along the graph's chains.
    """
    valid_weight = when(
        (col(weight_col) > 0) & is_finite(weight_col), col(weight_col).cast("double")
    )
    with ExitStack() as stack:
        links = stack.enter_context(
            ScratchTable(graph.links(F.min(valid_weight).alias("length")))
        )
        source_vertex = graph.vertex_ids().filter(
            col("id") == lit(choose_source(graph, links, source))
        )
        distances = ScratchTable(
            source_vertex.selectExpr("id", "0D AS miles", "0L AS hops", "true AS sends")
        )
        edges = links.dropna().selectExpr(*ENDPOINT_COLUMNS, "length", "1L AS legs")
        shortcuts = map(stack.enter_context, _build_shortcut_levels(edges))
        while not _has_converged(distances := _relax_edges(edges, distances)):
            edges = reduce(
                DataFrame.union, islice(shortcuts, _SHORTCUT_LEVELS_PER_BUILD), edges
            )
    reachable = distances.read(graph.vertices.sparkSession).selectExpr(
        "id", "miles", "int(hops) AS hops"
    )
    return graph.per_vertex(reachable)


def _has_converged(distances: ScratchTable) -> bool:
    return distances.rows.filter("sends").isEmpty()


def _relax_edges(edges: DataFrame, distances: ScratchTable) -> ScratchTable:
    """Resume Bellman-Ford from ``distances`` for a fixed number of jobs or until convergence."""
    with open_adjacency(edges) as adjacency:
        for _ in range(_JOBS_PER_ADJACENCY_BUILD):
            distances = distances.replace_with(
                _update_distances(adjacency, distances.read(adjacency.spark))
            )
            if _has_converged(distances):
                break
    return distances


def _update_distances(adjacency: Adjacency, distances: DataFrame) -> DataFrame:
    """Run one job's relaxation steps. ``sends`` flags vertices whose distance just improved.

    Only vertices that improve in this job are carried through its steps. The previous distances
    are shuffled once to detect improvements, then merged with the updates at the end.
    """
    frontier = distances.filter("sends")
    previous_distances = (
        distances.drop("sends")
        .toDF("id", "known_miles", "known_hops")
        .hint("shuffle_hash")
    )
    for _ in range(STEPS_PER_JOB):
        candidates = adjacency.gather(
            adjacency.spread(frontier).filter("own OR sends"),
            "min(miles + length) AS new_miles",
            "min(hops + legs) AS new_hops",
            "min(if(own, miles, NULL)) AS own_miles",
            "min(if(own, hops, NULL)) AS own_hops",
        )
        old_miles = "least(own_miles, known_miles)"
        old_hops = "least(own_hops, known_hops)"
        frontier = (
            candidates.join(previous_distances, "id", "left")
            .selectExpr(
                "id",
                f"least(new_miles, {old_miles}) AS miles",
                f"least(new_hops, {old_hops}) AS hops",
                f"NOT (miles <=> {old_miles} AND hops <=> {old_hops}) AS sends",
                "own_miles",
            )
            .filter("sends OR own_miles IS NOT NULL")
            .drop("own_miles")
        )
    merged = frontier.union(distances.withColumn("sends", lit(False))).groupBy("id")
    return merged.agg(F.min("miles"), F.min("hops"), F.max("sends")).toDF(
        *distances.columns
    )


def _build_shortcut_levels(edges: DataFrame) -> Iterator[ScratchTable]:
    """Yield shortcut edges spanning 2, 4, 8 and more hops along chains.

    Shortcuts represent existing paths, so they preserve distances. Only vertices with a low degree
    product are bypassed, so each level has at most a few edges per vertex.
    """
    level_edges = edges
    for _ in range(edges.count().bit_length()):
        chain_vertices = compute_degree_products(level_edges).filter(
            col("ways").between(1, _MAX_CHAIN_DEGREE_PRODUCT)
        )
        with ScratchTable(chain_vertices.selectExpr("id AS via")) as via_vertices:
            if via_vertices.isEmpty():
                return
            # Most vertices may be in chains; broadcasting would collect them to the driver per level.
            join_via_vertices = partial(
                lookup, dimension=via_vertices, on="via", broadcast=False
            )
            incoming_edges = join_via_vertices(
                level_edges.toDF("src", "via", "length", "legs")
            )
            outgoing_edges = join_via_vertices(
                level_edges.toDF("via", "dst", "next_length", "next_legs")
            )
            shortcuts = ScratchTable(
                incoming_edges.join(outgoing_edges.hint("merge"), "via")
                .filter("src != dst")
                .groupBy(*ENDPOINT_COLUMNS)
                .agg(expr("min(length + next_length)"), expr("min(legs + next_legs)"))
                .toDF(*edges.columns)
            )
        yield shortcuts
        level_edges = shortcuts.rows
