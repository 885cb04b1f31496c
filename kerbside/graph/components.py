"""Weakly and strongly connected components. Vertex ids must be integers.

Both algorithms use minimum-label propagation. Ids are hashed first, because ids that increase
along a chain would make labels propagate only one edge at a time. xxhash64 is a bijection on a
single 64-bit integer, so hashed ids cannot collide.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, lit, xxhash64
from pyspark.sql.types import IntegralType

from kerbside.graph.adjacency import STEPS_PER_JOB, iterate, open_adjacency
from kerbside.graph.property_graph import (
    AREA_COLUMNS,
    ENDPOINT_COLUMNS,
    PropertyGraph,
    endpoints_match_on,
    add_reverse_edges,
    to_undirected,
    compute_degree_products,
)
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import ScratchTable, materialize


def same_area_components(
    graph: PropertyGraph, attributes: Sequence[str] = AREA_COLUMNS
) -> DataFrame:
    """Find weakly connected components over edges whose endpoints match on all ``attributes``.

    Returns ``id``, ``component`` (the component's minimum id) and ``component_size``. With no
    attributes, these are the weakly connected components of the whole graph.
    """
    edges = graph.links_where(endpoints_match_on(attributes)).select("edge.*")
    return _assign_component_ids(label_components(graph.vertex_ids(), edges))


def label_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a numeric ``label`` column identifying each vertex's weakly connected component.

    Each pass propagates labels for a few steps, then contracts vertices that share a label into a
    much smaller graph for the next pass. The number of passes is logarithmic even for long chains.
    """
    remaining_edges = _hash_edges(edges)
    label_mappings = []
    while not remaining_edges.rows.isEmpty():
        symmetric_edges = add_reverse_edges(remaining_edges.rows).drop("forward")
        label_mappings.append(
            _propagate_min_labels(symmetric_edges, steps=STEPS_PER_JOB)
        )
        contracted_edges = _join_endpoint_attributes(
            remaining_edges.rows, label_mappings[-1].rows
        ).select("src_label", "dst_label")
        remaining_edges = remaining_edges.replace_with(
            to_undirected(contracted_edges.toDF(*ENDPOINT_COLUMNS)).distinct()
        )

    with remaining_edges as empty_edges:
        labels = (
            label_mappings.pop()
            if label_mappings
            else ScratchTable(empty_edges.toDF("id", "label"))
        )
    for mapping in reversed(label_mappings):
        with mapping as previous_labels:
            joined = lookup(
                previous_labels, labels.rows.toDF("label", "final"), "label", "left"
            )
            final_label = coalesce("final", "label").alias("label")
            labels = labels.replace_with(joined.select("id", final_label))
    with labels:
        return _join_labels(vertices, labels.rows)


def strong_components(graph: PropertyGraph) -> DataFrame:
    """Find the strongly connected components of the graph.

    Returns ``id``, ``component`` (the component's minimum id) and ``component_size``.

    Each pass finds the minimum upstream and downstream id of every vertex. If they are equal, the
    vertex belongs to that id's component. Vertices in one component share both values, so edges
    whose endpoints differ are removed before the next pass runs on the remaining graph.

    The vertex with the highest degree product is remapped to the minimum id, so the first pass
    resolves its component, usually most of the graph, in a few steps.
    """
    edge_table = _hash_edges(graph.links())
    mask = _min_id_xor_mask(_find_max_degree_vertex(edge_table.rows))
    edges = edge_table.rows.withColumns(
        {endpoint: col(endpoint).bitwiseXOR(mask) for endpoint in ENDPOINT_COLUMNS}
    )
    resolved_labels = [edges.sparkSession.range(0).selectExpr("id", "id AS label")]
    with ExitStack() as stack:
        while not edges.isEmpty():
            reachability = stack.enter_context(_find_min_reachable_ids(edges))
            is_resolved = col("upstream") == col("downstream")
            resolved_labels.append(
                reachability.filter(is_resolved).select(
                    col("id").bitwiseXOR(mask), "upstream"
                )
            )
            labels_match = (
                "src_upstream = dst_upstream AND src_downstream = dst_downstream"
            )
            remaining_edges = _join_endpoint_attributes(
                edges, reachability.filter(~is_resolved)
            ).filter(labels_match)
            edge_table = _trim_sources_and_sinks(
                edge_table.replace_with(remaining_edges.select(*ENDPOINT_COLUMNS))
            )
            edges = edge_table.rows
        edge_table.discard()
        return _assign_component_ids(
            _join_labels(graph.vertex_ids(), reduce(DataFrame.union, resolved_labels))
        )


def _find_min_reachable_ids(edges: DataFrame) -> ScratchTable:
    """Return the minimum ``upstream`` and ``downstream`` id of each vertex."""
    with _propagate_min_labels(add_reverse_edges(edges), ["forward"]) as labels:
        return ScratchTable(
            labels.groupBy("id").agg(
                expr("min(label) FILTER (WHERE forward) AS upstream"),
                expr("min(label) FILTER (WHERE NOT forward) AS downstream"),
            )
        )


def _propagate_min_labels(
    edges: DataFrame, scope: Sequence[str] = (), steps: float = math.inf
) -> ScratchTable:
    """Set each vertex's ``label`` to the minimum id that reaches it within ``steps`` steps."""
    with open_adjacency(edges, scope) as adjacency:

        def update_labels(state: DataFrame) -> DataFrame:
            return adjacency.gather(
                adjacency.spread(state).filter("own OR changed"),
                "min(label) AS label",
                "min(label) < min(if(own, label, NULL)) AS changed",
            )

        initial_state = adjacency.vertices().selectExpr(
            "*", "id AS label", "true AS changed"
        )
        compress_paths = partial(_compress_label_paths, scope=scope)
        labels = iterate(
            initial_state,
            update_labels,
            steps=steps,
            while_any="changed",
            shortcut=compress_paths,
        )
    return labels.view(edges.sparkSession, [*scope, "id", "label"])


def _compress_label_paths(state: ScratchTable, scope: Sequence[str]) -> ScratchTable:
    """Apply pointer jumping: replace each label with that label's own label until none changes.

    This is valid because reachability is transitive. Each pass doubles the distance covered, so
    long chains converge much faster than with edge-by-edge propagation.
    """
    while True:
        parent_labels = state.rows.filter("label < id").select(*scope, "id", "label")
        parent_labels = parent_labels.toDF(*scope, "label", "less")
        next_state = lookup(
            state.rows, parent_labels, [*scope, "label"], "left"
        ).selectExpr(
            *scope,
            "id",
            "coalesce(less, label) AS label",
            "changed OR less IS NOT NULL AS changed",
            "less IS NOT NULL AS moved",
        )
        state = state.replace_with(next_state)
        if state.rows.filter("moved").isEmpty():
            return state


def _hash_id(name: str) -> Column:
    return xxhash64(col(name).cast("bigint"))


def _hash_edges(edges: DataFrame) -> ScratchTable:
    if not all(
        isinstance(edges.schema[endpoint].dataType, IntegralType)
        for endpoint in ENDPOINT_COLUMNS
    ):
        raise TypeError("components need vertex ids that are whole numbers")
    return ScratchTable(
        edges.filter("src != dst")
        .select(*map(_hash_id, ENDPOINT_COLUMNS))
        .toDF(*ENDPOINT_COLUMNS)
    )


def _find_max_degree_vertex(edges: DataFrame) -> int:
    top_vertex = compute_degree_products(edges).orderBy(desc("ways"), "id").first()
    return top_vertex.id if top_vertex else 0


def _min_id_xor_mask(vertex_id: int) -> Column:
    """Return an XOR mask that maps ``vertex_id`` to the minimum bigint and keeps ids distinct."""
    return lit(vertex_id ^ -(2**63)).cast("bigint")


def _join_endpoint_attributes(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Inner-join ``vertices`` to both endpoints, prefixing their columns ``src_`` and ``dst_``."""
    joined = edges
    for endpoint in ENDPOINT_COLUMNS:
        prefixed_names = (
            endpoint if name == "id" else f"{endpoint}_{name}"
            for name in vertices.columns
        )
        joined = lookup(joined, vertices.toDF(*prefixed_names), endpoint, profile=edges)
    return joined


def _trim_sources_and_sinks(edges: ScratchTable) -> ScratchTable:
    """Drop the edges of source and sink vertices, which cannot be part of a cycle."""
    with ScratchTable(
        compute_degree_products(edges.rows).filter("ways > 0").select("id")
    ) as internal_vertices:
        return edges.replace_with(
            _join_endpoint_attributes(edges.rows, internal_vertices)
        )


def _join_labels(vertices: DataFrame, labels: DataFrame) -> DataFrame:
    """Join labels to vertices on hashed id and materialize. Unmatched vertices are singletons."""
    hashed_vertices = vertices.withColumn("_hashed", _hash_id("id"))
    labelled_vertices = hashed_vertices.join(
        labels.toDF("_hashed", "label"), "_hashed", "left"
    )
    return materialize(
        labelled_vertices.withColumn("label", coalesce("label", "_hashed")).drop(
            "_hashed"
        )
    )


def _assign_component_ids(labelled_vertices: DataFrame) -> DataFrame:
    label_stats = labelled_vertices.groupBy("label").agg(F.min("id"), count("*"))
    components = materialize(label_stats.toDF("label", "component", "component_size"))
    return lookup(labelled_vertices, components, "label").drop("label")
