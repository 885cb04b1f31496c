"""Per-vertex triangle counts and local clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    col,
    collect_list,
    concat,
    count,
    explode,
    posexplode_outer,
    size,
    try_divide,
    when,
)

from kerbside.graph.property_graph import ENDPOINT_COLUMNS, PropertyGraph
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import materialize


def triangle_counts(graph: PropertyGraph) -> DataFrame:
    """Compute ``neighbours``, ``triangles`` and ``clustering`` per vertex, ignoring direction.

    Edges are oriented towards the higher-degree endpoint, so even a hub has at most
    ``sqrt(2 * edges)`` successors. Each triangle is found once, as a common successor of an edge's
    endpoints, without enumerating neighbour pairs (Schank and Wagner, 2005).
    """
    edges = materialize(graph.ties().select(*ENDPOINT_COLUMNS))
    endpoints = edges.select(explode(array(*ENDPOINT_COLUMNS)).alias("id"))
    degrees = materialize(endpoints.groupBy("id").agg(count("*").alias("neighbours")))

    degree = col("neighbours").cast("double")
    clustering = try_divide("triangles", degree * (degree - 1) / 2)
    return (
        graph.per_vertex(
            degrees, _count_vertex_triangles(_orient_edges_by_degree(edges, degrees))
        )
        .withColumn("clustering", clustering)
        .fillna(0)
    )


def _orient_edges_by_degree(edges: DataFrame, degrees: DataFrame) -> DataFrame:
    """Reverse edges whose source has a higher degree than their destination."""
    with_degrees = edges
    for endpoint in ENDPOINT_COLUMNS:
        with_degrees = lookup(
            with_degrees,
            degrees.toDF(endpoint, f"{endpoint}_degree"),
            endpoint,
            profile=edges,
        )
    return materialize(
        with_degrees.selectExpr(
            "if(src_degree > dst_degree, dst, src) AS src",
            "if(src_degree > dst_degree, src, dst) AS dst",
        )
    )


def _count_vertex_triangles(oriented_edges: DataFrame) -> DataFrame:
    successors = materialize(
        oriented_edges.groupBy("src").agg(collect_list("dst").alias("successors"))
    )
    joined = oriented_edges
    for endpoint in ENDPOINT_COLUMNS:
        joined = lookup(
            joined,
            successors.toDF(endpoint, f"after_{endpoint}"),
            endpoint,
            profile=oriented_edges,
        )
    # Both endpoints belong to all of an edge's triangles; each common successor belongs to one.
    weight = when(col("corner") < len(ENDPOINT_COLUMNS), col("closed")).otherwise(1)
    return (
        joined.withColumn("shared", array_intersect("after_src", "after_dst"))
        .select(
            size("shared").alias("closed"),
            concat(array(*ENDPOINT_COLUMNS), "shared").alias("ids"),
        )
        .select("closed", posexplode_outer("ids").alias("corner", "id"))
        .groupBy("id")
        .agg(F.sum(weight).alias("triangles"))
    )
