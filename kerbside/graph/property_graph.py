"""A directed multigraph backed by vertex and edge DataFrames, with non-iterative queries."""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    stack,
    struct,
    when,
    zeroifnull,
)

from kerbside.operators.joins import lookup
from kerbside.operators.sizes import fits_broadcast, fits_strict_broadcast
from kerbside.schema import ROUTE_COLUMNS, ZONE_COLUMNS, require_columns
from kerbside.sources.scratch import materialize

ENDPOINT_COLUMNS = ("src", "dst")
# Two zones are in the same area if they match on these columns.
AREA_COLUMNS = ("borough", "service_zone")


def zone_vertices(zones: DataFrame) -> DataFrame:
    """Return one vertex per zone lookup row, with ``locationid`` renamed to ``id``."""
    return require_columns(zones, ZONE_COLUMNS, "zones").withColumnRenamed(
        "locationid", "id"
    )


def trip_edges(trips: DataFrame, *attributes: Column) -> DataFrame:
    """Return one pickup-to-drop-off edge per raw trip, including trips with unknown locations."""
    endpoints = [
        col(location).alias(endpoint)
        for location, endpoint in zip(ROUTE_COLUMNS, ENDPOINT_COLUMNS)
    ]
    return require_columns(trips, ROUTE_COLUMNS, "trips").select(
        *endpoints, *attributes
    )


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Emit each edge in both directions in a single scan, flagging the original as ``forward``."""
    attribute_cols = [name for name in edges.columns if name not in ENDPOINT_COLUMNS]
    both_directions = stack(lit(2), lit(True), "src", "dst", lit(False), "dst", "src")
    return edges.select(
        both_directions.alias("forward", *ENDPOINT_COLUMNS), *attribute_cols
    )


def to_undirected(edges: DataFrame) -> DataFrame:
    """Drop self-loops and orient each edge from the smaller id to the larger."""
    return edges.filter("src != dst").withColumns(
        {"src": least(*ENDPOINT_COLUMNS), "dst": greatest(*ENDPOINT_COLUMNS)}
    )


def compute_degree_products(edges: DataFrame) -> DataFrame:
    """Return each vertex's ``id`` and ``ways``, the product of its in-degree and out-degree."""
    degree_product = expr("double(count_if(forward)) * count_if(NOT forward) AS ways")
    return add_reverse_edges(edges).groupBy(col("src").alias("id")).agg(degree_product)


class PropertyGraph:
    """A graph of vertices (``id``) and edges (``src``, ``dst``), with optional attribute columns.

    The constructor does not filter either DataFrame. The analyses ignore dangling edges.
    ``weight`` names an edge column holding the number of parallel edges each row represents.
    """

    def __init__(
        self, vertices: DataFrame, edges: DataFrame, weight: str | None = None
    ):
        self.vertices = require_columns(vertices, ["id"], "vertices")
        self.edges = require_columns(edges, ENDPOINT_COLUMNS, "edges")
        self.weight = weight

    @classmethod
    def of_zones(cls, trips: DataFrame, zones: DataFrame) -> Self:
        """Build a graph with zones as vertices and raw trips as edges."""
        return cls(zone_vertices(zones), trip_edges(trips))

    def merged(self) -> "PropertyGraph":
        """Return the graph with parallel edges aggregated and materialized for reuse."""
        return PropertyGraph(
            self.vertices, materialize(self._merge()), weight="trip_count"
        )

    def vertex_ids(self) -> DataFrame:
        """Return the distinct non-null vertex ids."""
        return self.vertices.select("id").dropna().distinct()

    def per_vertex(self, *tables: DataFrame) -> DataFrame:
        """Left-join each table to the vertex ids on ``id``.

        Hints a sort-merge join: these tables compress so well that Spark would otherwise broadcast
        millions of rows.
        """
        joined = self.vertex_ids()
        for table in tables:
            joined = joined.join(table.hint("merge"), "id", "left")
        return joined

    def links(self, *agg_exprs: Column, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate parallel edges into one row per directed vertex pair, with its ``trip_count``.

        ``agg_exprs`` are additional aggregates, and ``by`` lists additional grouping columns.
        Aggregating before the joins scans the edges once and reduces each busy route to one row.
        """
        ids = self.vertices.select("id")
        merged = self._merge(*agg_exprs, by=by)
        can_broadcast = fits_strict_broadcast(ids)
        links = merged = merged if can_broadcast else materialize(merged)
        # Join on src last so the output is already colocated for grouping by source.
        for endpoint in reversed(ENDPOINT_COLUMNS):
            links = lookup(
                links,
                ids.toDF(endpoint),
                endpoint,
                "left_semi",
                profile=merged,
                broadcast=can_broadcast,
            )
        return links

    def ties(self) -> DataFrame:
        """Return undirected ``links`` without self-loops; ``src`` is the smaller id."""
        return PropertyGraph(
            self.vertices, to_undirected(self.edges), self.weight
        ).links()

    def summary(self) -> DataFrame:
        """Return a single row with the vertex, edge and dangling edge counts."""
        edges = self.edges.select(
            *ENDPOINT_COLUMNS, self._trips_per_edge().alias("trips")
        )
        for endpoint in ENDPOINT_COLUMNS:
            known_ids = self.vertex_ids().select(
                col("id").alias(endpoint), col("id").alias(f"_{endpoint}")
            )
            edges = lookup(edges, known_ids, endpoint, "left", profile=self.edges)
        dangling = when(isnull("_src") | isnull("_dst"), col("trips"))
        counts = self.vertices.select(lit(1).alias("vertex_count")).unionByName(
            edges.select("trips", dangling).toDF("edge_count", "dangling_edges"),
            allowMissingColumns=True,
        )
        return counts.agg(
            *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns)
        )

    def triplets(self) -> DataFrame:
        """Join each edge to both endpoints, returning ``src``, ``edge`` and ``dst`` structs."""
        return self._triplets_of(self.edges)

    def flat_triplets(self) -> DataFrame:
        """Flatten ``triplets`` to one column per field, such as ``src_id`` and ``edge_dst``."""
        triplets = self.triplets()
        return triplets.select(
            *(
                col(struct_col.name)[field].alias(f"{struct_col.name}_{field}")
                for struct_col in triplets.schema
                for field in struct_col.dataType.names
            )
        )

    def links_where(self, condition: Column | str) -> DataFrame:
        """Filter the triplets of the aggregated edges by a Column or SQL predicate.

        The predicate can reference the ``src``, ``dst`` and ``edge`` (with ``trip_count``) structs.
        """
        return self._triplets_of(self._for_lookups(self._merge())).filter(condition)

    def pairs_where(
        self, condition: Column | str, attributes: Sequence[str] = AREA_COLUMNS
    ) -> DataFrame:
        """Project ``links_where`` to both ids, the source's ``attributes`` and ``trip_count``."""
        return self.links_where(condition).select(
            col("src.id").alias("src_id"),
            col("dst.id").alias("dst_id"),
            *(col("src")[name].alias(name) for name in attributes),
            "edge.trip_count",
        )

    def same_attribute_pairs(
        self, attributes: Sequence[str] = AREA_COLUMNS
    ) -> DataFrame:
        """Return distinct directed pairs of adjacent vertices that match on all ``attributes``."""
        return (
            self.pairs_where(endpoints_match_on(attributes), attributes)
            .drop("trip_count")
            .distinct()
        )

    def degrees(self) -> DataFrame:
        """Return each vertex's edge count and distinct neighbour count in each direction."""
        is_outgoing = col("forward")
        counts = (
            add_reverse_edges(self.links())
            .groupBy(col("src").alias("id"))
            .agg(
                F.sum(when(is_outgoing, col("trip_count"))).alias("out_trips"),
                F.sum(when(~is_outgoing, col("trip_count"))).alias("in_trips"),
                count_if(is_outgoing).alias("destinations"),
                count_if(~is_outgoing).alias("origins"),
            )
        )
        return self.per_vertex(counts).fillna(0)

    def _trips_per_edge(self) -> Column:
        return col(self.weight) if self.weight else lit(1)

    def _merge(self, *agg_exprs: Column, by: Sequence[str] = ()) -> DataFrame:
        trip_count = F.sum(self._trips_per_edge()).alias("trip_count")
        return self.edges.groupBy(*by, *ENDPOINT_COLUMNS).agg(trip_count, *agg_exprs)

    def _for_lookups(self, merged: DataFrame) -> DataFrame:
        """Materialize aggregated edges if the endpoint joins will first scan them for hot keys."""
        return merged if fits_broadcast(self.vertices) else materialize(merged)

    def _triplets_of(self, edges: DataFrame) -> DataFrame:
        triplets = edges.select(*ENDPOINT_COLUMNS, struct("*").alias("edge"))
        for endpoint in ENDPOINT_COLUMNS:
            vertex_structs = self.vertices.select(
                col("id").alias(endpoint), struct("*").alias(f"_{endpoint}")
            )
            triplets = lookup(triplets, vertex_structs, endpoint, profile=edges)
        return triplets.select("_src", "edge", "_dst").toDF("src", "edge", "dst")


def endpoints_match_on(attributes: Sequence[str]) -> Column:
    """Build a predicate that a triplet's endpoints match on ``attributes``. Nulls never match."""
    condition = lit(True)
    for name in attributes:
        condition &= col("src")[name] == col("dst")[name]
    return condition
