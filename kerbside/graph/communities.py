"""Community detection on the trip graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from kerbside.graph.adjacency import iterate, open_adjacency
from kerbside.graph.property_graph import PropertyGraph, add_reverse_edges
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import materialize


def label_propagation(graph: PropertyGraph, steps: int = 5) -> DataFrame:
    """Return each vertex's ``community`` and ``community_size`` after a fixed number of steps.

    Labels are initialised to vertex ids. In each step, all vertices synchronously adopt the most
    common neighbour label, weighted by trips in either direction. Ties go to the smallest label.
    """
    symmetric_edges = add_reverse_edges(materialize(graph.ties())).drop("forward")
    with open_adjacency(symmetric_edges) as adjacency:

        def update_labels(state: DataFrame) -> DataFrame:
            messages = adjacency.spread(state).filter("NOT own")
            votes = messages.groupBy("dst", "label").agg(
                F.sum("trip_count").alias("votes")
            )
            return adjacency.gather(votes, "min(struct(-votes, label)).label AS label")

        initial_state = adjacency.vertices().withColumn("label", col("id"))
        labels = iterate(initial_state, update_labels, steps=steps).read(
            symmetric_edges.sparkSession
        )

    labels_with_size = lookup(labels, labels.groupBy("label").count(), "label")
    return graph.per_vertex(labels_with_size).select(
        "id",
        coalesce("label", "id").alias("community"),
        coalesce("count", lit(1)).alias("community_size"),
    )
