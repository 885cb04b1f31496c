"""Graph job: build the zone graph from both CSV inputs, summarise it and rank zones by PageRank."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from kerbside.graph.pagerank import pagerank, top_ranked
from kerbside.graph.property_graph import PropertyGraph
from kerbside.jobs.display import preview, show
from kerbside.jobs.inputs import CsvInputs
from kerbside.schema import ROUTE_COLUMNS
from kerbside.sources.scratch import checkpoint


def run(spark: SparkSession, inputs: CsvInputs) -> DataFrame:
    """Run the job, print previews and the top zones, and return a summary.

    The summary has the columns ``section``, ``id`` and ``value``. It contains the vertex, edge,
    triplet and same-area pair counts, plus the five highest scores in the ``pagerank`` section.
    """
    graph = PropertyGraph.of_zones(
        inputs.trips(spark, required=ROUTE_COLUMNS), inputs.zones(spark)
    )
    preview("vertices", graph.vertices)
    preview("edges", graph.edges)
    preview("triplets", graph.triplets())

    # This is the only full scan of the trips. Later steps operate on one row per route.
    route_graph = graph.merged()
    pairs = checkpoint(route_graph.same_attribute_pairs())
    preview("same_attribute_pairs", pairs)
    top_zones = checkpoint(top_ranked(pagerank(route_graph)))
    show("pagerank", top_zones)

    counts = {
        "vertices": graph.vertices.agg(count("*")),
        "edges": route_graph.edges.agg(F.sum("trip_count")),
        "triplets": route_graph.triplets().agg(F.sum("edge.trip_count")),
        "same_attribute_pairs": pairs.agg(count("*")),
    }
    sections = [
        count_df.toDF("count").select(
            lit(name), lit(None), zeroifnull("count").cast("double")
        )
        for name, count_df in counts.items()
    ]
    sections.append(top_zones.select(lit("pagerank"), "id", "pagerank"))
    return reduce(DataFrame.union, sections).toDF("section", "id", "value")
