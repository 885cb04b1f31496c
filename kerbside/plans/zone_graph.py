"""Queries on the zone graph, with zones as vertices and raw trips as edges."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.enrichment import pickup_seconds
from kerbside.functions.calendar import to_utc_date, year_month
from kerbside.graph.pagerank import pagerank, pagerank_by_period, top_ranked
from kerbside.graph.property_graph import PropertyGraph, trip_edges, zone_vertices
from kerbside.plans.common import enrichment_sql, read_trips_and_zones
from kerbside.sources.tables import read_table


def graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the edge list, with one edge per raw trip."""
    return trip_edges(read_table(spark, data_dir, "trips"))


GRAPH_EDGES_SQL = "SELECT pickup_location AS src, dropoff_location AS dst FROM trips"


def graph_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vertex table, with one vertex per row of the zone lookup."""
    return zone_vertices(read_table(spark, data_dir, "zones"))


GRAPH_VERTICES_SQL = "SELECT locationid AS id, borough, zone, service_zone FROM zones"


def graph_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vertices, edges and dangling edges in the zone graph."""
    return _read_zone_graph(spark, data_dir).summary()


GRAPH_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM zones) AS vertex_count, count(*) AS edge_count,
       count(*) FILTER ((pickup_location IN (SELECT locationid FROM zones)
                         AND dropoff_location IN (SELECT locationid FROM zones)) IS NOT TRUE)
         AS dangling_edges
FROM trips"""


def graph_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trip edge to its source and destination zone attributes."""
    return _read_zone_graph(spark, data_dir).flat_triplets()


GRAPH_TRIPLETS_SQL = """
SELECT s.locationid AS src_id, s.borough AS src_borough, s.zone AS src_zone,
       s.service_zone AS src_service_zone, pickup_location AS edge_src,
       dropoff_location AS edge_dst, d.locationid AS dst_id, d.borough AS dst_borough,
       d.zone AS dst_zone, d.service_zone AS dst_service_zone
FROM trips JOIN zones s ON s.locationid = pickup_location
           JOIN zones d ON d.locationid = dropoff_location"""


def zone_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked zone pair with both zone names and its trip count."""
    return (
        _read_zone_graph(spark, data_dir)
        .links_where("true")
        .select("src.id", "src.zone", "dst.id", "dst.zone", "edge.trip_count")
        .toDF("src_id", "src_zone", "dst_id", "dst_zone", "trip_count")
    )


ZONE_LINKS_SQL = f"""
SELECT src AS src_id, s.zone AS src_zone, dst AS dst_id, d.zone AS dst_zone, trip_count
FROM (SELECT src, dst, count(*) AS trip_count FROM ({GRAPH_EDGES_SQL}) GROUP BY 1, 2)
JOIN zones s ON s.locationid = src JOIN zones d ON d.locationid = dst"""


def same_attribute_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct linked zone pairs that share both borough and service zone."""
    return _read_zone_graph(spark, data_dir).same_attribute_pairs()


SAME_ATTRIBUTE_PAIRS_SQL = f"""
SELECT DISTINCT src_id, dst_id, src_borough AS borough, src_service_zone AS service_zone
FROM ({GRAPH_TRIPLETS_SQL})
WHERE src_borough = dst_borough AND src_service_zone = dst_service_zone"""


def zone_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every zone."""
    return pagerank(_read_zone_graph(spark, data_dir))


def pagerank_sql(vertices: str, edges: str) -> str:
    """Build recursive CTEs computing ``ranks`` from vertex ids and ``(period, src, dst)`` edges."""
    return f"""
vertices(id) AS ({vertices}),
edges(period, src, dst) AS ({edges}),
shares AS MATERIALIZED (
  SELECT period, src, dst, count(*) / sum(count(*)) OVER (PARTITION BY period, src) AS share
  FROM edges WHERE period IS NOT NULL AND src IN (FROM vertices) AND dst IN (FROM vertices)
  GROUP BY 1, 2, 3),
gains(period, id, gain) AS (
  SELECT unnest((SELECT list(DISTINCT period) FROM shares)), id, 0.17::DOUBLE FROM vertices
  UNION ALL
  SELECT g.period, dst, 0.83 * sum(gain * share)
  FROM gains g JOIN shares s ON s.period = g.period AND src = id
  WHERE gain > 0.01 GROUP BY 1, 2),
ranks AS (
  SELECT period, id, sum(gain) / avg(sum(gain)) OVER (PARTITION BY period) AS pagerank
  FROM gains GROUP BY 1, 2)"""


_ZONE_IDS_SQL = "SELECT DISTINCT locationid FROM zones WHERE locationid IS NOT NULL"
ZONE_PAGERANK_SQL = f"""WITH RECURSIVE
{pagerank_sql(_ZONE_IDS_SQL, "SELECT 'all', pickup_location, dropoff_location FROM trips")}
SELECT id, pagerank FROM ranks"""


def top_ranked_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five zones by PageRank."""
    return top_ranked(zone_pagerank(spark, data_dir))


TOP_RANKED_ZONES_SQL = (
    f"{ZONE_PAGERANK_SQL} ORDER BY round(pagerank, 6) DESC, id LIMIT 5"
)


def pagerank_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every zone separately for each calendar month."""
    trips, zones = read_trips_and_zones(spark, data_dir)
    month = year_month(to_utc_date(pickup_seconds(trips))).alias("year_month")
    graph = PropertyGraph(zone_vertices(zones), trip_edges(trips, month))
    return pagerank_by_period(graph, "year_month")


PAGERANK_BY_MONTH_SQL = f"""WITH RECURSIVE {enrichment_sql("trips")},
{pagerank_sql(_ZONE_IDS_SQL, "SELECT year_month, pickup_location, dropoff_location FROM typed")}
SELECT period AS year_month, id, pagerank FROM ranks"""


def _read_zone_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return PropertyGraph.of_zones(*read_trips_and_zones(spark, data_dir))
