"""Queries on the kerbside spot graph, where both vertex and edge counts scale with the data."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.graph import communities, components, pagerank, paths, triangles
from kerbside.graph.property_graph import PropertyGraph
from kerbside.plans.zone_graph import pagerank_sql
from kerbside.sources.tables import read_table

SAME_AREA = "src.borough = dst.borough AND src.service_zone = dst.service_zone"

_WITH_EDGES = """WITH edges AS (
  SELECT src, dst FROM spot_trips
  WHERE src IN (SELECT id FROM spots) AND dst IN (SELECT id FROM spots))"""


def spot_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each spot's trips and distinct neighbours, both inbound and outbound."""
    return _read_spot_graph(spark, data_dir).degrees()


SPOT_DEGREES_SQL = f"""{_WITH_EDGES}
SELECT id,
       (SELECT count(*) FROM edges WHERE src = id) AS out_trips,
       (SELECT count(*) FROM edges WHERE dst = id) AS in_trips,
       (SELECT count(DISTINCT dst) FROM edges WHERE src = id) AS destinations,
       (SELECT count(DISTINCT src) FROM edges WHERE dst = id) AS origins
FROM spots"""


def spot_pairs_where(
    spark: SparkSession, data_dir: str, condition: str = SAME_AREA
) -> DataFrame:
    """Count trips per spot pair whose ``src`` and ``dst`` vertices satisfy a SQL predicate."""
    return _read_spot_graph(spark, data_dir).pairs_where(condition)


SPOT_PAIRS_WHERE_SQL = f"""
SELECT src.id AS src_id, dst.id AS dst_id, src.borough, src.service_zone, count(*) AS trip_count
FROM spot_trips t JOIN spots src ON src.id = t.src JOIN spots dst ON dst.id = t.dst
WHERE {SAME_AREA} GROUP BY ALL"""


def spot_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for every spot."""
    return pagerank.pagerank(_read_spot_graph(spark, data_dir))


SPOT_PAGERANK_SQL = f"""WITH RECURSIVE
{pagerank_sql("SELECT id FROM spots", "SELECT 'all', src, dst FROM spot_trips")}
SELECT id, pagerank FROM ranks"""


def spot_personalized_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute personalized PageRank for each spot, with the busiest hub as the source."""
    return pagerank.personalized_pagerank(_read_spot_graph(spark, data_dir))


def same_area_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components using only trips within the same borough and service zone."""
    return components.same_area_components(_read_spot_graph(spark, data_dir))


def strong_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the strongly connected components of the spot graph."""
    return components.strong_components(_read_spot_graph(spark, data_dir))


def shortest_miles_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shortest-path miles and hop count from the busiest hub to each spot."""
    return paths.shortest_paths(_read_spot_graph(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each spot's triangle count and local clustering coefficient."""
    return triangles.triangle_counts(_read_spot_graph(spark, data_dir))


TRIANGLE_COUNTS_SQL = f"""{_WITH_EDGES},
ties AS (SELECT DISTINCT least(src, dst) AS low, greatest(src, dst) AS high
         FROM edges WHERE src <> dst),
ends AS (SELECT unnest([low, high]) AS spot FROM ties),
corners AS (
  SELECT unnest([a.low, a.high, b.high]) AS spot
  FROM ties a JOIN ties b ON b.low = a.high JOIN ties c ON c.low = a.low AND c.high = b.high),
counts AS (
  SELECT id, (SELECT count(*) FROM ends WHERE spot = id) AS neighbours,
         (SELECT count(*) FROM corners WHERE spot = id) AS triangles
  FROM spots)
SELECT *, if(neighbours < 2, 0, 2 * triangles / (neighbours * (neighbours - 1))) AS clustering
FROM counts"""


def spot_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of spots using five iterations of label propagation."""
    return communities.label_propagation(_read_spot_graph(spark, data_dir))


def _read_spot_graph(spark: SparkSession, data_dir: str) -> PropertyGraph:
    return PropertyGraph(
        *(read_table(spark, data_dir, name) for name in ("spots", "spot_trips"))
    )
