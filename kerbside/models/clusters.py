"""Clustering of spots by the time-of-day distribution of their pickups."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, col, count, count_if, isnotnull, lit, sqrt

from kerbside.functions.calendar import to_epoch_seconds, utc_hour
from kerbside.models.convergence import check_convergence
from kerbside.sources.scratch import materialize

_QUARTERS = range(4)
_HOURS_PER_QUARTER = 6
_MAX_ITERATIONS = 300


def build_demand_profiles(spots: DataFrame, spot_trips: DataFrame) -> DataFrame:
    """Return each active spot's ``trip_count`` and ``profile`` (pickup share per quarter of a UTC day)."""
    hour = utc_hour(to_epoch_seconds(spot_trips, "pickup_at"))
    shares = (count_if(col("quarter") == quarter) / count("*") for quarter in _QUARTERS)
    return (
        spot_trips.filter(isnotnull("pickup_at"))
        .select(
            col("src").alias("id"),
            (hour / _HOURS_PER_QUARTER).cast("int").alias("quarter"),
        )
        .groupBy("id")
        .agg(count("*").alias("trip_count"), array(*shares).alias("profile"))
        .join(spots, "id", "left_semi")
    )


def cluster_profiles(profiles: DataFrame, k: int = 4, seed: int = 0) -> DataFrame:
    """Assign each spot a ``cluster_id`` below ``k`` and compute its ``distance`` to the centroid.

    Low-volume spots often have identical profiles, so k-means runs on the distinct profiles,
    weighted by spot count.
    """
    profiles = materialize(profiles)
    features = array_to_vector("profile")
    points = materialize(profiles.groupBy("profile").count()).withColumn(
        "features", features
    )
    # Spark's k-means fails if k exceeds the number of distinct points.
    k = points.limit(k).count()
    if k < 2:
        return profiles.selectExpr(
            "id", "trip_count", "0 AS cluster_id", "0D AS distance"
        )
    kmeans = KMeans(k=k, seed=seed, weightCol="count", predictionCol="cluster_id")
    model = kmeans.setMaxIter(_MAX_ITERATIONS).fit(points)
    check_convergence("k-means", model.summary.numIter, _MAX_ITERATIONS)
    assignments = model.transform(profiles.withColumn("features", features))

    profile = col("profile")
    mean_profile = array(*(avg(profile[quarter]) for quarter in _QUARTERS))
    centroids = dict(assignments.groupBy("cluster_id").agg(mean_profile).collect())
    centroid = lit([centroids.get(cluster) for cluster in range(k)])[col("cluster_id")]
    distance = sqrt(
        sum((profile[quarter] - centroid[quarter]) ** 2 for quarter in _QUARTERS)
    )
    return assignments.select(
        "id", "trip_count", "cluster_id", distance.alias("distance")
    )
