"""Low-cost approximate analytics for very large tables, using sketches and sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from kerbside.functions.calendar import (
    month_start,
    to_epoch_seconds,
    to_utc_date,
    year_month,
)
from kerbside.operators.frequent import find_frequent_keys
from kerbside.operators.sampling import stratified_sample
from kerbside.schema import ROUTE_COLUMNS


def approx_distinct_routes(
    spot_trips: DataFrame, lg_nom_entries: int = 14
) -> DataFrame:
    """Estimate the distinct route count per month, with an ``all`` row across all months.

    A theta sketch keeps the ``2 ** lg_nom_entries`` smallest hashes, so it depends only on the set
    of routes. The default is exact up to 16,384 routes and has a 0.8% standard error above that.
    The total is the union of the monthly sketches, so the trips are scanned once.
    """
    month = month_start(to_utc_date(to_epoch_seconds(spot_trips, "pickup_at")))
    sketch = theta_sketch_agg(xxhash64("src", "dst"), lg_nom_entries)
    estimate = theta_sketch_estimate(theta_union_agg("sketch", lg_nom_entries))
    return (
        spot_trips.dropna(subset=["src", "dst", "pickup_at"])
        .groupBy(month.alias("start"))
        .agg(count("*").alias("trips"), sketch.alias("sketch"))
        .rollup(year_month(col("start")).alias("year_month"))
        .agg(F.sum("trips").alias("trip_count"), estimate.alias("route_estimate"))
        .fillna({"year_month": "all"})
    )


def heavy_routes(spot_trips: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Return heavy-hitter routes (at least ``1 / inverse_support`` of trips) with trip counts."""
    route_keys = ["src", "dst"]
    heavy_hitters = find_frequent_keys(
        spot_trips.dropna(subset=route_keys), route_keys, inverse_support
    )
    return heavy_hitters.withColumnRenamed("count", "trip_estimate")


def stratified_trip_sample(
    trips: DataFrame, inverse_fraction: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a deterministic stratified sample that covers every business and pickup borough.

    Summing ``weight`` times a measure over the sample estimates the measure's total.
    """
    strata = ["business", "pickup_borough"]
    output_cols = [*ROUTE_COLUMNS, "date", "trip_length", "driver_total_pay"]
    sample = stratified_sample(
        trips.select(*strata, *output_cols), strata, inverse_fraction, seed
    )
    return sample.select(*strata, "weight", *output_cols)
