"""An OLAP cube for dashboards, with totals and subtotals across five dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count_distinct,
    grouping,
    lit,
    nullif,
    when,
)

from kerbside.analytics.tallies import (
    mean_expr,
    aggregate_trips_by_month,
    get_agg_exprs,
)
from kerbside.schema import ROUTE_COLUMNS
from kerbside.sources.scratch import ScratchTable
from kerbside.sources.store import TableStore

DIMENSIONS = (
    "business",
    "year_month",
    "pickup_borough",
    "dropoff_borough",
    "time_of_day",
)
_TABLE = "trip_cube"
_GRAND_TOTAL = "all"


def store_cube(store: TableStore, trips: DataFrame) -> None:
    """Rebuild the stored cube from the given enriched trips.

    Trips are scanned once and pre-aggregated by route and all dimensions. Only that aggregate,
    which stops growing once it covers every route, is expanded into the 32 grouping sets.
    """
    other_dims = [name for name in DIMENSIONS if name != "year_month"]
    dim_labels = (when(grouping(name) == 0, name) for name in DIMENSIONS)
    grouped_by = coalesce(
        nullif(concat_ws(",", *dim_labels), lit("")), lit(_GRAND_TOTAL)
    )
    with ScratchTable(
        aggregate_trips_by_month(trips, *other_dims, *ROUTE_COLUMNS)
    ) as route_totals:
        # Repartition by route so that each task can deduplicate its routes per cube cell locally.
        cube = route_totals.repartition(*ROUTE_COLUMNS).cube(*DIMENSIONS)
        totals = cube.agg(
            grouped_by.alias("grouped_by"),
            count_distinct(*ROUTE_COLUMNS).alias("route_count"),
            *get_agg_exprs(route_totals),
        )
        metric_cols = ("trip_count", "route_count", "profit_sum", "driver_pay_sum")
        average_wait = mean_expr("wait").alias("average_wait")
        store.replace(
            _TABLE, totals.select("grouped_by", *DIMENSIONS, *metric_cols, average_wait)
        )


def read_cube(store: TableStore) -> DataFrame:
    """Read the cube. Only ``grouped_by`` distinguishes subtotal nulls from nulls in the data."""
    return store.read(_TABLE)


def read_totals_by(store: TableStore, *dimensions: str) -> DataFrame:
    """Read the totals for a subset of ``DIMENSIONS``, or the grand total if none are given."""
    if unknown_dims := set(dimensions) - set(DIMENSIONS):
        raise ValueError(f"the cube has no dimension {', '.join(sorted(unknown_dims))}")
    grouping_set = (
        ",".join(name for name in DIMENSIONS if name in dimensions) or _GRAND_TOTAL
    )
    unused_dims = (name for name in DIMENSIONS if name not in dimensions)
    return (
        read_cube(store)
        .filter(col("grouped_by") == grouping_set)
        .drop("grouped_by", *unused_dims)
    )
