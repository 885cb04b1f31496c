"""Join raw trips to zones and cast their columns, producing the base table for all reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, month, unix_date
from pyspark.sql.types import DateType, NumericType, TimestampNTZType, TimestampType

from kerbside.functions.calendar import SECONDS_PER_DAY, to_epoch_seconds, to_utc_date
from kerbside.functions.parsing import (
    parse_epoch_seconds,
    parse_measure,
    nullify_out_of_range_epoch,
)
from kerbside.operators.joins import lookup
from kerbside.schema import (
    MEASURE_COLUMNS,
    TRIP_COLUMNS,
    ZONE_ATTRIBUTES,
    ZONE_COLUMNS,
    require_columns,
)


def enrich_trips(
    trips: DataFrame,
    zones: DataFrame,
    measure_type: str = "float",
    *,
    history: DataFrame | None = None,
) -> DataFrame:
    """Enrich trips with pickup and drop-off zone attributes, UTC date, month and typed measures.

    Location ids are joined by exact string match. Trips with an unknown location are dropped, and
    duplicate zone ids fan out into duplicate trips; ``quality.zone_match_audit`` reports both.
    Unparseable dates and measures become null. Extra trip columns pass through.

    ``trips`` may be a streaming DataFrame. A stream cannot be profiled for skew in advance, so if
    ``zones`` is too large to broadcast, hot keys are detected from the stored trips in ``history``
    and spread across tasks. This affects only the query plan.
    """
    trips = require_columns(trips, TRIP_COLUMNS, "trips")
    joined = trips
    profile = trips if history is None else history
    for role in ("pickup", "dropoff"):
        joined = lookup(
            joined, alias_zone_columns(zones, role), f"{role}_location", profile=profile
        )
    return cast_trip_columns(joined, measure_type)


def alias_zone_columns(zones: DataFrame, role: str) -> DataFrame:
    """Alias the zone lookup columns with the ``role`` prefix, either ``pickup`` or ``dropoff``."""
    return require_columns(zones, ZONE_COLUMNS, "zones").selectExpr(
        f"locationid AS {role}_location",
        *(f"{name} AS {role}_{name}" for name in ZONE_ATTRIBUTES),
    )


def cast_trip_columns(trips: DataFrame, measure_type: str = "float") -> DataFrame:
    """Cast the measures to ``measure_type`` and ``date`` to a UTC date; add the ``month`` number.

    Columns that are already typed are also accepted.
    """
    trips = require_columns(trips, ("date", *MEASURE_COLUMNS), "trips")
    cast_exprs = {name: parse_measure(name, measure_type) for name in MEASURE_COLUMNS}
    cast_exprs["date"] = to_utc_date(pickup_seconds(trips))
    return trips.withColumns(cast_exprs).withColumn("month", month("date"))


def with_pickup_seconds(trips: DataFrame) -> DataFrame:
    """Preserve the raw timestamp as ``pickup_seconds``, since enrichment truncates it to a date."""
    return trips.withColumn("pickup_seconds", pickup_seconds(trips))


def pickup_seconds(trips: DataFrame) -> Column:
    """Convert the raw ``date`` column to integer epoch seconds, regardless of its data type."""
    trips = require_columns(trips, ["date"], "trips")
    match trips.schema["date"].dataType:
        case DateType():
            return unix_date("date").cast("bigint") * SECONDS_PER_DAY
        case TimestampType() | TimestampNTZType():
            return to_epoch_seconds(trips, "date")
        case NumericType():
            return nullify_out_of_range_epoch(col("date").try_cast("bigint"))
        case _:
            return parse_epoch_seconds("date")
