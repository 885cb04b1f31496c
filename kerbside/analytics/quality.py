"""Quality checks on raw trips for data that reports would silently drop, duplicate or nullify."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collate,
    concat_ws,
    count,
    first,
    isnotnull,
    lit,
    nullif,
    regexp_replace,
    when,
    zeroifnull,
)

from kerbside.analytics.enrichment import pickup_seconds, alias_zone_columns
from kerbside.functions.parsing import is_finite, parse_measure
from kerbside.operators.grouping import find_duplicate_rows
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import descending_order
from kerbside.schema import (
    MEASURE_COLUMNS,
    ROUTE_COLUMNS,
    TRIP_COLUMNS,
    ZONE_COLUMNS,
    require_columns,
)

_LABEL_COLUMNS = ("business", "time_of_day", *ROUTE_COLUMNS)
_OUTER_WHITESPACE_PATTERN = r"^[\s\p{Z}]+|[\s\p{Z}]+$"
_INTEGER_PATTERN = r"^0*([0-9]+)(\.0*)?$"


def with_validation_errors(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``faults``: the sorted, comma-separated names of a trip's invalid columns, or null.

    A value is invalid if it is null, matches no zone, cannot be parsed, or is not finite. Zero and
    negative numbers are valid. Every trip appears exactly once.
    """
    trips = require_columns(trips, TRIP_COLUMNS, "trips")
    validity_checks = {
        "business": isnotnull("business"),
        "time_of_day": isnotnull("time_of_day"),
        "date": isnotnull(pickup_seconds(trips)),
        **{name: is_finite(parse_measure(name)) for name in MEASURE_COLUMNS},
    }
    joined = trips
    for role in ("pickup", "dropoff"):
        join_key = f"{role}_location"
        flag_col = f"_{role}_known"
        zone_ids = (
            alias_zone_columns(zones, role)
            .select(join_key, lit(True).alias(flag_col))
            .distinct()
        )
        joined = lookup(joined, zone_ids, join_key, "left", profile=trips)
        validity_checks[join_key] = col(flag_col)
    invalid_names = (
        when(validity_checks[name], None).otherwise(name)
        for name in sorted(validity_checks)
    )
    errors = nullif(concat_ws(",", *invalid_names), lit(""))
    return joined.withColumn("faults", errors).drop("_pickup_known", "_dropoff_known")


def zone_match_audit(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find location ids that match no zone (dropped trips) or multiple zones (join fan-out)."""
    endpoints = (
        require_columns(trips, ROUTE_COLUMNS, "trips")
        .select(*ROUTE_COLUMNS)
        .toDF("pickup", "dropoff")
    )
    trip_counts = (
        endpoints.unpivot([], ["pickup", "dropoff"], "role", "location_id")
        .groupBy("role", "location_id")
        .agg(count("*").alias("trip_count"))
    )
    zone_counts = (
        require_columns(zones, ZONE_COLUMNS, "zones")
        .groupBy(col("locationid").alias("location_id"))
        .agg(count("*").alias("zone_rows"))
    )
    return (
        lookup(trip_counts, zone_counts, "location_id", "left")
        .select(
            "role",
            "location_id",
            zeroifnull("zone_rows").alias("zone_rows"),
            "trip_count",
        )
        .filter(col("zone_rows") != 1)
    )


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Find exact duplicates among raw trips, with their occurrence count in ``copies``."""
    trip_fields = require_columns(trips, TRIP_COLUMNS, "trips").select(*TRIP_COLUMNS)
    return find_duplicate_rows(trip_fields, "copies")


def spelling_variants(trips: DataFrame) -> DataFrame:
    """Find labels that are spelling variants of a more frequent label, with their trip counts.

    Reports compare strings exactly, so ``uber`` is a separate business and ``07`` matches no zone.
    Two labels are variants if they differ only in case, surrounding whitespace, Unicode
    normalisation form, leading zeros or a trailing ``.0``.
    """
    normalised = regexp_replace(
        regexp_replace("spelling", _OUTER_WHITESPACE_PATTERN, ""),
        _INTEGER_PATTERN,
        "$1",
    )
    variant_window = Window.partitionBy("field", collate(normalised, "UNICODE_CI"))
    canonical = first("spelling").over(
        variant_window.orderBy(*descending_order("trip_count", "spelling"))
    )
    return (
        require_columns(trips, _LABEL_COLUMNS, "trips")
        .unpivot([], list(_LABEL_COLUMNS), "field", "spelling")
        .groupBy("field", "spelling")
        .agg(count("*").alias("trip_count"))
        .withColumn("usual_spelling", canonical)
        .filter(col("spelling") != col("usual_spelling"))
    )
