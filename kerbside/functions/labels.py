"""Expressions that build row labels for reports."""

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, concat_ws, lit

ROUTE_SEPARATOR = " to "


def business_month_label() -> Column:
    """Build a business-month label such as ``Uber-1``. A null part is omitted with the hyphen."""
    return concat_ws("-", "business", col("month").cast("string"))


def borough_route_label() -> Column:
    """Build an ``A to B`` borough label. A null borough is omitted with the separator."""
    return concat_ws(ROUTE_SEPARATOR, "pickup_borough", "dropoff_borough")


def zone_route_label() -> Column:
    """Build an ``A to B`` zone label, or null if either zone is null."""
    return concat("pickup_zone", lit(ROUTE_SEPARATOR), "dropoff_zone")
