"""Input table schemas and required-column validation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

TRIP_COLUMNS = (
    "business",
    "pickup_location",
    "dropoff_location",
    "trip_length",
    "request_to_pickup",
    "time_of_day",
    "date",
    "driver_total_pay",
    "rideshare_profit",
)
MEASURE_COLUMNS = (
    "trip_length",
    "request_to_pickup",
    "driver_total_pay",
    "rideshare_profit",
)
ROUTE_COLUMNS = ("pickup_location", "dropoff_location")
PERIODS = ("morning", "afternoon", "evening", "night")

ZONE_ATTRIBUTES = ("borough", "zone", "service_zone")
ZONE_COLUMNS = ("locationid", *ZONE_ATTRIBUTES)

DELIVERY_COLUMNS = ("delivery_id", "file_name", "received_at", "content")
MESSAGE_COLUMNS = ("message_id", "trip_id", "sent_at", "voided", *TRIP_COLUMNS)

TRIP_SCHEMA = ", ".join(f"{name} string" for name in TRIP_COLUMNS)
DELIVERY_SCHEMA = (
    "delivery_id bigint, file_name string, received_at timestamp_ntz, content string"
)
MESSAGE_SCHEMA = f"message_id bigint, trip_id bigint, sent_at timestamp_ntz, voided boolean, {TRIP_SCHEMA}"


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""

    def __init__(self, table: str, missing: Sequence[str], found: Sequence[str]):
        super().__init__(
            f"{table} lacks the required column(s) {', '.join(missing)}; "
            f"it has: {', '.join(found) or 'no columns'}"
        )
        self.missing = tuple(missing)


def require_columns(df: DataFrame, required: Sequence[str], table: str) -> DataFrame:
    """Validate that ``df`` has the required columns, ignoring case, and lowercase their names."""
    original_names = {name.lower(): name for name in df.columns}
    missing = [name for name in required if name not in original_names]
    if missing:
        raise MissingColumnsError(table, missing, df.columns)
    renames = {
        original_names[name]: name for name in required if original_names[name] != name
    }
    return df.withColumnsRenamed(renames) if renames else df
