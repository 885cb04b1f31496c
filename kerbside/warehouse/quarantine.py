"""Split raw trips into valid records and quarantined records that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, isnull, lit, map_keys, nullif

from kerbside.analytics.quality import with_validation_errors
from kerbside.analytics.repair import repair_trips
from kerbside.schema import TRIP_COLUMNS
from kerbside.sources.store import TableStore

_TABLE = "checked_trips"
_UNREPAIRABLE_TABLE = "trips_beyond_repair"


def validate_trips(store: TableStore, trips: DataFrame, zones: DataFrame) -> None:
    """Write the valid and quarantine partitions in one pass, so each trip is in exactly one."""
    store.replace(
        _TABLE, with_validation_errors(trips, zones), partition_by=isnull("faults")
    )


def read_valid_trips(store: TableStore) -> DataFrame:
    """Return the trips that passed validation, as raw strings."""
    return store.read(_TABLE, [True]).drop("faults")


def read_quarantined_trips(store: TableStore) -> DataFrame:
    """Return the invalid trips as raw strings, with their validation errors in ``faults``."""
    return store.read(_TABLE, [False])


def store_repaired_trips(store: TableStore, trips: DataFrame, zones: DataFrame) -> None:
    """Repair trips and, in the same pass, quarantine those that still fail validation.

    Valid trips go to the store's ``trips`` table. ``zones`` is also written, so any report can use
    the store as its data directory. Both trip tables retain the ``originals`` column.
    """
    validated = with_validation_errors(repair_trips(trips, zones), zones)
    store.replace("trips", validated, partition_by=isnull("faults"))
    store.split_off("trips", False, _UNREPAIRABLE_TABLE)
    store.replace("zones", zones)


def read_unrepairable_trips(store: TableStore) -> DataFrame:
    """Return the trips that remain invalid, with any partial repairs and their ``faults``."""
    return store.read(_UNREPAIRABLE_TABLE)


def read_repair_log(store: TableStore) -> DataFrame:
    """Return every trip after repair, with its ``repaired`` column names and a ``usable`` flag."""
    repaired = nullif(array_join(map_keys("originals"), ","), lit("")).alias("repaired")
    trips = store.read("trips").union(read_unrepairable_trips(store))
    return trips.select(*TRIP_COLUMNS, repaired, isnull("faults").alias("usable"))
