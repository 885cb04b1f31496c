"""Monthly totals, updated incrementally as trip files are delivered or redelivered.

The store holds a delivery ledger, each file's contribution to each month, and the totals. When a
file is replaced, the affected months are recomputed from the contributions. Subtracting the old
contribution instead would never clear a NaN, an infinity or accumulated rounding errors.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from kerbside.analytics.enrichment import enrich_trips
from kerbside.analytics.tallies import FINANCIAL_TOTAL_COLUMNS, aggregate_trips_by_month
from kerbside.operators.joins import lookup
from kerbside.operators.ranking import top_n_per_group
from kerbside.schema import DELIVERY_COLUMNS, require_columns
from kerbside.sources.deliveries import OK, scan_deliveries, add_validation_columns
from kerbside.sources.scratch import materialize
from kerbside.sources.store import TableStore, collect_partition_values

_LEDGER_TABLE = "deliveries"
_FILE_CONTRIBUTIONS_TABLE = "file_shares"
_TOTALS_TABLE = "monthly_totals"
_GROUP_KEYS = ("business", "year_month")
_LEDGER_COLUMNS = (
    "delivery_id",
    "file_name",
    "received_at",
    "status",
    "missing_columns",
)


def apply_deliveries(
    store: TableStore, deliveries: DataFrame, zones: DataFrame
) -> None:
    """Record new deliveries and recompute the totals for the affected months.

    A delivery whose header is missing a trip column is rejected. Only the latest valid delivery
    per file name, across all runs, contributes to the totals.
    """
    deliveries = require_columns(deliveries, DELIVERY_COLUMNS, "deliveries")
    latest_deliveries = _record_deliveries(store, deliveries)

    files = lookup(
        deliveries, latest_deliveries.select("delivery_id"), "delivery_id", "left_semi"
    )
    trips = enrich_trips(scan_deliveries(files, keep=["file_name"]), zones)
    contributions = aggregate_trips_by_month(trips, "file_name", "business")
    contributions = materialize(
        contributions.select("file_name", *_GROUP_KEYS, *FINANCIAL_TOTAL_COLUMNS)
    )

    file_names = latest_deliveries.select("file_name")
    changed = lookup(
        store.read_with(_FILE_CONTRIBUTIONS_TABLE, contributions),
        file_names,
        "file_name",
        "left_semi",
    )
    affected_months = collect_partition_values(changed, "year_month")
    if store.has(_FILE_CONTRIBUTIONS_TABLE):
        unchanged = lookup(
            store.read(_FILE_CONTRIBUTIONS_TABLE, affected_months),
            file_names,
            "file_name",
            "left_anti",
        )
        contributions = contributions.unionByName(unchanged)
    contributions = store.replace(
        _FILE_CONTRIBUTIONS_TABLE, contributions, "year_month", affected_months
    )
    totals = contributions.groupBy(*_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in FINANCIAL_TOTAL_COLUMNS)
    )
    store.replace(_TOTALS_TABLE, totals, "year_month", affected_months)


def read_monthly_totals(store: TableStore) -> DataFrame:
    """Return trip count, profit and driver pay per business and calendar month."""
    return store.read(_TOTALS_TABLE)


def read_delivery_ledger(store: TableStore) -> DataFrame:
    """Return every recorded delivery with its header validation ``status``."""
    return store.read(_LEDGER_TABLE)


def _record_deliveries(store: TableStore, deliveries: DataFrame) -> DataFrame:
    """Append new deliveries to the ledger and return any that is its file's latest valid version.

    Existing ledger entries are shuffled only if their file name appears in this run.
    """
    entries = add_validation_columns(deliveries).select(*_LEDGER_COLUMNS)
    existing = entries.limit(0)
    if store.has(_LEDGER_TABLE):
        file_names = deliveries.select("file_name").distinct()
        existing = lookup(
            read_delivery_ledger(store), file_names, "file_name", "left_semi"
        )
        entries = entries.join(existing, "delivery_id", "left_anti")
    appended = store.append(_LEDGER_TABLE, entries).withColumn("new", lit(True))

    versions = appended.unionByName(existing, allowMissingColumns=True).filter(
        col("status") == OK
    )
    latest_first = [desc("received_at"), desc("delivery_id")]
    latest = top_n_per_group(versions, ["file_name"], latest_first, 1)
    return materialize(latest.filter("new").select("delivery_id", "file_name"))
