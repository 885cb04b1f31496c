"""Trip version history with validity intervals (SCD Type 2), for auditing past reports."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from kerbside.functions.calendar import to_epoch_seconds
from kerbside.operators.ranking import add_group_row_number, top_n_per_group
from kerbside.schema import MESSAGE_COLUMNS, TRIP_COLUMNS, require_columns
from kerbside.sources.scratch import ScratchTable
from kerbside.sources.store import TableStore
from kerbside.warehouse.message_table import MessageTable

_TABLE = "trip_versions"


def record_versions(store: TableStore, messages: DataFrame) -> None:
    """Merge messages into the version history, handling late-arriving and duplicate messages.

    Existing rows are rewritten only if ``version`` or ``valid_to`` changes. These come from a
    range-partitioned sort and a self-join, so no single task holds all messages for a hot trip id.
    """
    messages = require_columns(messages, MESSAGE_COLUMNS, "messages")
    null_columns = ("bigint(NULL) AS version", "bigint(NULL) AS valid_to")
    table = MessageTable(store, _TABLE)
    combined = table.with_stored_rows(
        messages.selectExpr(*MESSAGE_COLUMNS, *null_columns)
    )
    stored_first = [isnull("revision")]
    with ScratchTable(
        top_n_per_group(combined, ["message_id"], stored_first, 1)
    ) as deduplicated:
        ranked = add_group_row_number(
            deduplicated, ["trip_id"], ["sent_at", "message_id"], "place"
        )
    end_times = ranked.select(
        "trip_id", col("place") - 1, to_epoch_seconds(ranked, "sent_at")
    )
    intervals = ranked.join(
        end_times.toDF("trip_id", "place", "until"), ["trip_id", "place"], "left"
    )
    with ScratchTable(
        intervals.filter("NOT (place <=> version AND until <=> valid_to)")
    ) as changed:
        table.revise(
            changed.selectExpr(
                *MESSAGE_COLUMNS, "place AS version", "until AS valid_to"
            ),
            changed.filter("revision IS NOT NULL").drop("place", "until"),
        )


def trip_versions(store: TableStore) -> DataFrame:
    """Return one row per message, numbered within its trip as ``version``.

    Each version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), in epoch
    seconds. ``valid_to`` is null for the latest version.
    """
    versions = MessageTable(store, _TABLE).read()
    return versions.select(
        "trip_id",
        "version",
        "message_id",
        to_epoch_seconds(versions, "sent_at").alias("valid_from"),
        "valid_to",
        expr("voided IS TRUE AS voided"),
        *TRIP_COLUMNS,
    )


def read_trips_as_of(store: TableStore, epoch_seconds: int) -> DataFrame:
    """Return a point-in-time snapshot of non-voided trips, in a schema the reports can read."""
    return (
        trip_versions(store)
        .filter((col("valid_from") <= epoch_seconds) & ~col("voided"))
        .filter(isnull("valid_to") | (col("valid_to") > epoch_seconds))
        .select("trip_id", "message_id", *TRIP_COLUMNS)
    )
