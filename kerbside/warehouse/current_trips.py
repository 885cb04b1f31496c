"""The current state of every trip, merged from messages that insert, update or void trips.

The table keeps each trip's latest message. Void messages are retained as tombstones, hidden from
readers, so that an older, late-arriving message cannot restore the trip.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, isnull, row_number

from kerbside.operators.ranking import top_n_per_group
from kerbside.schema import MESSAGE_COLUMNS, TRIP_COLUMNS, require_columns
from kerbside.sources.scratch import ScratchTable
from kerbside.sources.store import TableStore
from kerbside.warehouse.message_table import MessageTable

_TABLE = "latest_messages"


def merge_messages(store: TableStore, messages: DataFrame) -> DataFrame:
    """Upsert messages, which may be duplicated or out of order, and return the trip changelog.

    ``change`` is 1 for a new version of a trip and -1 for a retracted version.
    """
    messages = require_columns(messages, MESSAGE_COLUMNS, "messages").select(
        *MESSAGE_COLUMNS
    )
    table = MessageTable(store, _TABLE)
    latest_first = [desc("sent_at"), desc("message_id")]
    # Break ties in favour of the stored row, so that a duplicate message is a no-op.
    trip_window = Window.partitionBy("trip_id").orderBy(
        *latest_first, isnull("revision")
    )
    with ScratchTable(
        top_n_per_group(messages, ["trip_id"], latest_first, 1)
    ) as batch_df:
        ranked_df = table.with_stored_rows(batch_df).withColumn(
            "wins", row_number().over(trip_window) == 1
        )
        changes_table = ScratchTable(
            ranked_df.filter("wins = isnull(revision)").drop("wins")
        )
    with changes_table as changes:
        inserted_df, replaced_df = table.revise(
            changes.filter("isnull(revision)"), changes.filter("revision > 0")
        )
    changelog = inserted_df.selectExpr("*", "1 AS change").union(
        replaced_df.selectExpr("*", "-1")
    )
    return _select_active_trips(changelog, "change")


def current_trips(store: TableStore) -> DataFrame:
    """Return the latest version of each trip, excluding voided trips."""
    return _select_active_trips(MessageTable(store, _TABLE).read())


def _select_active_trips(messages: DataFrame, *extra_cols: str) -> DataFrame:
    active_df = messages.filter("voided IS NOT TRUE")
    return active_df.select("trip_id", "message_id", *TRIP_COLUMNS, *extra_cols)
