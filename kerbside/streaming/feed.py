"""Streaming jobs over the trip feed, which has duplicate, out-of-order and correction messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct
from pyspark.sql.streaming import StreamingQuery

from kerbside.analytics.enrichment import enrich_trips
from kerbside.functions.arithmetic import decompose_float
from kerbside.functions.calendar import (
    SECONDS_PER_HOUR,
    interval_start,
    to_epoch_seconds,
    to_utc_date,
    year_month,
)
from kerbside.functions.parsing import parse_epoch_seconds
from kerbside.operators.joins import lookup
from kerbside.sources.store import TableStore, collect_partition_values
from kerbside.streaming.sinks import start_update_sink
from kerbside.warehouse.current_trips import merge_messages

_ZONES_TABLE = "zones_in_use"
_PAY_PARTS_TABLE = "pay_parts"
_DAILY_TOTALS_TABLE = "daily_totals"
_SEEN_MESSAGES_TABLE = "seen_messages"
_LATENESS_TABLE = "hourly_lateness"


def start_corrected_totals(
    messages: DataFrame, zones: DataFrame, job_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Maintain trip counts and driver pay per pickup borough and day, applying corrections.

    Each batch is upserted into the current trips table, and only the resulting changes are applied
    to the totals of the affected months. Pay is decomposed into exact components, so retracting a
    payment leaves no residual error, even if it was huge, infinite or NaN. Zones are snapshotted
    on the first batch, since a trip must be retracted from the same borough it was added to.
    """
    group_keys = ("pickup_borough", "date")
    month = year_month(col("date"))
    unit, units = decompose_float("driver_total_pay")

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        zones_snapshot = (
            store.read(_ZONES_TABLE)
            if store.has(_ZONES_TABLE)
            else store.replace(_ZONES_TABLE, zones)
        )
        changes = enrich_trips(merge_messages(store, batch_df), zones_snapshot)
        months = collect_partition_values(changes, month)
        deltas = changes.select(*group_keys, unit, "change", units * col("change"))
        pay_parts = (
            store.read_with(
                _PAY_PARTS_TABLE,
                deltas.toDF(*group_keys, "unit", "trips", "units"),
                months,
            )
            .groupBy(*group_keys, "unit")
            .agg(
                F.sum("trips").alias("trips"),
                F.sum("units").cast("decimal(38)").alias("units"),
            )
            .filter("trips > 0")
        )
        grouped = store.replace(_PAY_PARTS_TABLE, pay_parts, month, months).groupBy(
            *group_keys
        )
        agg_exprs = ("sum(trips) AS trip_count", "sum(unit * units) AS driver_pay_sum")
        store.replace(
            _DAILY_TOTALS_TABLE, grouped.agg(*map(F.expr, agg_exprs)), month, months
        )

    return start_update_sink(messages, job_dir, process_batch, interval)


def read_corrected_totals(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the daily totals, reflecting all corrections processed so far."""
    return TableStore(spark, job_dir).read(_DAILY_TOTALS_TABLE)


def start_lateness_monitor(
    messages: DataFrame,
    job_dir: str,
    interval: str | None = None,
    late_after: int = SECONDS_PER_HOUR,
) -> StreamingQuery:
    """Count total and late messages (sent over ``late_after`` seconds after the trip) per hour.

    Messages are deduplicated no matter how far apart the duplicates arrive. Duplicates share a
    ``sent_at``, so seen messages are partitioned by day and sorted by hour, and each batch is
    checked only against its own hours rather than against unbounded state.
    """
    sent_seconds = to_epoch_seconds(messages, "sent_at")
    message_delays = messages.select(
        "message_id",
        "business",
        to_utc_date(sent_seconds).cast("string").alias("sent_day"),
        interval_start(sent_seconds, SECONDS_PER_HOUR).alias("sent_hour"),
        (sent_seconds - parse_epoch_seconds("date")).alias("delay"),
    )
    count_exprs = {
        "messages": count("*"),
        "late_messages": count_if(col("delay") > late_after),
        "undated_messages": count_if(isnull("delay")),
    }

    def process_batch(store: TableStore, batch_df: DataFrame) -> None:
        day_by_hour = dict(
            collect_partition_values(batch_df, struct("sent_hour", "sent_day"))
        )
        months = {day[:7] for day in day_by_hour.values()}
        new_messages = _deduplicate_and_record(store, batch_df, day_by_hour)
        batch_metrics = new_messages.groupBy("business", "sent_hour").agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.max("delay").alias("max_delay"),
        )
        grouped = store.read_with(_LATENESS_TABLE, batch_metrics, months).groupBy(
            "business", "sent_hour"
        )
        sum_exprs = (F.sum(name).alias(name) for name in count_exprs)
        merged_df = grouped.agg(*sum_exprs, F.max("max_delay").alias("max_delay"))
        store.replace(
            _LATENESS_TABLE,
            merged_df,
            year_month(to_utc_date(col("sent_hour"))),
            months,
        )

    return start_update_sink(message_delays, job_dir, process_batch, interval)


def read_hourly_lateness(spark: SparkSession, job_dir: str) -> DataFrame:
    """Read the lateness metrics per business and ``sent_hour`` (in Unix seconds)."""
    return TableStore(spark, job_dir).read(_LATENESS_TABLE)


def _deduplicate_and_record(
    store: TableStore, messages: DataFrame, day_by_hour: dict[int, str]
) -> DataFrame:
    """Deduplicate messages, then store and return those not seen before.

    Seen IDs are first semi-joined to the batch's IDs, so a small batch avoids shuffling them.
    """
    new_messages = messages.distinct()
    if store.has(_SEEN_MESSAGES_TABLE):
        seen_df = store.read(_SEEN_MESSAGES_TABLE, day_by_hour.values()).filter(
            col("sent_hour").isin(*day_by_hour)
        )
        message_ids = messages.select("message_id").distinct()
        duplicate_ids = lookup(
            seen_df.select("message_id"), message_ids, "message_id", "left_semi"
        )
        new_messages = new_messages.join(duplicate_ids, "message_id", "left_anti")
    return store.append(
        _SEEN_MESSAGES_TABLE, new_messages, "sent_day", order=["sent_hour"]
    )
