"""Metrics on corrections and withdrawals in the trip feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when, zeroifnull

from kerbside.functions.parsing import is_finite, parse_measure
from kerbside.schema import MESSAGE_COLUMNS, TRIP_COLUMNS, require_columns


def revisions_by_business(messages: DataFrame) -> DataFrame:
    """Compare each trip's first and latest messages, aggregated by the latest message's business.

    A trip is withdrawn if its latest message voids it, and otherwise corrected if any field has
    changed. ``pay_change`` is the net change in driver pay from corrections where both amounts are
    finite. Together these metrics indicate how reliable totals based on first messages are.
    """
    pay = parse_measure("driver_total_pay")
    # Structs are compared field by field, so the minimum is the earliest message.
    trip_version = struct(
        "sent_at",
        "message_id",
        expr("voided IS TRUE AS withdrawn"),
        struct(*TRIP_COLUMNS).alias("fields"),
        when(is_finite(pay), pay.cast("double")).alias("pay"),
    )
    is_withdrawn = col("latest.withdrawn")
    is_corrected = ~is_withdrawn & (col("first.fields") != col("latest.fields"))
    pay_change = F.sum(when(is_corrected, col("latest.pay") - col("first.pay")))
    return (
        require_columns(messages, MESSAGE_COLUMNS, "messages")
        .groupBy("trip_id")
        .agg(F.min(trip_version).alias("first"), F.max(trip_version).alias("latest"))
        .groupBy(col("latest.fields.business").alias("business"))
        .agg(
            count("*").alias("trip_count"),
            count_if(is_corrected).alias("corrected_trips"),
            count_if(is_withdrawn).alias("withdrawn_trips"),
            zeroifnull(pay_change).alias("pay_change"),
        )
    )
