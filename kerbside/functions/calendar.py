"""Date and time expressions in UTC, independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    substring,
    trunc,
    unix_seconds,
    weekday,
)
from pyspark.sql.types import TimestampNTZType

HOURS_PER_DAY = 24
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def to_utc_date(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return date_from_unix_date(floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def utc_hour(epoch_seconds: Column) -> Column:
    """Extract the UTC hour of day (0 to 23) from epoch seconds."""
    return (pmod(epoch_seconds, lit(SECONDS_PER_DAY)) / SECONDS_PER_HOUR).cast("int")


def interval_start(epoch_seconds: Column, interval_seconds: int) -> Column:
    """Round epoch seconds down to a multiple of ``interval_seconds``."""
    return epoch_seconds - pmod(epoch_seconds, lit(interval_seconds))


def hour_of_week(epoch_seconds: Column) -> Column:
    """Extract the UTC hour of week from epoch seconds, from 0 (Monday 00:00) to 167."""
    return weekday(to_utc_date(epoch_seconds)) * HOURS_PER_DAY + utc_hour(epoch_seconds)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month, a cheaper grouping key than the ``year_month`` string."""
    return trunc(date_col, "month")


def year_month(date_col: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return substring(date_col.cast("string"), 1, 7)


def to_epoch_seconds(df: DataFrame, col_name: str) -> Column:
    """Convert a timestamp column to integer epoch seconds, treating ``TIMESTAMP_NTZ`` as UTC."""
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        since_epoch = col(col_name) - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
        return floor(since_epoch.cast("decimal(18, 6)")).cast("bigint")
    return unix_seconds(col_name)


def format_date_column(df: DataFrame) -> DataFrame:
    """Format the ``date`` column, if present, as ``yyyy-MM-dd`` for output."""
    if "date" not in df.columns:
        return df
    return df.withColumn("date", col("date").cast("string"))
