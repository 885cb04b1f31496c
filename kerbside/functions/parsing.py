"""Parse numbers and timestamps from strings. Malformed input yields null and never fails a job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when

# The first second of year 1 and the last second of year 9999.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799

_INTEGER_PART_PATTERN = r"^ *([+-]?[0-9]+)\.[0-9]* *\z"


def parse_measure(col_name: str, measure_type: str = "float") -> Column:
    """Parse a numeric column. Accepts decimals, ``NaN`` and ``Infinity``; ignores outer spaces."""
    return expr(f"try_cast(`{col_name}` AS {measure_type})")


def parse_epoch_seconds(col_name: str) -> Column:
    """Parse a column as integer epoch seconds, truncating any fractional part."""
    string_sql = f"string(`{col_name}`)"
    # Fractional values are rare, so most rows skip the regex.
    integer_part_sql = f"if(contains({string_sql}, '.'), regexp_extract({string_sql}, r'{_INTEGER_PART_PATTERN}'), {string_sql})"
    return nullify_out_of_range_epoch(expr(f"try_cast({integer_part_sql} AS bigint)"))


def nullify_out_of_range_epoch(epoch_seconds: Column) -> Column:
    """Replace epoch seconds outside years 1 to 9999, such as millisecond values, with null."""
    return when(
        epoch_seconds.between(MIN_EPOCH_SECONDS, MAX_EPOCH_SECONDS), epoch_seconds
    )


def is_finite(value: Column | str) -> Column:
    """Return whether a value is finite, or null for null. NaN is false: it sorts above infinity."""
    return F.abs(value) < math.inf
