"""Expressions for parsing CSV file contents stored in a string column.

Spark's CSV reader assumes that all files in a read share one schema. These expressions support
files with differing headers.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    trim,
    try_element_at,
    when,
)

BYTE_ORDER_MARK = "\ufeff"

# Skips an optional BOM and any blank lines, then captures the header line as the only group.
_HEADER_PATTERN = rf"\A{BYTE_ORDER_MARK}?+(?: *+\r?\n)*+([^\n]*?)(?:\r?\n|\z)"
_LINE_END_PATTERN = r"\r?\n"

# Matches one field and its trailing comma. An opening quote is consumed only if its closing quote
# directly precedes a comma, and only then may the field contain commas.
_QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = (
    rf'\G(?:"(?={_QUOTED_TEXT_PATTERN}",))?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*+)"?,'
)


def is_blank(line: Column | str) -> Column:
    """Return true if the line is empty or contains only spaces."""
    return trim(line) == ""


def extract_header_line(content: Column | str) -> Column:
    """Return the file's first non-blank line, or null if there is none."""
    line = regexp_extract(content, _HEADER_PATTERN, 1)
    return when(~is_blank(line), line)


def extract_data_lines(content: Column | str) -> Column:
    """Return the lines after the header as an array, including blank lines."""
    body = get(split(content, _HEADER_PATTERN, 2), 1)
    return split(body, _LINE_END_PATTERN)


def split_fields(line: Column) -> Column:
    """Split a line into an array of fields, stripping enclosing quotes."""
    parsed_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), parsed_fields).otherwise(split(line, ","))


def field_at(fields: Column | str, position: Column | str) -> Column:
    """Return the unescaped field at a 1-based position, or null if it is empty or out of range."""
    field = nullif(try_element_at(fields, position), lit(""))
    return replace(field, lit('""'), lit('"'))
