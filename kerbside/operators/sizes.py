"""Estimate or measure the size of a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from kerbside.session import broadcast_bytes

# A table whose on-disk size is below a limit by this factor still fits when decompressed.
_COMPRESSION_MARGIN = 1000
# Size after column pruning is estimated from file sizes and may be too high by this factor.
_PRUNING_MARGIN = 16
_TINY_BYTES = 2**20


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and triggers no job."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def input_bytes(df: DataFrame) -> int:
    """Return the total stored size of the sources of ``df``. Unknown sizes count as very large."""
    sources = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        sources.apply(index).stats().sizeInBytes() for index in range(sources.size())
    )


def measured_bytes(df: DataFrame) -> int:
    """Scan all rows and return their total uncompressed size."""
    row_size_sql = " + ".join(
        _value_size_sql(f"`{field.name}`", field.dataType) for field in df.schema
    )
    return df.selectExpr(f"sum(8 + {row_size_sql})").collect()[0][0] or 0


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits within ``spark.kerbside.broadcastBytes``.

    File sizes understate compressed columns, so the size is measured unless the DataFrame is
    clearly tiny, or is a full scan of files that are clearly too large.
    """
    return _fits_size_limit(df, broadcast_bytes(df.sparkSession))


def fits_strict_broadcast(df: DataFrame) -> bool:
    """Apply a stricter ``fits_broadcast`` check, for narrow tables that grow with the input.

    The driver builds the broadcast hash table, where a 16-byte row takes about five times its size.
    """
    return _fits_size_limit(df, min(broadcast_bytes(df.sparkSession), _TINY_BYTES))


def _fits_size_limit(df: DataFrame, max_bytes: int) -> bool:
    if max_bytes <= 0:
        return False
    estimate = estimated_bytes(df)
    if estimate > max_bytes * _PRUNING_MARGIN and _is_full_scan(df):
        return False
    return (
        estimate * _COMPRESSION_MARGIN <= max_bytes or measured_bytes(df) <= max_bytes
    )


def _is_full_scan(df: DataFrame) -> bool:
    """Check whether ``df`` is a full file scan. Size estimates ignore filters and aggregation."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.nodeName() == "LogicalRelation"


def _value_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL for a value's in-memory size: an 8-byte slot plus any variable-length data."""
    if isinstance(data_type, StructType):
        field_sizes = (
            _value_size_sql(f"{expr}.`{field.name}`", field.dataType)
            for field in data_type
        )
        return " + ".join(["16L", *field_sizes])
    if isinstance(data_type, (StringType, BinaryType)):
        return f"8L + zeroifnull(octet_length({expr}))"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * zeroifnull(array_size({expr}))"
    if isinstance(data_type, (ArrayType, MapType)):
        return _value_size_sql(f"string({expr})", StringType())
    return "8L"
