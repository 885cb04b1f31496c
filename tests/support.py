"""Test helpers for building small tables and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbside.schema import TRIP_COLUMNS

HEADER = ",".join(TRIP_COLUMNS)
NEW_YEAR_2023 = 1_672_531_200
SECONDS_PER_DAY = 86_400

ZONE_SCHEMA = "locationid string, borough string, zone string, service_zone string"
ZONES = [
    ("1", "Brooklyn", "Docks", "Outer"),
    ("2", "Brooklyn", "Heights", "Outer"),
    ("3", "Staten Island", "Ferry", "Outer"),
    ("4", "Staten Island", None, "Core"),
    ("5", None, "NA", "N/A"),
    ("7", "Uplands", "Twin A", "Core"),
    ("7", "Uplands", "Twin B", "Outer"),
    (None, "Uplands", "Depot", "Outer"),
]

_DEFAULT_TRIP = ("Uber", "1", "2", "2", "60", "morning", str(NEW_YEAR_2023), "10", "1")
_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def make_trip(**overrides: object) -> tuple:
    """Build a raw trip row from valid defaults and the given field overrides."""
    fields = dict(zip(TRIP_COLUMNS, _DEFAULT_TRIP)) | overrides
    assert len(fields) == len(TRIP_COLUMNS)
    return tuple(None if value is None else str(value) for value in fields.values())


def arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    fields = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(fields.names, row, strict=True)) for row in rows], fields
    )


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable, ordered=False
):
    """Assert that rows match, including duplicates. Floats use a tolerance, and NaN equals NaN."""
    actual_rows, expected_rows = (
        collect_rows(data) if isinstance(data, DataFrame) else list(data)
        for data in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, not {len(expected_rows)}: {actual_rows[:20]}"
    if not ordered:
        actual_rows, expected_rows = _unmatched_rows(
            actual_rows, expected_rows
        ), _unmatched_rows(expected_rows, actual_rows)
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert len(left) == len(right) and all(
            map(_values_match, left, right)
        ), f"{left} != {right}"


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, ordered: bool = False
) -> None:
    """Assert that `df` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(sql)
        spark_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert df.dtypes == list(zip(expected.columns, spark_types))
        assert_rows_equal(df, expected.fetchall(), ordered)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _unmatched_rows(rows: list[tuple], other_rows: list[tuple]) -> list[tuple]:
    """Return rows with no exact match in `other_rows`, sorted to align approximate matches."""
    return sorted((Counter(rows) - Counter(other_rows)).elements(), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _sort_key(row: Sequence) -> tuple:
    """Return a sort key that compares floats last, so rounding errors cannot misalign rows."""
    non_numeric = [repr(value) for value in row if not isinstance(value, (int, float))]
    integers = [value for value in row if isinstance(value, int)]
    rounded_floats = [
        f"{value + 0.0:.7e}" if isinstance(value, float) else "" for value in row
    ]
    return non_numeric, integers, rounded_floats
