"""Read and write CSV files with headers, for batch job inputs and report exports."""

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    format_string,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    when,
)
from pyspark.sql.types import StructType

from kerbside.functions.csv_text import BYTE_ORDER_MARK
from kerbside.schema import require_columns
from kerbside.sources import filesystem

MULTI_LINE_ERROR = (
    "a quoted field runs over the end of a line; allow that with --multi-line"
)
_CORRUPT_RECORD_COLUMN = "_ragged_line"
# RFC 4180 quoting. By default, Spark escapes with a backslash and trims whitespace on write.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_csv(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    *,
    delimiter: str = ",",
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder as string columns, resolved by name from each file's header.

    ``multi_line`` allows line breaks inside quoted fields, but makes files non-splittable.
    Without it, such a field fails the read instead of producing two rows.
    """
    options = {**_CSV_OPTIONS, "sep": delimiter, "enforceSchema": False}
    dfs = []
    for paths in _group_paths_by_header(spark, path):
        header_df = spark.read.options(**options).csv(paths)
        names = (name.removeprefix(BYTE_ORDER_MARK) for name in header_df.columns)
        columns = require_columns(header_df.toDF(*names), required, paths[0]).columns
        reader = spark.read.options(**options)
        if multi_line:
            df = reader.csv(paths, header_df.schema, multiLine=True)
        else:
            df = _read_single_line_records(reader, paths, header_df.schema)
        dfs.append(df.toDF(*columns))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 0) -> None:
    """Write ``df`` to a new folder as CSV files with headers, one per task by default."""
    df.write.options(**_CSV_OPTIONS, maxRecordsPerFile=rows_per_file).csv(
        path, lineSep="\n"
    )


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if an export already exists at ``path``."""
    if filesystem.exists(spark, path):
        raise FileExistsError(f"{path} already exists; exports are never overwritten")


def export_csv(
    report: DataFrame, path: str, order: Sequence[Column | str] = ()
) -> None:
    """Write an aggregated report to a new folder as a single CSV file with a header.

    Row order is preserved unless ``order`` is given. Uses ``repartition(1)`` because
    ``coalesce`` would also run the report's final aggregation in the single write task.
    """
    raise_if_exists(report.sparkSession, path)
    single_partition_df = report.withColumn(
        "_place", monotonically_increasing_id()
    ).repartition(1)
    write_csv(
        single_partition_df.sortWithinPartitions(*order, "_place").drop("_place"), path
    )


def read_export(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read ``export_csv`` output. Values round-trip, except that empty strings become null."""
    return spark.read.options(**_CSV_OPTIONS).csv(
        path, schema=schema, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def _group_paths_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group file paths by header, since a single Spark read assumes one schema."""
    paths_by_header = defaultdict(list)
    files = sorted(spark.read.text(path).inputFiles())
    for file, header in filesystem.first_lines(spark, files).items():
        paths_by_header[header].append(filesystem.literal_path(file))
    return list(paths_by_header.values()) if len(paths_by_header) > 1 else [[path]]


def _read_single_line_records(
    reader: DataFrameReader, paths: list[str], schema: StructType
) -> DataFrame:
    """Read one record per line, failing on any with unbalanced quotes and the wrong field count."""
    # Disable column pruning: Spark only detects field count mismatches when it parses whole lines.
    validating_reader = reader.options(
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN, columnPruning=False
    )
    df = validating_reader.csv(
        paths, StructType([*schema]).add(_CORRUPT_RECORD_COLUMN, "string")
    )
    has_unbalanced_quotes = regexp_count(_CORRUPT_RECORD_COLUMN, lit('"')) % 2 == 1
    # input_file_name() also prevents Spark from pushing later filters below this one.
    message = format_string(
        f"{MULTI_LINE_ERROR} (in %s, near '%s')", input_file_name(), df[0]
    )
    return df.filter(
        when(has_unbalanced_quotes, raise_error(message)).otherwise(True)
    ).drop(_CORRUPT_RECORD_COLUMN)
