"""Read and validate delivered trip files: many small CSVs of varying column order and quality.

A deliveries table has one row per file: ``delivery_id``, ``file_name``, ``received_at`` and the
text as ``content``. Each file is parsed within its own row, so large inputs are never shuffled.
"""

import json
from collections.abc import Mapping, Sequence
from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_min,
    array_position,
    array_size,
    col,
    explode,
    get,
    inline,
    isnull,
    lit,
    lower,
    nullif,
    size,
    transform,
    unix_millis,
    when,
    zeroifnull,
)

from kerbside.functions.csv_text import (
    field_at,
    extract_header_line,
    is_blank,
    extract_data_lines,
    split_fields,
)
from kerbside.functions.literals import typed_literal
from kerbside.operators.joins import lookup
from kerbside.operators.skew import repartition_small_input
from kerbside.schema import DELIVERY_COLUMNS, TRIP_COLUMNS
from kerbside.sources.filesystem import FileEntry, copy_file, list_files, literal_path
from kerbside.sources.scratch import new_folder

OK = "ok"
EMPTY = "empty"
MISSING_COLUMNS = "missing_columns"
VALIDATION_COLUMNS = ("status", "missing_columns", "data_lines", "ragged_lines")

_HIDDEN_PREFIXES = (".", "_")
_ENTRIES_TYPE = (
    "array<struct<id bigint, name string, received bigint,"
    " path string, modified bigint, length bigint>>"
)


def list_deliveries(spark: SparkSession, folder: str) -> dict[int, FileEntry]:
    """Return the files under a folder keyed by ``delivery_id``, oldest first.

    The id is a hash of path, modification time and size, so a resent file is a new delivery.
    Files whose names begin with ``.`` or ``_`` are skipped as markers or incomplete uploads,
    unless they end in ``.csv``.
    """
    files = sorted(list_files(spark, folder), key=lambda file: file.modified)
    return {
        _delivery_id(file): file
        for file in files
        if not file.name.startswith(_HIDDEN_PREFIXES)
        or file.name.lower().endswith(".csv")
    }


def read_deliveries(spark: SparkSession, files: Mapping[int, FileEntry]) -> DataFrame:
    """Read the listed files into a deliveries table.

    A file modified since it was listed is skipped; the next listing picks it up under a new id.
    """
    entries = [
        {"id": delivery_id, "name": file.name, "received": file.modified}
        | _copy_if_hidden(spark, file)._asdict()
        for delivery_id, file in files.items()
    ]
    metadata_df = spark.sql("SELECT 1").select(
        inline(typed_literal(entries, _ENTRIES_TYPE))
    )
    deliveries = metadata_df.filter("length = 0").withColumn("content", lit(b""))
    if paths := [literal_path(entry["path"]) for entry in entries if entry["length"]]:
        content_df = spark.read.format("binaryFile").load(paths)
        content_df = content_df.withColumn("modified", unix_millis("modificationTime"))
        content_df = content_df.select(*FileEntry._fields, "content")
        deliveries = deliveries.unionByName(
            lookup(content_df, metadata_df, FileEntry._fields)
        )
    columns = ("id", "name", "timestamp_millis(received)", "string(content)")
    return deliveries.selectExpr(*columns).toDF(*DELIVERY_COLUMNS)


def add_validation_columns(deliveries: DataFrame) -> DataFrame:
    """Add per-file validation columns. Spark prunes any that are unused.

    ``status`` is ``ok``, ``empty`` or ``missing_columns``. The ``missing_columns`` column lists
    required columns absent from the header. ``ragged_lines`` counts the ``data_lines`` whose field
    count differs from the header's.
    """
    missing_columns = array_except(
        typed_literal(sorted(TRIP_COLUMNS), "array<string>"), "_header"
    )
    lines = F.filter(extract_data_lines("content"), lambda line: ~is_blank(line))
    ragged_lines = F.filter(
        "_lines", lambda line: size(split_fields(line)) != size("_header")
    )
    status = when(isnull("_header"), EMPTY).when(isnull("_lacking"), OK)
    validation_exprs = (
        status.otherwise(MISSING_COLUMNS),
        col("_lacking"),
        zeroifnull(array_size("_lines")).cast("bigint"),
        zeroifnull(array_size(ragged_lines)).cast("bigint"),
    )
    return (
        _with_header(deliveries)
        .withColumn("_lacking", nullif(array_join(missing_columns, ","), lit("")))
        .withColumn("_lines", lines)
        .withColumns(dict(zip(VALIDATION_COLUMNS, validation_exprs)))
        .drop("_header", "_lacking", "_lines")
    )


def check_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return each file's ``delivery_id`` and the columns from ``add_validation_columns``."""
    return add_validation_columns(
        repartition_small_input(deliveries, "delivery_id")
    ).select("delivery_id", *VALIDATION_COLUMNS)


def scan_deliveries(
    deliveries: DataFrame, keep: Sequence[str] = ("delivery_id",)
) -> DataFrame:
    """Parse deliveries into one row per data line, skipping files missing any trip column.

    The result has the ``keep`` columns of the delivery and the nine trip fields as strings.
    """
    names = typed_literal(list(TRIP_COLUMNS), "array<string>")
    positions = transform(
        names, lambda name: array_position("_header", name).cast("int")
    )
    lines = when(array_min("positions") > 0, extract_data_lines("content"))
    fields = (
        field_at("fields", get("positions", index)).alias(name)
        for index, name in enumerate(TRIP_COLUMNS)
    )
    return (
        _with_header(repartition_small_input(deliveries, "delivery_id"))
        .withColumn("positions", positions)
        .select(*keep, "positions", explode(lines).alias("line"))
        .filter(~is_blank("line"))
        .withColumn("fields", split_fields(col("line")))
        .select(*keep, *fields)
    )


def _delivery_id(file: FileEntry) -> int:
    return int.from_bytes(
        blake2b(json.dumps(file).encode(), digest_size=8).digest(), signed=True
    )


def _copy_if_hidden(spark: SparkSession, file: FileEntry) -> FileEntry:
    """Return the file, or a readable copy if Spark would skip it as hidden."""
    if file.name.startswith(_HIDDEN_PREFIXES):
        return copy_file(spark, file.path, new_folder(spark, "delivery"))
    return file


def _with_header(deliveries: DataFrame) -> DataFrame:
    """Add ``_header``: the file's lowercase column names, or null if it has no header line."""
    header_df = deliveries.withColumn("_header", lower(extract_header_line("content")))
    return header_df.withColumn("_header", split_fields(col("_header")))
