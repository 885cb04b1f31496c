"""Export job: write every standard report to CSV and return a manifest of the exports."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from kerbside.analytics.enrichment import enrich_trips
from kerbside.functions.calendar import format_date_column
from kerbside.functions.parsing import is_finite
from kerbside.jobs.inputs import CsvInputs
from kerbside.jobs.trip_reports import EXPORTS, REPORT_NAMES, compute_all_reports
from kerbside.sources.csv_files import export_csv, read_export, raise_if_exists
from kerbside.sources.filesystem import first_lines, join_path
from kerbside.sources.scratch import checkpoint, run_concurrently

EXPORT_NAMES = (
    {name: f"{name}.csv" for name in REPORT_NAMES}
    | EXPORTS
    | {"daily_wait_time": "wait_time.csv"}
)


def run(spark: SparkSession, inputs: CsvInputs, output: str) -> DataFrame:
    """Write each report in full to its own directory under ``output``, and read it back.

    Returns one row per ``report`` with its ``export_name`` and the exported file's ``header``,
    ``row_count`` and ``value_sum`` (the sum of the last column's finite values).
    Fails before reading any trips if input columns are missing or an export already exists.
    """
    trips = enrich_trips(inputs.trips(spark), inputs.zones(spark))
    for export_name in EXPORT_NAMES.values():
        raise_if_exists(spark, join_path(output, export_name))
    export_tasks = [
        partial(_export_report, name, report, output)
        for name, report in compute_all_reports(trips).items()
    ]
    return checkpoint(reduce(DataFrame.union, run_concurrently(spark, export_tasks)))


def _export_report(name: str, report: DataFrame, output: str) -> DataFrame:
    """Write a report, preserving row order, and return its manifest row."""
    spark = report.sparkSession
    path = join_path(output, EXPORT_NAMES[name])
    report = format_date_column(report)
    export_csv(report, path)
    exported = read_export(spark, path, report.schema)
    (header,) = first_lines(spark, exported.inputFiles()).values()
    value = col(exported.columns[-1]).cast("double")
    return exported.agg(
        lit(name).alias("report"),
        lit(EXPORT_NAMES[name]).alias("export_name"),
        lit(header).alias("header"),
        count("*").alias("row_count"),
        F.sum(when(is_finite(value), value)).alias("value_sum"),
    )
