"""Report job: read both CSV inputs, compute every standard report and export the monthly ones."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import reports
from kerbside.analytics.enrichment import enrich_trips
from kerbside.analytics.tallies import get_agg_exprs
from kerbside.jobs.display import PREVIEW_ROWS, preview, show
from kerbside.jobs.inputs import CsvInputs
from kerbside.operators.grouping import aggregate_grouping_sets
from kerbside.sources.csv_files import export_csv, raise_if_exists
from kerbside.sources.filesystem import join_path
from kerbside.sources.scratch import checkpoint_all

# Output directory name for each exported report.
EXPORTS = {
    "monthly_trip_counts": "trip_counts1.csv",
    "monthly_profit": "profits.csv",
    "monthly_driver_pay": "driver_pay.csv",
}

_AGGREGATE_KEYS = {
    "boroughs": (
        "business",
        "month",
        "time_of_day",
        "pickup_borough",
        "dropoff_borough",
    ),
    "zones": ("business", "pickup_zone", "dropoff_zone"),
    "days": ("month", "date"),
}
_AGGREGATE_BY_REPORT = {
    reports.enriched_trip_count: "days",
    reports.monthly_trip_counts: "boroughs",
    reports.monthly_profit: "boroughs",
    reports.monthly_driver_pay: "boroughs",
    reports.top_pickup_boroughs: "boroughs",
    reports.top_dropoff_boroughs: "boroughs",
    reports.top_borough_routes: "boroughs",
    reports.avg_pay_by_time_of_day: "boroughs",
    reports.avg_length_by_time_of_day: "boroughs",
    reports.earning_per_mile: "boroughs",
    reports.daily_wait_time: "days",
    reports.low_volume_pickups: "boroughs",
    reports.evening_pickups: "boroughs",
    reports.corridor_trip_count: "boroughs",
    reports.top_routes_by_business: "zones",
}
REPORT_NAMES = tuple(report.__name__ for report in _AGGREGATE_BY_REPORT)
_NUM_FIELDS = 3


def run(spark: SparkSession, inputs: CsvInputs, output: str) -> dict[str, DataFrame]:
    """Run the job, print its results, and return all reports keyed by name.

    Fails before reading any trips if input columns are missing or an export already exists.
    """
    trips = enrich_trips(inputs.trips(spark), inputs.zones(spark))
    check_exports_absent(spark, output)

    reports_by_name = compute_all_reports(trips)
    for name in EXPORTS:
        export_monthly(name, reports_by_name[name], output)

    print("enriched trips")
    trips.printSchema()
    for name, report in reports_by_name.items():
        show(name, report)
    # Cap the limit at the known match count so the scan can stop at the last matching trip.
    (corridor_count,) = reports_by_name["corridor_trip_count"].first()
    preview(
        "corridor_trips",
        reports.corridor_trips(trips).limit(min(corridor_count, PREVIEW_ROWS)),
    )
    return reports_by_name


def compute_all_reports(trips: DataFrame) -> dict[str, DataFrame]:
    """Compute every standard report from three small aggregates built in one scan of the trips."""
    aggregates = aggregate_grouping_sets(trips, _AGGREGATE_KEYS, get_agg_exprs(trips))
    return checkpoint_all(
        {
            report_fn.__name__: report_fn(aggregates[name])
            for report_fn, name in _AGGREGATE_BY_REPORT.items()
        }
    )


def check_exports_absent(
    spark: SparkSession, output: str, names: Iterable[str] = tuple(EXPORTS)
) -> None:
    """Raise ``FileExistsError`` if any of the named ``EXPORTS`` already exists under ``output``."""
    for name in names:
        raise_if_exists(spark, join_path(output, EXPORTS[name]))


def export_monthly(name: str, report: DataFrame, output: str) -> str:
    """Write one of the ``EXPORTS`` under ``output``, sorted by label, and return its path."""
    path = join_path(output, EXPORTS[name])
    export_csv(report, path, order=["business"])
    return path


def union_reports(reports_by_name: dict[str, DataFrame]) -> DataFrame:
    """Union all reports into one schema: ``report``, ``field_1`` to ``field_3``, and ``value``.

    ``value`` is a report's last column, and the fields are its other columns cast to strings.
    """

    def to_common_schema(name: str, report: DataFrame) -> DataFrame:
        *fields, value = report.columns
        fields += ["NULL"] * (_NUM_FIELDS - len(fields))
        field_exprs = (
            f"string({field}) AS field_{index}"
            for index, field in enumerate(fields, start=1)
        )
        return report.selectExpr(
            f"'{name}' AS report", *field_exprs, f"double({value}) AS value"
        )

    return reduce(
        DataFrame.union,
        (to_common_schema(name, report) for name, report in reports_by_name.items()),
    )
