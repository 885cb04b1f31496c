"""Publishing job: read inputs from a shared bucket and write monthly reports to the user's bucket."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbside.analytics import reports
from kerbside.analytics.enrichment import enrich_trips
from kerbside.analytics.tallies import aggregate_trips
from kerbside.jobs.inputs import CsvInputs
from kerbside.jobs.trip_reports import export_monthly, check_exports_absent
from kerbside.sources.csv_files import read_export
from kerbside.sources.object_store import ObjectStore
from kerbside.sources.scratch import checkpoint


def run(
    spark: SparkSession,
    store: ObjectStore,
    input_prefix: str = "",
    output_prefix: str = "",
    **input_options: str | bool,
) -> DataFrame:
    """Export the three monthly reports, and return them as read back from the bucket.

    The result has the columns ``report``, ``business`` and ``value``. ``input_options`` are passed
    to ``CsvInputs``.
    """
    store.connect(spark)
    inputs = CsvInputs(store.input_location(input_prefix), **input_options)
    output = store.output_location(output_prefix)
    trips = enrich_trips(inputs.trips(spark), inputs.zones(spark))
    check_exports_absent(spark, output)

    monthly_aggregates = checkpoint(aggregate_trips(trips, "business", "month"))
    published = []
    for report_fn in (
        reports.monthly_trip_counts,
        reports.monthly_profit,
        reports.monthly_driver_pay,
    ):
        path = export_monthly(report_fn.__name__, report_fn(monthly_aggregates), output)
        exported = read_export(spark, path, "business string, value double")
        published.append(exported.select(lit(report_fn.__name__).alias("report"), "*"))
    # Labels are never null, but empty strings are read back from CSV as null.
    return reduce(DataFrame.union, published).fillna({"business": ""})
