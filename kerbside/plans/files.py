"""Queries for reading delivered CSV files and exporting a report to CSV."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.tallies import aggregate_trips
from kerbside.plans.common import ENRICHED_CTE_SQL, resolve_output_folder, read_enriched
from kerbside.schema import TRIP_COLUMNS
from kerbside.sources.csv_files import export_csv, read_export
from kerbside.sources.deliveries import check_deliveries, scan_deliveries
from kerbside.sources.filesystem import join_path
from kerbside.sources.tables import read_table

# CTEs: `checked` has one row per file with its header check, `lines` has one row per data line,
# and `delivered` has the trips parsed from accepted files.
DELIVERED_LINES_SQL = rf"""
texts AS (
  SELECT *, list_transform(
    list_filter(regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r?\n'),
                lambda line: trim(line, ' ') <> ''),
    lambda line: list_transform(
      regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1),
      lambda field: regexp_replace(field, '^"(.*)"$', '\1'))) AS parsed
  FROM trip_files),
files AS (
  SELECT *, list_transform(parsed[1], lambda name: lower(name)) AS header FROM texts),
checked AS (
  SELECT *, list_filter({sorted(TRIP_COLUMNS)}, lambda name: NOT list_contains(header, name))
              AS lacking,
         coalesce(list_has_all(header, {list(TRIP_COLUMNS)}), false) AS accepted
  FROM files),
lines AS (SELECT delivery_id, header, accepted, unnest(parsed[2:]) AS fields FROM checked),
delivered AS (
  SELECT delivery_id,
  {", ".join(f"nullif(fields[list_position(header, '{n}')], '') AS {n}" for n in TRIP_COLUMNS)}
  FROM lines WHERE accepted)"""


def delivered_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the delivered trip files into string columns, mapping fields by header name."""
    return scan_deliveries(read_table(spark, data_dir, "trip_files"))


DELIVERED_TRIPS_SQL = f"WITH {DELIVERED_LINES_SQL} SELECT * FROM delivered"


def delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each delivered file's missing columns and its counts of data and ragged lines."""
    return check_deliveries(read_table(spark, data_dir, "trip_files"))


DELIVERY_CHECK_SQL = f"""WITH {DELIVERED_LINES_SQL}
SELECT delivery_id,
       CASE WHEN c.header IS NULL THEN 'empty' WHEN c.accepted THEN 'ok'
            ELSE 'missing_columns' END AS status,
       nullif(array_to_string(lacking, ','), '') AS missing_columns,
       count(fields) AS data_lines,
       count(*) FILTER (len(fields) <> len(c.header)) AS ragged_lines
FROM checked c LEFT JOIN lines USING (delivery_id) GROUP BY 1, 2, 3"""


def zone_pair_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export trip counts per pair of zone names to ``zone_pairs.csv`` and read the file back."""
    keys = ("pickup_zone", "dropoff_zone")
    report = aggregate_trips(
        read_enriched(spark, data_dir).replace("", None, keys), *keys
    )
    report = report.select(*keys, "trip_count")
    path = join_path(resolve_output_folder(spark, output), "zone_pairs.csv")
    export_csv(report, path, order=keys)
    return read_export(spark, path, report.schema)


ZONE_PAIR_EXPORT_SQL = f"""{ENRICHED_CTE_SQL}
SELECT nullif(pickup_zone, '') AS pickup_zone, nullif(dropoff_zone, '') AS dropoff_zone,
       count(*) AS trip_count
FROM enriched GROUP BY 1, 2"""
