"""Input readers, output helpers and SQL fragments shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics.enrichment import enrich_trips
from kerbside.schema import MEASURE_COLUMNS, TRIP_COLUMNS
from kerbside.sources.scratch import new_folder
from kerbside.sources.store import TableStore
from kerbside.sources.tables import read_table


def read_trips_and_zones(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw trips and the zone lookup table."""
    return read_table(spark, data_dir, "trips"), read_table(spark, data_dir, "zones")


def read_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw trips and enrich them with typed columns and zone attributes."""
    return enrich_trips(*read_trips_and_zones(spark, data_dir))


def resolve_output_folder(spark: SparkSession, output: str | None) -> str:
    """Return ``output`` if provided, otherwise a new scratch folder."""
    return output or new_folder(spark, "output")


def open_output_store(spark: SparkSession, output: str | None) -> TableStore:
    """Open a table store at ``output``, defaulting to a new scratch folder."""
    return TableStore(spark, resolve_output_folder(spark, output))


TRIP_FIELDS_SQL = ", ".join(TRIP_COLUMNS)

_NUMBER_PATTERN = (
    r" *([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN|[+-]?Infinity) *"
)
_WHOLE_SECONDS_SQL = (
    r"TRY_CAST(regexp_extract(date, '^ *([+-]?[0-9]+)(\.[0-9]*)? *$', 1) AS BIGINT)"
)
SECONDS_SQL = f"CASE WHEN {_WHOLE_SECONDS_SQL} BETWEEN -62135596800 AND 253402300799 THEN {_WHOLE_SECONDS_SQL} END"


def parse_measure_sql(expr: str) -> str:
    """Build SQL that parses a string expression as a float measure, or null if malformed."""
    return f"CASE WHEN regexp_full_match({expr}, '{_NUMBER_PATTERN}') THEN TRY_CAST({expr} AS FLOAT) END"


def enrichment_sql(source: str) -> str:
    """Build the ``typed`` and ``enriched`` CTEs over a relation of raw trips."""
    measures = ", ".join(
        f"{parse_measure_sql(name)} AS {name}" for name in MEASURE_COLUMNS
    )
    return f"""
timed AS (SELECT *, {SECONDS_SQL} AS seconds, make_timestamp(seconds * 1000000) AS moment
          FROM {source}),
typed AS (SELECT * REPLACE ({measures}, strftime(moment, '%Y-%m-%d') AS date),
                 month(moment)::INTEGER AS month, strftime(moment, '%Y-%m') AS year_month
          FROM timed),
enriched AS (
  SELECT typed.*,
         p.borough AS pickup_borough, p.zone AS pickup_zone, p.service_zone AS pickup_service_zone,
         d.borough AS dropoff_borough, d.zone AS dropoff_zone,
         d.service_zone AS dropoff_service_zone
  FROM typed JOIN zones p ON p.locationid = pickup_location
             JOIN zones d ON d.locationid = dropoff_location)"""


ENRICHED_CTE_SQL = f"WITH {enrichment_sql('trips')}"
