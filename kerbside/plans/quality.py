"""Data quality checks for the raw trips and the trip feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbside.analytics import quality
from kerbside.analytics.revisions import revisions_by_business
from kerbside.plans.common import (
    SECONDS_SQL,
    TRIP_FIELDS_SQL,
    enrichment_sql,
    parse_measure_sql,
    open_output_store,
    read_trips_and_zones,
)
from kerbside.schema import MEASURE_COLUMNS, ROUTE_COLUMNS, TRIP_COLUMNS
from kerbside.session import bulk_load_session
from kerbside.sources.tables import read_table
from kerbside.warehouse.quarantine import (
    read_quarantined_trips,
    read_repair_log,
    store_repaired_trips,
    validate_trips,
)


def trip_validation(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid trips, quarantine invalid ones, and return the quarantined rows with errors."""
    store = open_output_store(spark, output)
    validate_trips(store, *read_trips_and_zones(bulk_load_session(spark), data_dir))
    store.commit()
    return read_quarantined_trips(store)


TRIP_VALIDATION_SQL = f"""WITH {enrichment_sql("(SELECT *, trips AS text FROM trips)")}
SELECT text.*, concat_ws(',',
  if(business IS NULL, 'business', NULL),
  if(date IS NULL, 'date', NULL),
  if(isfinite(driver_total_pay), NULL, 'driver_total_pay'),
  if(dropoff_location IN (SELECT locationid FROM zones), NULL, 'dropoff_location'),
  if(pickup_location IN (SELECT locationid FROM zones), NULL, 'pickup_location'),
  if(isfinite(request_to_pickup), NULL, 'request_to_pickup'),
  if(isfinite(rideshare_profit), NULL, 'rideshare_profit'),
  if(time_of_day IS NULL, 'time_of_day', NULL),
  if(isfinite(trip_length), NULL, 'trip_length')) AS faults
FROM typed WHERE faults <> ''"""


def trip_repair_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Repair malformed IDs, labels, numbers and dates, and write usable trips as a data folder."""
    store = open_output_store(spark, output)
    store_repaired_trips(
        store, *read_trips_and_zones(bulk_load_session(spark), data_dir)
    )
    store.commit()
    return read_repair_log(store)


def _canonical_spelling_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ' || chr(160))"
    if name in ROUTE_COLUMNS:
        cleaned = rf"regexp_replace({trimmed}, '^0+|\.0$', '', 'g')"
        return f"if({name} NOT IN (FROM ids) AND {cleaned} IN (FROM ids), {cleaned}, {name})"
    if name in MEASURE_COLUMNS:
        cleaned = rf"regexp_replace({trimmed}, '^\$|( mi|s)$', '', 'g')"
        cleaned = rf"regexp_replace({cleaned}, ',([0-9][0-9]?)$', '.\1')"
        return f"if({parse_measure_sql(name)} IS NULL AND isfinite({parse_measure_sql(cleaned)}), {cleaned}, {name})"
    if name == "date":
        is_epoch_millis = "regexp_full_match(date, '[0-9]{13}')"
        return f"if({SECONDS_SQL} IS NULL AND {is_epoch_millis}, date[:10], date)"
    return f"""first({name}) OVER (PARTITION BY nfc_normalize(lower({trimmed}))
                                   ORDER BY {name}_count DESC, {name})"""


_MENDED_SQL = ", ".join(
    f"{name}: {_canonical_spelling_sql(name)}" for name in TRIP_COLUMNS
)
_CHANGED_SQL = ", ".join(
    f"if(text.{n} <> raw.{n}, '{n}', NULL)" for n in sorted(TRIP_COLUMNS)
)
TRIP_REPAIR_JOB_SQL = f"""WITH
ids AS (SELECT locationid FROM zones WHERE locationid IS NOT NULL),
counted AS (
  SELECT *, trips AS raw, count(*) OVER (PARTITION BY business) AS business_count,
         count(*) OVER (PARTITION BY time_of_day) AS time_of_day_count
  FROM trips),
mended AS (SELECT raw, {{{_MENDED_SQL}}} AS text FROM counted),
{enrichment_sql("(SELECT text.*, text, raw FROM mended)")}
SELECT text.*, nullif(concat_ws(',', {_CHANGED_SQL}), '') AS repaired,
       (business || time_of_day || date IS NOT NULL
        AND pickup_location IN (FROM ids) AND dropoff_location IN (FROM ids)
        AND {" AND ".join(f"isfinite({name})" for name in MEASURE_COLUMNS)}) IS TRUE AS usable
FROM typed"""


def zone_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find location IDs that drop or duplicate trips in the zone lookup joins."""
    return quality.zone_match_audit(*read_trips_and_zones(spark, data_dir))


ZONE_MATCH_AUDIT_SQL = """
WITH usage(role, location_id, trip_count) AS (
  SELECT 'pickup', pickup_location, count(*) FROM trips GROUP BY 2
  UNION ALL SELECT 'dropoff', dropoff_location, count(*) FROM trips GROUP BY 2)
SELECT role, location_id, count(locationid) AS zone_rows, trip_count
FROM usage LEFT JOIN zones ON locationid = location_id GROUP BY 1, 2, 4 HAVING zone_rows <> 1"""


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trips, which inflate every report."""
    return quality.duplicate_trips(read_table(spark, data_dir, "trips"))


DUPLICATE_TRIPS_SQL = f"""
SELECT {TRIP_FIELDS_SQL}, count(*) AS copies FROM trips GROUP BY ALL HAVING copies > 1"""


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely misspellings of more frequent business, time-of-day and location values."""
    return quality.spelling_variants(read_table(spark, data_dir, "trips"))


SPELLING_VARIANTS_SQL = r"""
WITH labels AS (
  SELECT field, spelling, count(*) AS trip_count,
         regexp_replace(regexp_replace(spelling, '^[\s\pZ]+|[\s\pZ]+$', '', 'g'),
                        '^0*([0-9]+)(\.0*)?$', '\1') AS plain
  FROM trips UNPIVOT (
    spelling FOR field IN (business, time_of_day, pickup_location, dropoff_location))
  GROUP BY 1, 2)
SELECT field, spelling, trip_count,
       first(spelling) OVER (PARTITION BY field, lower(nfc_normalize(plain))
                             ORDER BY trip_count DESC, spelling) AS usual_spelling
FROM labels QUALIFY spelling <> usual_spelling"""


def feed_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrected and voided trips per business, with the net pay change from corrections."""
    return revisions_by_business(read_table(spark, data_dir, "trip_feed"))


FEED_REVISIONS_SQL = f"""WITH
{enrichment_sql(f"(SELECT *, [{TRIP_FIELDS_SQL}] AS text FROM trip_feed)")},
latest AS (
  SELECT business, voided IS TRUE AS withdrawn,
         text IS DISTINCT FROM first(text) OVER history AS changed,
         driver_total_pay::DOUBLE - first(driver_total_pay::DOUBLE) OVER history AS raise
  FROM typed WINDOW history AS (PARTITION BY trip_id ORDER BY sent_at, message_id)
  QUALIFY lead(message_id) OVER history IS NULL)
SELECT business, count(*) AS trip_count,
       count(*) FILTER (changed AND NOT withdrawn) AS corrected_trips,
       count(*) FILTER (withdrawn) AS withdrawn_trips,
       coalesce(sum(raise) FILTER (isfinite(raise) AND NOT withdrawn), 0) AS pay_change
FROM latest GROUP BY 1"""
