"""Readers for the trip and zone CSV inputs used by the batch jobs."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbside.schema import TRIP_COLUMNS, ZONE_COLUMNS
from kerbside.sources.csv_files import read_csv
from kerbside.sources.filesystem import join_path


@dataclass(frozen=True)
class CsvInputs:
    """A base directory or bucket URI, and the relative paths of the trips and the zone lookup.

    Each path is a CSV file with a header, or a directory of them. Set ``multi_line`` only if trip
    fields can contain line breaks, because multiline CSV files are not splittable.
    """

    location: str
    trips_name: str = "trips.csv"
    zones_name: str = "zones.csv"
    multi_line: bool = False

    def trips(
        self, spark: SparkSession, required: tuple[str, ...] = TRIP_COLUMNS
    ) -> DataFrame:
        """Read the raw trips. Raises ``MissingColumnsError`` if a required column is missing."""
        path = join_path(self.location, self.trips_name)
        return read_csv(spark, path, required, multi_line=self.multi_line)

    def zones(self, spark: SparkSession) -> DataFrame:
        """Read the zone lookup. Raises ``MissingColumnsError`` if a required column is missing."""
        path = join_path(self.location, self.zones_name)
        return read_csv(spark, path, ZONE_COLUMNS, multi_line=True)
