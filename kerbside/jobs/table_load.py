"""Load job: ingest both CSV inputs into tables for downstream queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, lit

from kerbside.jobs.inputs import CsvInputs
from kerbside.sources.store import TableStore


def load_tables(spark: SparkSession, inputs: CsvInputs, data_dir: str) -> TableStore:
    """Load the inputs into ``trips`` and ``zones`` tables under ``data_dir``, as string columns.

    Both are replaced in one commit, so a failure or rerun leaves no partial or duplicated data.
    """
    tables = {"trips": inputs.trips(spark), "zones": inputs.zones(spark)}
    store = TableStore(spark, data_dir)
    for name, df in tables.items():
        store.replace(name, df)
    store.commit()
    return store


def run(spark: SparkSession, inputs: CsvInputs, data_dir: str) -> DataFrame:
    """Load both tables and return ``profile_columns`` for each stored table, by ``table_name``."""
    store = load_tables(spark, inputs, data_dir)
    trips_profile, zones_profile = (
        profile_columns(store.read(name)).select(lit(name).alias("table_name"), "*")
        for name in ("trips", "zones")
    )
    return trips_profile.union(zones_profile)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute each string column's row count, null count, exact distinct count and total length."""
    df = df.toDF(*map(str.lower, df.columns))
    value_counts = (
        df.unpivot([], None, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Zero-count placeholder rows keep every column in the result even if the table is empty.
    column_names = explode(lit(df.columns))
    placeholders = df.sparkSession.sql("SELECT 1").select(
        column_names, lit(None), lit(0)
    )
    agg_exprs = (
        "sum(count) AS row_count",
        "sum(count) FILTER (WHERE value IS NULL) AS null_count",
        "count(value) AS distinct_values",
        "zeroifnull(sum(count * length(value))) AS total_length",
    )
    return (
        value_counts.union(placeholders)
        .groupBy("column_name")
        .agg(*map(expr, agg_exprs))
    )
