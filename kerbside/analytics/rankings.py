"""Trip-level rankings. Ties are broken by the output columns, so results are deterministic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc_nulls_last

from kerbside.operators.ranking import (
    descending_order,
    add_global_row_number,
    add_group_row_number,
    top_k,
    top_n_per_group,
)
from kerbside.schema import ROUTE_COLUMNS


def best_paid_trips(trips: DataFrame, k: int = 30) -> DataFrame:
    """Return the top ``k`` trips by driver pay, highest first."""
    tiebreakers = ("date", "business", *ROUTE_COLUMNS)
    order = descending_order("driver_total_pay", *tiebreakers)
    return top_k(trips.select(*tiebreakers, "driver_total_pay"), order, k)


def longest_waits(trips: DataFrame, n: int = 5) -> DataFrame:
    """Return the ``n`` longest waits per pickup location and month, across all years."""
    keys = ("pickup_location", "month")
    tiebreakers = ("date", "business")
    waits = trips.select(*keys, *tiebreakers, "request_to_pickup")
    return top_n_per_group(
        waits, keys, descending_order("request_to_pickup", *tiebreakers), n
    )


def pay_positions(trips: DataFrame) -> DataFrame:
    """Assign row numbers to trips by descending driver pay within each pickup location."""
    sort_cols = ("driver_total_pay", "date", "business")
    df = trips.select("pickup_location", *sort_cols)
    df = add_group_row_number(
        df, ["pickup_location"], descending_order(*sort_cols), "pay_position"
    )
    return df.select("pickup_location", "pay_position", *sort_cols)


def trips_by_month_and_profit(trips: DataFrame) -> DataFrame:
    """Assign global row numbers to trips, ordered by month and then profit, both descending."""
    sort_cols = ("rideshare_profit", "date", "business", "pickup_location")
    order = [desc_nulls_last("month"), *descending_order(*sort_cols)]
    df = add_global_row_number(
        trips.select("month", *sort_cols), order, "sort_position"
    )
    return df.select("sort_position", "month", *sort_cols)
