"""Like-for-like comparison of two businesses on the routes and periods that both serve."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from kerbside.analytics.reports import BUSINESSES, business_column_name
from kerbside.functions.parsing import is_finite
from kerbside.schema import ROUTE_COLUMNS

_COMPARISON_MEASURES = ("request_to_pickup", "driver_total_pay", "rideshare_profit")


def compare_businesses_like_for_like(
    trips: DataFrame, businesses: tuple[str, str] = BUSINESSES
) -> DataFrame:
    """Compare two businesses' mean wait, pay and profit per pickup borough, adjusted for trip mix.

    A business with longer routes pays more per trip even at the same rates. To control for this,
    finite values are compared only within (route, period) strata that both businesses serve, and
    each stratum is weighted by their combined trip count. ``matched_share`` is the fraction of the
    borough's trips that the comparison covers.
    """

    def summarise_measure(measure: str) -> Column:
        value = when(is_finite(measure), col(measure))
        first_mean, second_mean = (
            avg(when(col("business") == name, value)) for name in businesses
        )
        fields = {
            "measure": lit(measure),
            "trips": count(value),
            "one": first_mean,
            "other": second_mean,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    stratum_stats = (
        trips.filter(col("business").isin(*businesses))
        .groupBy("pickup_borough", *ROUTE_COLUMNS, "time_of_day")
        .agg(array(*map(summarise_measure, _COMPARISON_MEASURES)).alias("measures"))
        .select("pickup_borough", inline("measures"))
    )
    weight = when(isnotnull("one") & isnotnull("other"), col("trips"))
    weighted_means = (
        (F.sum(weight * col(mean_col)) / F.sum(weight)).alias(
            f"{business_column_name(name)}_mean"
        )
        for name, mean_col in zip(businesses, ("one", "other"))
    )
    return (
        stratum_stats.groupBy("pickup_borough", "measure")
        .agg(
            count(weight).alias("matched_cells"),
            F.sum(weight).alias("matched_trips"),
            try_divide(F.sum(weight), F.sum("trips")).alias("matched_share"),
            *weighted_means,
        )
        .filter("matched_cells > 0")
    )
