"""Queries that fit models and compare their predictions with actuals."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.calendar import format_date_column
from kerbside.graph.property_graph import PropertyGraph
from kerbside.models import anomalies, clusters, forecast, loss, new_routes, pay, wait
from kerbside.plans.common import ENRICHED_CTE_SQL, read_enriched
from kerbside.schema import TRIP_COLUMNS
from kerbside.sources.tables import read_table

TRAINING_END = date(2024, 1, 1)
FORECAST_START = date(2024, 2, 1)


def driver_pay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit base pay and pay per mile by linear regression for each business and time of day."""
    return pay.fit_pay_regressions(read_enriched(spark, data_dir))


DRIVER_PAY_MODEL_SQL = f"""{ENRICHED_CTE_SQL},
fitted AS (
  SELECT *, regr_intercept(driver_total_pay, trip_length) OVER peers AS base,
         regr_slope(driver_total_pay, trip_length) OVER peers AS slope
  FROM enriched WHERE trip_length > 0 AND isfinite(trip_length) AND isfinite(driver_total_pay)
  WINDOW peers AS (PARTITION BY business, time_of_day))
SELECT business, time_of_day, count(*) AS trip_count, any_value(base) AS base_pay,
       any_value(slope) AS pay_per_mile,
       sqrt(avg((driver_total_pay - base - slope * trip_length) ** 2)) AS rmse
FROM fitted GROUP BY 1, 2 HAVING trip_count >= 30 AND count(DISTINCT trip_length) > 1"""


def wait_time_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict wait times for trips on or after ``cutoff``, training on earlier trips."""
    return format_date_column(
        wait.score_later_waits(read_enriched(spark, data_dir), cutoff)
    )


def loss_trip_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict loss probability for trips on or after ``cutoff``, training on earlier trips."""
    return format_date_column(
        loss.score_later_losses(read_enriched(spark, data_dir), cutoff)
    )


def daily_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = FORECAST_START
) -> DataFrame:
    """Return a four-week forecast of daily pickups per location, alongside the actuals."""
    return format_date_column(
        forecast.forecast_daily_demand(read_enriched(spark, data_dir), start)
    )


def spot_demand_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group spots into four clusters by their time-of-day pickup profile."""
    spots, trips = (
        read_table(spark, data_dir, name) for name in ("spots", "spot_trips")
    )
    return clusters.cluster_profiles(clusters.build_demand_profiles(spots, trips))


def new_route_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_END
) -> DataFrame:
    """Predict each spot's top ten new destinations and backtest them on post-cutoff trips."""
    graph = PropertyGraph(
        *(read_table(spark, data_dir, name) for name in ("spots", "spot_trips"))
    )
    return new_routes.backtest_route_predictions(graph, cutoff)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip with its anomaly score and the main contributing factor."""
    trips = read_enriched(spark, data_dir).select(*TRIP_COLUMNS)
    return format_date_column(anomalies.anomaly_scores(trips))
