"""Predict pickup wait time from business, location and time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expm1, greatest, lit, log1p, weekday

from kerbside.functions.parsing import is_finite
from kerbside.models.categorical import CategoryEffects, fit_effects, split_by_date


def fit_wait_model(trips: DataFrame) -> CategoryEffects:
    """Fit the model on enriched trips that have a valid wait time.

    The model is log-linear, so effects are multiplicative and it predicts the typical wait rather
    than a mean inflated by a few outliers.
    """
    regression = LinearRegression(solver="l-bfgs")
    target = log1p("request_to_pickup")
    return fit_effects(
        _filter_valid_waits(trips), _features(), target, regression, prior_trips=1.0
    )


def predict_wait(model: CategoryEffects, trips: DataFrame) -> DataFrame:
    """Add ``predicted_wait``, in seconds. ``trips`` may be a streaming DataFrame."""
    seconds = greatest(expm1("score"), lit(0.0))
    return (
        model.add_score(trips, _features())
        .withColumn("predicted_wait", seconds)
        .drop("score")
    )


def score_later_waits(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on the trips before ``cutoff`` and return actual and predicted waits for the rest."""
    columns = (
        "business",
        "pickup_location",
        "time_of_day",
        "date",
        "request_to_pickup",
    )
    train_df, test_df = split_by_date(trips.select(*columns), cutoff)
    return predict_wait(fit_wait_model(train_df), _filter_valid_waits(test_df))


def _features() -> dict[str, Column]:
    return {
        "business": col("business"),
        "location": col("pickup_location"),
        "period": col("time_of_day"),
        "weekday": weekday("date"),
    }


def _filter_valid_waits(trips: DataFrame) -> DataFrame:
    wait = col("request_to_pickup")
    return trips.filter((wait >= 0) & is_finite(wait))
