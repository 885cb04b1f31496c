"""Prediction of trips that are unprofitable for the operator, using features known before payment."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, rint, weekday

from kerbside.functions.arithmetic import signed_log
from kerbside.functions.parsing import is_finite
from kerbside.models.categorical import CategoryEffects, fit_effects, split_by_date


def fit_loss_model(trips: DataFrame) -> CategoryEffects:
    """Fit a logistic regression to the enriched trips that have a finite profit."""
    estimator = LogisticRegression(family="binomial")
    target = col("is_loss").cast("double")
    return fit_effects(
        _add_loss_label(trips), _features(), target, estimator, prior_trips=5.0
    )


def predict_loss(model: CategoryEffects, trips: DataFrame) -> DataFrame:
    """Add a ``loss_probability`` column. ``trips`` may be a streaming DataFrame."""
    probability = 1 / (1 + exp(-col("score")))
    return (
        model.add_score(trips, _features())
        .withColumn("loss_probability", probability)
        .drop("score")
    )


def score_later_losses(trips: DataFrame, cutoff: date) -> DataFrame:
    """Train on trips before ``cutoff`` and return labels and probabilities for those on or after it."""
    output_columns = (
        "business",
        "pickup_location",
        "time_of_day",
        "date",
        "trip_length",
        "is_loss",
    )
    training_df, test_df = split_by_date(trips, cutoff)
    return predict_loss(
        fit_loss_model(training_df), _add_loss_label(test_df).select(*output_columns)
    )


def _features() -> dict[str, Column]:
    return {
        "business": col("business"),
        "location": col("pickup_location"),
        "period": col("time_of_day"),
        "weekend": weekday("date") >= 5,
        # Log-scale bands, each about 1.4 times as wide as the previous one.
        "length": rint(3 * signed_log("trip_length")),
    }


def _add_loss_label(trips: DataFrame) -> DataFrame:
    profit = col("rideshare_profit")
    return trips.filter(is_finite(profit)).withColumn("is_loss", profit < 0)
