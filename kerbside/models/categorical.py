"""Linear models with only categorical features.

Trips with the same feature values are indistinguishable to such a model, so they are pre-aggregated
into weighted cells. The solver never rescans the trips, however many iterations it needs.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    explode,
    lit,
    zeroifnull,
)

from kerbside.functions.literals import typed_literal
from kerbside.models.convergence import check_convergence
from kerbside.operators.joins import lookup
from kerbside.sources.scratch import ScratchTable

_MAX_ITERATIONS = 500
_CELLS_PER_TASK = 250_000
# Avoids a singular system: each feature's one-hot columns are collinear with the intercept.
_MIN_RIDGE_PENALTY = 1e-7


@dataclass(frozen=True)
class CategoryEffects:
    """Fitted coefficients, as plain values that can be inspected, compared and serialised to JSON.

    ``effects`` has keys such as ``business=Uber``; a bare ``business`` is that feature's null category.
    """

    intercept: float
    effects: dict[str, float]

    def add_score(self, trips: DataFrame, features: Mapping[str, Column]) -> DataFrame:
        """Add ``score``: the intercept plus the trip's category effects (0 for unseen categories)."""
        effects_map = typed_literal(self.effects, "map<string, double>")
        effects_df = (
            trips.sparkSession.sql("SELECT 1")
            .select(explode(effects_map))
            .toDF("_term", "_effect")
        )
        updated_score = col("score") + zeroifnull("_effect")
        scored = trips.withColumn("score", lit(self.intercept))
        for name, value in features.items():
            scored = lookup(
                scored.withColumn("_term", _category_key(name, value)),
                effects_df,
                "_term",
                "left",
            )
            scored = scored.withColumn("score", updated_score).drop("_term", "_effect")
        return scored


def split_by_date(trips: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split trips into those before ``cutoff`` and those on or after it, dropping null dates."""
    return trips.filter(col("date") < cutoff), trips.filter(col("date") >= cutoff)


def fit_effects(
    trips: DataFrame,
    features: Mapping[str, Column],
    target: Column,
    estimator: LinearRegression | LogisticRegression,
    prior_trips: float,
) -> CategoryEffects:
    """Fit one effect per category of each feature. If ``trips`` is empty, all effects are 0.

    A ridge penalty equivalent to about ``prior_trips`` trips shrinks the effects of rare categories.
    The solver is iterative, so the number of categories is not limited.
    """
    feature_keys = [value.alias(name) for name, value in features.items()]
    # For classification, also group by the label so that each cell holds a single class.
    label_keys = [target] if isinstance(estimator, LogisticRegression) else []
    aggregated = trips.groupBy(*feature_keys, *label_keys).agg(
        count("*").alias("weight"), avg(target).alias("label")
    )
    terms = array(*(_category_key(name, col(name)) for name in features)).alias("terms")
    with ScratchTable(aggregated.select(terms, "weight", "label")) as cells:
        cell_count, trip_count = cells.agg(count("*"), F.sum("weight")).first()
        if not trip_count:
            return CategoryEffects(0.0, {})
        # Fix the partitioning and row order so the solver's sums, and hence the fit, are reproducible.
        partitioned = cells.repartition(
            math.ceil(cell_count / _CELLS_PER_TASK), "terms"
        )
        one_hot = CountVectorizer(
            inputCol="terms", outputCol="features", vocabSize=2**31 - 1
        )
        weighted_estimator = estimator.copy().setParams(
            weightCol="weight",
            regParam=max(prior_trips / trip_count, _MIN_RIDGE_PENALTY),
            standardization=False,
            maxIter=_MAX_ITERATIONS,
        )
        pipeline = Pipeline(stages=[one_hot, weighted_estimator])
        encoder, model = pipeline.fit(
            partitioned.sortWithinPartitions("terms", "label")
        ).stages
        check_convergence(
            "the regression", model.summary.totalIterations, _MAX_ITERATIONS
        )
    effects = dict(zip(encoder.vocabulary, model.coefficients.toArray().tolist()))
    return CategoryEffects(model.intercept, effects)


def _category_key(name: str, value: Column) -> Column:
    return concat_ws("=", lit(name), value.cast("string"))
