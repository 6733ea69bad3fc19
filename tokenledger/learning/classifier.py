"""Binary classifier shared by the wallet prediction models."""

import logging
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, count, count_if, exp, expr, lit

log = logging.getLogger(__name__)

_MAX_ITERATIONS = 1_000


@dataclass(frozen=True)
class Prediction:
    """Scored wallets, and the area under the ROC curve on held-out data.

    `auc` is None unless the held-out data contains both classes.
    """

    scores: DataFrame
    auc: float | None


def feature_array(features: Iterable[Column]) -> Column:
    """Assemble the `features` array column, filling nulls with 0."""
    values = (coalesce(feature.cast("double"), lit(0.0)) for feature in features)
    return array(*values).alias("features")


def fit_score_column(training_df: DataFrame, label: Column) -> Column:
    """Fit a logistic regression, and return its predicted probability as an expression over `features`.

    Falls back to the Laplace-smoothed base rate if the training data is empty or has only one class.
    """
    row_count, positive_count = training_df.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return lit((positive_count + 1) / (row_count + 2))
    labelled = training_df.select(
        array_to_vector(col("features")).alias("features"),
        label.cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=0.01, maxIter=_MAX_ITERATIONS, tol=1e-5).fit(
        labelled
    )
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        log.warning(
            "the regression had not converged after %d iterations", _MAX_ITERATIONS
        )
    terms = [
        f"{weight}D * features[{index}]"
        for index, weight in enumerate(model.coefficients)
    ]
    return 1 / (1 + exp(-expr(" + ".join(terms)) - model.intercept))


def area_under_roc(scored: DataFrame, label: Column) -> float | None:
    """Return the ROC AUC of `score` (0.5 is chance, 1 is perfect), or None unless both classes occur."""
    row_count, positive_count = scored.agg(count("*"), count_if(label)).first()
    if positive_count in (0, row_count):
        return None
    labelled = scored.select("score", label.cast("double").alias("label"))
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(labelled)
