"""Predict which wallets will be active again."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    log1p,
    try_divide,
    when,
)

from tokenledger.config import Period
from tokenledger.functions.amounts import total
from tokenledger.learning.classifier import (
    Prediction,
    area_under_roc,
    feature_array,
    fit_score_column,
)
from tokenledger.operators.adoption import nonzero_wallet_legs
from tokenledger.sources.scratch import materialize, materialized

log = logging.getLogger(__name__)

# Half-lives, in days, of the exponentially decayed active-day counts.
HALF_LIVES = (7, 30, 90)

# Date assigned to logs with a missing timestamp. These rows count as activity, but not towards recency.
_PLACEHOLDER_DATE = date(1970, 1, 1)


def predict_wallet_return(
    transfers: DataFrame, period: Period, horizon_days: int = 30
) -> Prediction:
    """Return each wallet's predicted and actual activity in the period's last `horizon_days`.

    The score is a probability. The model is trained with the cutoff moved one horizon earlier, so
    no data from the evaluation window can leak into the scores.
    """
    horizon = timedelta(days=horizon_days)
    cutoff = period.end - horizon
    has_returned = col("has_returned")
    wallet_days = (
        nonzero_wallet_legs(transfers.filter(col("transfer_date") < period.end))
        .groupBy("wallet_address", "transfer_date")
        .agg(
            count_if("is_sender").alias("sends"),
            count("*").alias("legs"),
            F.sum(log1p(F.abs("amount"))).alias("log_sizes"),
        )
    )
    with (
        materialized(wallet_days) as daily_activity,
        materialized(
            _build_examples_as_of(daily_activity, cutoff - horizon, horizon)
        ) as train_df,
    ):
        score = fit_score_column(train_df, has_returned)
        test_df = _build_examples_as_of(daily_activity, cutoff, horizon)
        scores = materialize(
            test_df.select("wallet_address", has_returned, score.alias("score"))
        )
    auc = area_under_roc(scores, has_returned)
    log.info(
        "wallet returns: the area under the ROC curve from %s on is %s", cutoff, auc
    )
    return Prediction(scores, auc)


def _build_examples_as_of(
    wallet_days: DataFrame, cutoff: date, horizon: timedelta
) -> DataFrame:
    """Build per-wallet features from before the cutoff, labelled by activity in the following horizon."""
    is_past = col("transfer_date") < cutoff
    age = when(
        is_past & (col("transfer_date") != _PLACEHOLDER_DATE),
        datediff(lit(cutoff), "transfer_date"),
    )
    sends, legs, log_sizes = (
        total(when(is_past, col(name))) for name in ("sends", "legs", "log_sizes")
    )
    features = [
        log1p(F.min(age)),
        log1p(F.max(age) - F.min(age)),
        log1p(count(age)),
        count(age) == 0,
        *(log1p(F.sum(F.pow(0.5, age / half_life))) for half_life in HALF_LIVES),
        log1p(legs),
        try_divide(sends, legs),
        sends > 0,
        try_divide(log_sizes, legs),
    ]
    return (
        wallet_days.filter(col("transfer_date") < cutoff + horizon)
        .groupBy("wallet_address")
        .agg(
            feature_array(features),
            bool_or(~is_past).alias("has_returned"),
            bool_or(is_past).alias("is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )
