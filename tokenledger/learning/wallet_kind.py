"""Classify wallets as institutional or retail from their transfer behaviour."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    lower,
    substring,
    when,
)

from tokenledger.learning.classifier import (
    Prediction,
    area_under_roc,
    feature_array,
    fit_score_column,
)
from tokenledger.operators.adoption import nonzero_wallet_legs
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.wallets import starting_balances
from tokenledger.sources.scratch import materialize

log = logging.getLogger(__name__)

INSTITUTION, RETAIL = "institution", "retail"

# Labelled wallets whose address ends in one of these characters form the held-out test set.
TEST_SPLIT_SUFFIXES = ("0", "1", "2", "3", "4")


def classify_wallet_kind(
    transfers: DataFrame, opening_balances: DataFrame, labels: DataFrame
) -> Prediction:
    """Score every active wallet from 0 (retail) to 1 (institution).

    `sample_role` is the wallet's split: 'train', 'test', or 'unreviewed' if its labels are
    missing or conflicting.
    """
    kind = col("reviewed_kind")
    role = col("sample_role")
    sample_role = (
        when(kind.isNull(), "unreviewed")
        .when(substring("wallet_address", -1, 1).isin(*TEST_SPLIT_SUFFIXES), "test")
        .otherwise("train")
    )
    wallets = materialize(
        _build_behaviour_features(transfers, opening_balances)
        .join(_get_consensus_labels(labels), "wallet_address", "left")
        .withColumn("sample_role", sample_role)
    )
    score = fit_score_column(wallets.filter(role == "train"), kind == INSTITUTION)
    scores = wallets.select(
        "wallet_address", kind, role, score.alias("score")
    ).withColumn(
        "predicted_kind", when(col("score") >= 0.5, INSTITUTION).otherwise(RETAIL)
    )
    auc = area_under_roc(scores.filter(role == "test"), kind == INSTITUTION)
    log.info("wallet kinds: the area under the ROC curve on test wallets is %s", auc)
    return Prediction(scores, auc)


def _get_consensus_labels(labels: DataFrame) -> DataFrame:
    """Return each labelled wallet's kind, or null if its labels conflict."""
    return (
        labels.filter(col("kind").isin(INSTITUTION, RETAIL))
        .groupBy(lower("address").alias("wallet_address"))
        .agg(when(F.min("kind") == F.max("kind"), F.min("kind")).alias("reviewed_kind"))
    )


def _build_behaviour_features(
    transfers: DataFrame, opening_balances: DataFrame
) -> DataFrame:
    """Build per-wallet features from log-scaled transfer counts, amounts and starting balances."""
    log_amount = log1p(F.abs("amount"))
    is_sender = col("is_sender")
    features = [
        log1p(count_if(is_sender)),
        log1p(count_if(~is_sender)),
        avg(log_amount),
        F.min(log_amount),
        F.max(log_amount),
        avg(when(is_sender, log_amount)),
        bool_or(is_sender),
        bool_or(col("transfer_type") != "transfer"),
        log1p(greatest(F.max("starting_balance"), lit(0))),
        count("starting_balance") > 0,
    ]
    return (
        union_all_by_name(
            nonzero_wallet_legs(transfers), starting_balances(opening_balances)
        )
        .groupBy("wallet_address")
        .agg(feature_array(features), count("amount").alias("legs"))
        .filter("legs > 0")
        .drop("legs")
    )
