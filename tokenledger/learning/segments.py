"""Segment wallets by usage."""

import logging
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_position, col, count, expr, lit

from tokenledger.operators.adoption import nonzero_wallet_legs
from tokenledger.sources.scratch import materialize, materialized
from tokenledger.together import run_concurrently

log = logging.getLogger(__name__)

# Clustering features, as SQL aggregates over a wallet's transfer legs.
FEATURES = {
    "ln_sent_count": "log1p(count_if(is_sender))",
    "ln_received_count": "log1p(count_if(NOT is_sender))",
    "ln_sent_amount": "log1p(sum(abs(sent)))",
    "ln_received_amount": "log1p(sum(abs(received)))",
}

# K-means has converged once the centroids move by less than this.
_TOLERANCE = 1e-4
_MAX_ITERATIONS = 1_000


def segment_wallets(
    transfers: DataFrame, segments: int = 5, restarts: int = 4
) -> DataFrame:
    """Cluster wallets with k-means by how often and how much they send and receive.

    Keeps the lowest-cost model of `restarts` runs, since one run can converge to a poor local optimum.
    Segments are numbered from 0 in ascending order of usage, so their IDs are comparable between runs.
    """
    wallet_features = materialize(
        nonzero_wallet_legs(transfers)
        .groupBy("wallet_address")
        .agg(*(expr(feature).alias(name) for name, feature in FEATURES.items()))
    )
    # Collapse wallets with identical features, common after an airdrop, into one weighted point.
    with materialized(
        wallet_features.groupBy(*FEATURES).agg(count("*").alias("wallets"))
    ) as points:
        if (num_points := points.count()) < 2:
            return wallet_features.withColumn("segment", lit(0))
        kmeans = KMeans(
            k=min(segments, num_points),
            weightCol="wallets",
            maxIter=_MAX_ITERATIONS,
            tol=_TOLERANCE,
        )
        fit_tasks = [
            partial(kmeans.fit, _assemble_features(points), {kmeans.seed: seed})
            for seed in range(restarts)
        ]
        model = min(
            run_concurrently(wallet_features.sparkSession, *fit_tasks),
            key=lambda m: m.summary.trainingCost,
        )
    if model.summary.numIter >= _MAX_ITERATIONS:
        log.warning(
            "wallet segments had not settled after %d iterations", _MAX_ITERATIONS
        )

    usage = [centroid.sum() for centroid in model.clusterCenters()]
    clusters_by_usage = sorted(range(len(usage)), key=usage.__getitem__)
    segment = array_position(lit(clusters_by_usage), col("prediction")) - 1
    return model.transform(_assemble_features(wallet_features)).select(
        *wallet_features.columns, segment.cast("int").alias("segment")
    )


def _assemble_features(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(array(*FEATURES)))
