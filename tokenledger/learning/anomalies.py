"""Score how anomalous each transfer is for its sender, to prioritize compliance review.

Each transfer is compared with leave-one-out statistics of its sender's transfers, so it cannot bias
its own baseline. The statistics are smoothed with a neutral prior worth a few transfers, so that a
short history does not cause false positives.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    get,
    greatest,
    lit,
    log1p,
    struct,
    when,
)

from tokenledger.functions.amounts import ratio, total
from tokenledger.functions.dates import utc_hour
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.labels import UNKNOWN_LABEL, label_counterparties
from tokenledger.operators.skew import salted_join
from tokenledger.operators.staging import legs
from tokenledger.operators.wallets import starting_balances
from tokenledger.sources.scratch import materialize

# Weight of each component score (from 0 to 1) in `anomaly_score`.
WEIGHTS = {
    "size": 0.45,
    "timing": 0.15,
    "counterparty": 0.25,
    "drain": 0.1,
    "dust": 0.05,
}

# The smoothing prior: its pseudo-count of transfers, and its variance of log amounts.
_PRIOR_TRANSFER_COUNT = 3
_PRIOR_VARIANCE = 2.0

_TIME_BUCKETS_PER_DAY = 6


def transfer_anomaly_scores(
    transfers: DataFrame, opening: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return each distinct transfer with an `anomaly_score` from 0 to 1, five components and a `main_reason`.

    - `size_score`: how far the amount is above the sender's typical amounts
    - `timing_score`: how rarely the sender is active in that four-hour bucket of the day
    - `counterparty_score`: how new the receiver is to a sender that mostly pays repeat receivers;
      halved if the receiver is a labeled service
    - `drain_score`: the amount as a share of the sender's lifetime funds
    - `dust_score`: how far the amount is below the sender's typical amounts, as with zero or test
      payments. These are valid and put no funds at risk, so this component has the lowest weight.

    Transfers are deduplicated first, so each is scored and counted in its sender's statistics once.
    """
    deduplicated = materialize(transfers.distinct()).withColumns(
        {
            "size": log1p(F.abs("amount")),
            "watch": (utc_hour("block_timestamp") * _TIME_BUCKETS_PER_DAY / 24).cast(
                "int"
            ),
        }
    )
    pair_keys = ["from_address", "to_address"]
    pair_counts = materialize(
        deduplicated.groupBy(*pair_keys).agg(count("*").alias("pair_sends"))
    )
    pair_stats = salted_join(
        pair_counts,
        _aggregate_sender_stats(deduplicated, pair_counts, opening),
        ["from_address"],
    )
    enriched = label_counterparties(
        salted_join(deduplicated, pair_stats, pair_keys), labels
    )

    components = {
        "size": _size_score(direction=1),
        "timing": _timing_score(),
        "counterparty": _counterparty_score(),
        "drain": _drain_score(),
        "dust": _size_score(direction=-1),
    }
    weighted = {name: weight * col(f"{name}_score") for name, weight in WEIGHTS.items()}
    top_component = greatest(
        *(
            struct(score.alias("part"), lit(name).alias("name"))
            for name, score in weighted.items()
        )
    )
    return enriched.select(
        "transfer_id",
        "tx_hash",
        "log_index",
        "block_timestamp",
        *pair_keys,
        "from_label",
        "to_label",
        "amount",
        *(score.alias(f"{name}_score") for name, score in components.items()),
    ).withColumns(
        {"anomaly_score": sum(weighted.values()), "main_reason": top_component["name"]}
    )


def _aggregate_sender_stats(
    transfers: DataFrame, pair_counts: DataFrame, opening: DataFrame
) -> DataFrame:
    """Aggregate per-sender sums and counts from which leave-one-out statistics can be derived."""
    is_sender = col("is_sender")
    sent_log_amount = when(is_sender, col("size"))
    bucket_counts = (
        count_if(is_sender & (col("watch") == n)) for n in range(_TIME_BUCKETS_PER_DAY)
    )
    sender_pairs = pair_counts.selectExpr(
        "from_address AS wallet_address", "pair_sends"
    )
    return (
        union_all_by_name(legs(transfers), sender_pairs, starting_balances(opening))
        .groupBy(col("wallet_address").alias("from_address"))
        .agg(
            (count_if(is_sender) - 1).alias("other_sends"),
            F.sum(sent_log_amount).alias("size_sum"),
            F.sum(sent_log_amount * sent_log_amount).alias("size_squares"),
            array(*bucket_counts).alias("watch_sends"),
            count("pair_sends").alias("receivers"),
            (greatest(F.max("starting_balance"), lit(0)) + total("received")).alias(
                "funds"
            ),
        )
        .filter("other_sends >= 0")
    )


def _size_score(direction: int) -> Column:
    """Score the log amount's deviation above (`direction` 1) or below (-1) the sender's mean.

    The score is 0.5 at three standard deviations, and the deviation is widened for short histories.
    """
    log_amount = col("size")
    n_other = col("other_sends")
    mean = coalesce(ratio(col("size_sum") - log_amount, n_other), log_amount)
    sum_sq_dev = greatest(
        col("size_squares") - log_amount * log_amount - n_other * mean * mean, lit(0.0)
    )
    variance = (sum_sq_dev + _PRIOR_TRANSFER_COUNT * _PRIOR_VARIANCE) / (
        n_other + _PRIOR_TRANSFER_COUNT
    )
    z_squared = (
        F.pow(greatest(direction * (log_amount - mean), lit(0.0)), 2)
        / variance
        * n_other
        / (n_other + 1)
    )
    return z_squared / (z_squared + 3**2)


def _timing_score() -> Column:
    """Score how far the sender's activity in this time bucket falls below a uniform daily distribution."""
    other_sends_in_bucket = get("watch_sends", col("watch")) - 1
    ratio_to_uniform = (
        other_sends_in_bucket * _TIME_BUCKETS_PER_DAY
        + _PRIOR_TRANSFER_COUNT * _TIME_BUCKETS_PER_DAY
    ) / (col("other_sends") + _PRIOR_TRANSFER_COUNT * _TIME_BUCKETS_PER_DAY)
    return greatest(1 - ratio_to_uniform, lit(0.0))


def _counterparty_score() -> Column:
    repeat_sends = col("other_sends") + 1 - col("receivers")
    repeat_rate = repeat_sends / (col("other_sends") + _PRIOR_TRANSFER_COUNT)
    label_weight = when(col("to_label") == UNKNOWN_LABEL, 1.0).otherwise(0.5)
    return repeat_rate * label_weight / col("pair_sends")


def _drain_score() -> Column:
    """Score the amount as a share of the sender's lifetime funds. Mints spend no funds, so they score 0."""
    amount = when(~col("is_mint"), F.abs("amount"))
    return coalesce(ratio(amount, greatest("funds", amount)), lit(0.0))
