"""Test model accuracy on held-out data and guard against data leakage."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, lit

from tests.awkward_ledger import (
    generate_labels,
    generate_opening_balances,
    generate_transfers,
)
from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    frame,
    collect_records,
    create_staged_df,
    transfer,
)
from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.learning import (
    anomalies,
    forecast,
    segments,
    wallet_kind,
    wallet_return,
)
from tokenledger.plans.ledger import Ledger

PERIOD = DEFAULTS.period


@pytest.fixture(params=["sf0.01", "sf0.1"])
def ledger(spark, data_root, request):
    return Ledger(spark, str(data_root / request.param))


@pytest.fixture
def small_ledger(spark, data_root):
    return Ledger(spark, str(data_root / "sf0.001"))


def reference_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def collect_wallets(transfers_df) -> set[str]:
    pairs = collect_records(transfers_df.select("from_address", "to_address"))
    return {wallet for pair in pairs for wallet in pair.values()} - {ZERO_ADDRESS}


def test_classifier_separates_institutions_from_retail(ledger):
    kinds_df = ledger.read("wallet_kinds")
    prediction = wallet_kind.classify_wallet_kind(
        ledger.transfers(), ledger.opening(), kinds_df
    )
    wallets = prediction.scores.toArrow().to_pandas()
    assert sorted(wallets.wallet_address) == sorted(collect_wallets(ledger.transfers()))
    assert wallets.score.between(0, 1).all()
    assert ((wallets.predicted_kind == "institution") == (wallets.score >= 0.5)).all()
    held_out = wallets[wallets.sample_role == "test"]
    auc = reference_auc(held_out.score, held_out.reviewed_kind == "institution")
    assert auc >= 0.8 and prediction.auc == pytest.approx(auc, abs=0.01)


def test_held_out_labels_do_not_leak_into_scores(small_ledger):
    kinds_df = small_ledger.read("wallet_kinds")
    relabeled_df = kinds_df.withColumn(
        "kind", expr("if(address RLIKE '[0-4]$', 'institution', kind)")
    )
    baseline_scores_df, relabeled_scores_df = (
        wallet_kind.classify_wallet_kind(
            small_ledger.transfers(), small_ledger.opening(), labels_df
        ).scores
        for labels_df in (kinds_df, relabeled_df)
    )
    expected = index_column_by_key(baseline_scores_df, "wallet_address", "score")
    assert index_column_by_key(
        relabeled_scores_df, "wallet_address", "score"
    ) == pytest.approx(expected)


def test_conflicting_and_invalid_labels_are_ignored(spark):
    labels = [
        *[
            ("0xa5", "retail"),
            ("0xA5", "retail"),
            ("0xa5", None),
            ("0xa4", "institution"),
        ],
        *[
            ("0xa6", "retail"),
            ("0xA6", "institution"),
            ("0xa7", "robot"),
            ("0xabsent", "retail"),
        ],
    ]
    kinds_df = frame(
        spark,
        "wallet_kinds",
        [{"address": wallet, "kind": kind} for wallet, kind in labels],
    )
    transfers_df = create_staged_df(
        spark, [transfer("0xa4", "0xa5", 1), transfer("0xa6", "0xa7", -1)]
    )
    prediction = wallet_kind.classify_wallet_kind(
        transfers_df, frame(spark, "opening_balances"), kinds_df
    )
    roles = index_column_by_key(prediction.scores, "wallet_address", "sample_role")
    assert roles == {
        "0xa4": "test",
        "0xa5": "train",
        "0xa6": "unreviewed",
        "0xa7": "unreviewed",
    }
    assert prediction.auc is None


def test_predicts_returning_wallets(ledger):
    transfers_df = ledger.transfers()
    prediction = wallet_return.predict_wallet_return(transfers_df, PERIOD)
    wallets = prediction.scores.toArrow().to_pandas()
    known_wallets = collect_wallets(transfers_df.where("transfer_date < '2026-02-13'"))
    recent_wallets = collect_wallets(
        transfers_df.where("transfer_date BETWEEN '2026-02-13' AND '2026-03-14'")
    )
    assert dict(zip(wallets.wallet_address, wallets.has_returned)) == {
        w: w in recent_wallets for w in known_wallets
    }
    assert wallets.score.between(0, 1).all()
    auc = reference_auc(wallets.score, wallets.has_returned)
    assert auc >= 0.8 and prediction.auc == pytest.approx(auc, abs=0.01)


def test_evaluation_window_does_not_leak_into_scores(small_ledger):
    transfers_df = small_ledger.transfers()
    with_future, without_future = (
        index_column_by_key(
            wallet_return.predict_wallet_return(df, PERIOD).scores,
            "wallet_address",
            "score",
        )
        for df in (transfers_df, transfers_df.where("transfer_date < '2026-02-13'"))
    )
    assert with_future == pytest.approx(without_future)


def test_segments_converge_with_lower_inertia_than_quantile_bins(ledger):
    wallets = segments.segment_wallets(ledger.transfers()).toArrow().to_pandas()
    points = wallets[list(segments.FEATURES)]
    centroids = points.groupby(wallets.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)

    assert (
        list(centroids.index) == [0, 1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert (distances.argmin(axis=1) == wallets.segment).mean() >= 0.95
    quantile_bins = np.array_split(points.to_numpy()[points.sum(axis=1).argsort()], 5)
    inertia = distances[np.arange(len(points)), wallets.segment].sum()
    assert inertia <= sum(
        ((bin_points - bin_points.mean(axis=0)) ** 2).sum()
        for bin_points in quantile_bins
    )


def test_segmentation_handles_fewer_distinct_points_than_clusters(spark):
    rows = [
        transfer("a", "x", -3),
        transfer("b", "y", 3, tx_hash=None),
        transfer("c", "c", 100),
    ]
    wallets = segments.segment_wallets(create_staged_df(spark, rows)).toArrow()
    segment = index_column_by_key(wallets, "wallet_address", "segment")
    assert segment["a"] == segment["b"] != segment["x"] == segment["y"] < segment["c"]
    assert index_column_by_key(
        wallets, "wallet_address", "ln_sent_amount"
    ) == pytest.approx(
        {"a": np.log(4), "b": np.log(4), "c": np.log(101), "x": 0, "y": 0}
    )


def test_single_outlier_does_not_collapse_airdrop_segments(spark):
    rows = [
        transfer("issuer", address(n + 1), Decimal(10_000 + n) / 100)
        for n in range(200)
    ]
    wallets_df = segments.segment_wallets(create_staged_df(spark, rows))
    assert set(
        index_column_by_key(wallets_df, "wallet_address", "segment").values()
    ) == {0, 1, 2, 3, 4}


def test_age_feature_is_uncapped_and_zero_for_missing_timestamps(spark):
    activity_dates = {
        "old": date(2024, 1, 1),
        "older": date(2020, 1, 1),
        "undated": date(1970, 1, 1),
    }
    daily_df = spark.createDataFrame(
        activity_dates.items(), "wallet_address string, transfer_date date"
    )
    daily_df = daily_df.withColumns(
        dict.fromkeys(["sends", "legs", "log_sizes"], lit(1))
    )
    features = index_column_by_key(
        wallet_return._build_examples_as_of(daily_df, PERIOD.end, timedelta(30)),
        "wallet_address",
        "features",
    )
    expected_ages = {
        wallet: (PERIOD.end - day).days for wallet, day in activity_dates.items()
    } | {"undated": 0}
    assert {
        wallet: np.expm1(values[0]) for wallet, values in features.items()
    } == pytest.approx(expected_ages)


def test_forecast_uses_oldest_history(spark):
    rows = [transfer("a", "b", 1, day) for day in range(-400, -380) for _ in range(3)]
    forecasts = collect_records(
        forecast.forecast_daily_transfers(create_staged_df(spark, rows), PERIOD)
    )
    assert [row["forecast_count"] for row in forecasts] == pytest.approx([3] * 14)


def test_forecast_beats_flat_baseline(ledger):
    forecasts = (
        forecast.forecast_daily_transfers(ledger.transfers(), PERIOD)
        .toArrow()
        .to_pandas()
    )
    assert sorted(forecasts.transfer_date) == [
        date(2026, 3, day) for day in range(1, 15)
    ]
    february_count = (
        ledger.transfers()
        .where("transfer_date BETWEEN '2026-02-01' AND '2026-02-28'")
        .count()
    )
    assert list(forecasts.baseline_count) == pytest.approx([february_count / 28] * 14)
    mae = (
        forecasts[["forecast_count", "baseline_count"]]
        .sub(forecasts.actual_count, axis=0)
        .abs()
        .mean()
    )
    assert mae.forecast_count <= 0.9 * mae.baseline_count


def test_forecast_ignores_spikes_gaps_and_future_data(spark):
    weekly_pattern = [20, 20, 20, 8, 8, 20, 20]
    counts = {day: weekly_pattern[day % 7] for day in range(151)} | {
        120: 0,
        137: 0,
        145: 900,
        155: 500,
    }
    rows = [
        row for day, n in counts.items() for row in [transfer("a", "b", 1, day)] * n
    ]
    forecasts = collect_records(
        forecast.forecast_daily_transfers(
            create_staged_df(spark, rows), PERIOD
        ).orderBy("transfer_date")
    )
    assert [row["actual_count"] for row in forecasts] == [
        counts.get(day, 0) for day in range(151, 165)
    ]
    assert [row["forecast_count"] for row in forecasts] == pytest.approx(
        [weekly_pattern[d % 7] for d in range(151, 165)]
    )


def test_injected_anomalies_rank_highest_with_expected_reasons(spark):
    rng, payer = random.Random(12), address(0xA)
    suppliers = [address(0xB), address(0xC)]
    rows = [
        transfer(payer, rng.choice(suppliers), rng.randrange(90, 110), day, 36_000)
        for day in range(80)
    ]
    injected = {
        "size": transfer(payer, suppliers[0], 900_000, 81, 36_000),
        "timing": transfer(payer, suppliers[0], 100, 82, 7_200),
        "counterparty": transfer(payer, address(0xD), 100, 83, 36_000),
    }
    scores_df = anomalies.transfer_anomaly_scores(
        create_staged_df(spark, rows + list(injected.values())),
        frame(spark, "opening_balances", [{"address": payer, "balance": 1_000_000}]),
        frame(spark, "wallet_labels"),
    )
    top_df = scores_df.orderBy(desc("anomaly_score")).limit(3)
    assert index_column_by_key(top_df, "main_reason", "tx_hash") == {
        reason: row["tx_hash"] for reason, row in injected.items()
    }


def test_anomaly_scores_are_deduplicated_and_in_range(spark):
    rng = random.Random(13)
    rows = generate_transfers(rng, 300) + [transfer("once", "only", 0)]
    lookups = frame(spark, "opening_balances", generate_opening_balances(rng)), frame(
        spark, "wallet_labels", generate_labels()
    )
    scores, scores_with_duplicates = (
        anomalies.transfer_anomaly_scores(
            create_staged_df(spark, input_rows), *lookups
        ).toArrow()
        for input_rows in (rows, rows + rows[:40] * 2)
    )
    assert_same_rows(scores_with_duplicates, scores)
    score_values = scores.to_pandas().filter(like="_score")
    assert score_values.shape == (len({tuple(row.values()) for row in rows}), 6)
    assert ((score_values >= 0) & (score_values <= 1)).all(axis=None)


def test_zero_amount_transfers_are_not_top_anomalies(spark, data_root):
    ledger = Ledger(spark, str(data_root / "sf0.1"))
    scores_df = anomalies.transfer_anomaly_scores(
        ledger.transfers(), ledger.opening(), ledger.labels()
    )
    amounts = [
        row["amount"]
        for row in collect_records(scores_df.orderBy(desc("anomaly_score")).limit(100))
    ]
    assert all(amounts) and sum(amount >= 100_000 for amount in amounts) > 50
