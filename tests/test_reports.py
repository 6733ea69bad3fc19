"""Tests for serving the dashboard from stored marts and for report text matching its metrics."""

from datetime import date

import pytest

from tests.support import (
    address,
    assert_same_rows,
    index_column_by_key,
    index_rows_by_key,
    collect_records,
    run_sql,
    transfer,
    write_ledger,
)
from tokenledger.config import ZERO_ADDRESS
from tokenledger.jobs import dashboard
from tokenledger.operators.narrative import METRIC_LABEL_RULES, first_fitting
from tokenledger.plans import (
    compliance,
    compliance_sql,
    publishing,
    quality,
    reports,
    supply,
)

A, B, C = address(0xA), address(0xB), address(0xC)

# For each rule set, metric values that trigger each of its labels in order. Omitted metrics are null.
METRIC_CASES = {
    "supply_trend": [
        *({"supply_growth_wow_pct": growth} for growth in (0.5, -0.5, 0.4)),
        {},
    ],
    "usage": [*({"avg_velocity_7d": velocity} for velocity in (0.25, 0.02, 0)), {}],
    "ownership": [
        {"active_holders": 0, "hhi": 0},
        *(
            {"hhi": hhi, "largest_share": share}
            for hhi, share in [(2501, 50), (1500, 38), (1450, 38)]
        ),
        *({"hhi": 200, "largest_share": share} for share in (10, 9)),
    ],
    "inequality": [
        {"active_holders": 1},
        *({"gini_top50": gini} for gini in (0.6, 0.3, 0.29)),
    ],
    "latest_volume": [
        {"avg_volume_7d": 0},
        *({"total_volume": volume, "avg_volume_7d": 100} for volume in (126, 74, 125)),
    ],
    "supply_advice": [
        {},
        *({"supply_date": 1, "minted_7d": 5, "burned_7d": burned} for burned in (6, 5)),
    ],
    "holder_advice": [{"active_holders": 0}, {"top10_share": 50}, {"top10_share": 49}],
    "compliance_advice": [
        {"spike_count": 1, "count_10m": 1},
        {"count_10m": 1},
        {"count_100k": 1},
        {"count_100k": 0},
    ],
}


@pytest.mark.parametrize("reading", METRIC_LABEL_RULES)
def test_metric_values_select_expected_labels(spark, reading):
    metric_names = sorted(
        {
            name
            for cases in METRIC_CASES.values()
            for metrics in cases
            for name in metrics
        }
    )
    rows = [
        {name: float(value) for name, value in metrics.items()}
        for metrics in METRIC_CASES[reading]
    ]
    snapshots_df = spark.createDataFrame(
        rows, ", ".join(f"{name} double" for name in metric_names)
    )
    labels = [
        label
        for (label,) in snapshots_df.select(
            first_fitting(METRIC_LABEL_RULES[reading])
        ).collect()
    ]
    assert labels == list(METRIC_LABEL_RULES[reading].values())


def test_weekly_metrics_match_sql_and_appear_in_summary(spark, data_root):
    input_dir = str(data_root / "sf0.01")
    weekly_report = compliance.weekly_compliance_report(spark, input_dir).toArrow()
    assert_same_rows(
        weekly_report.drop_columns("summary"),
        run_sql(input_dir, compliance_sql.WEEKLY_LARGE_TRANSFERS),
    )
    assert any(week["spike_count"] for week in collect_records(weekly_report))
    for week in collect_records(weekly_report):
        assert f", {week['count_100k']} " in week["summary"]
        assert all(
            day in week["summary"]
            for day in (week["spike_dates"] or "No spike").split("|")
        )


def test_dashboard_and_report_read_only_from_marts(spark, warehouse, tmp_path):
    rows = [transfer(A, B, 100_000, day) for day in (*range(0, 40, 2), *[40] * 9)]
    input_dir = write_ledger(
        tmp_path / "input",
        decoded_transfers=rows,
        wallet_labels=[{"address": B, "label": "Pool"}],
    )
    with pytest.raises(FileNotFoundError, match="wallet_dimension"):
        dashboard.serve_figures(warehouse)
    publishing.publish_marts(spark, input_dir, warehouse=warehouse)

    missing_dir = str(tmp_path / "nothing")
    metrics_df = publishing.serve_dashboard(spark, missing_dir, warehouse=warehouse)
    assert not any(
        "decoded_transfers" in path or "wallet_labels" in path
        for path in metrics_df.inputFiles()
    )
    assert index_column_by_key(
        dashboard.serve_panel(warehouse, "top_holder_names"), "display_name", "balance"
    ) == {"Pool": 2_900_000}
    sections = index_column_by_key(
        reports.narrative_report(spark, missing_dir, warehouse=warehouse),
        "heading",
        "body",
    )
    assert sections == index_column_by_key(
        reports.narrative_report(spark, input_dir), "heading", "body"
    )
    assert (
        "6 more than in the week before. A spike was flagged on 2025-11-10."
        in sections["Compliance"]
    )


def test_invalid_kinds_issuance_and_label_candidates_match_expected_values(
    spark, tmp_path
):
    customers = [address(0x100 + i) for i in range(20)]
    rows = [
        transfer(service, customer, 2) for service in (A, B) for customer in customers
    ]
    rows += [
        transfer(customers[0], A, 3),
        *(transfer(C, customer, 1) for customer in customers[1:]),
    ]
    rows += [
        transfer(ZERO_ADDRESS, B, 100),
        transfer(B, ZERO_ADDRESS, 30),
        transfer(C, ZERO_ADDRESS, 5, day=31),
    ]
    input_dir = write_ledger(
        tmp_path,
        decoded_transfers=rows,
        wallet_labels=[{"address": B, "label": "Treasury"}],
        wallet_kinds=[
            {"address": A, "kind": kind}
            for kind in ("robot", "robot", "Retail", "retail", None)
        ],
    )
    assert index_column_by_key(
        quality.check_accepted_values(spark, input_dir), "bad_value", "row_count"
    ) == {
        "robot": 2,
        "Retail": 1,
    }
    assert index_rows_by_key(
        supply.issuance_by_wallet(spark, input_dir), "month_start", "wallet_address"
    ) == {
        (date(2025, 10, 1), B): {
            "minted": 100,
            "burned": 30,
            "net_issued": 70,
            "wallet_label": "Treasury",
        },
        (date(2025, 11, 1), C): {
            "minted": 0,
            "burned": 5,
            "net_issued": -5,
            "wallet_label": "Unknown",
        },
    }
    assert index_rows_by_key(
        compliance.label_candidates(spark, input_dir), "wallet_address"
    ) == {
        A: {
            "counterparty_count": 20,
            "payer_count": 1,
            "payee_count": 20,
            "tx_count": 21,
            "sent": 40,
            "received": 3,
        }
    }
