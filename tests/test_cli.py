"""Tests for the CLI and the settings file."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import address, collect_records, transfer, write_ledger
from tokenledger import cli
from tokenledger.config import ZERO_ADDRESS, FetchLimits, Period, Settings, TokenSpec
from tokenledger.plans.catalog import QUERIES

A, B = address(0xA), address(0xB)


def test_lists_every_query_with_description(capsys):
    assert cli.main(["list"]) == 0
    lines = [
        line.split(maxsplit=1)
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("  ")
    ]
    assert [name for name, _ in lines] == list(QUERIES)


def test_runs_query_with_settings_file(spark, tmp_path):
    folder = write_ledger(
        tmp_path / "input", decoded_transfers=[transfer(ZERO_ADDRESS, A, 5)]
    )
    settings_path = tmp_path / "token.toml"
    output_path = str(tmp_path / "output")
    settings_path.write_text("[token]\nopening_supply = 0.1\n")
    options = [
        "--data",
        folder,
        "--settings",
        str(settings_path),
        "--output",
        output_path,
    ]
    assert cli.main(["run", "running_supply", *options]) == 0
    assert [
        row["running_total_supply"]
        for row in collect_records(spark.read.parquet(output_path))
    ] == [Decimal("5.1")]


@pytest.mark.parametrize("option", ["--interval", "--database", "--location"])
def test_rejects_inapplicable_option(option):
    with pytest.raises(SystemExit, match="--"):
        cli.main(["run", "gini", "--data", "anywhere", option, "anything"])


def test_settings_file_overrides_only_specified_keys(tmp_path):
    path = tmp_path / "settings.toml"
    path.write_text("[period]\nend = 2026-06-01\n[fetch]\npage_size = 50\n")
    expected = Settings(
        period=Period(end=date(2026, 6, 1)), fetch=FetchLimits(page_size=50)
    )
    assert Settings.from_toml(path) == expected
    path.write_text("[tokn]\ndecimals = 2\n")
    with pytest.raises(ValueError, match="tokn"):
        Settings.from_toml(path)


@pytest.mark.parametrize(
    ("kind", "values"),
    [
        (TokenSpec, {"decimals": 19}),
        (Period, {"end": date(2025, 10, 1)}),
        (FetchLimits, {"min_blocks": 0}),
    ],
)
def test_rejects_invalid_settings(kind, values):
    with pytest.raises(ValueError):
        kind(**values)
