"""Test each query against its reference SQL on sample, edge-case and empty ledgers."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_ledger import write_edge_case_ledger
from tests.support import START, assert_same_rows, run_sql, write_ledger
from tokenledger.operators import skew
from tokenledger.plans.catalog import QUERIES

# These queries have no single correct result to compare against, so they are tested separately.
QUERIES_WITHOUT_SQL = {
    "approx_active_wallets",
    "approx_concentration",
    "approx_heavy_senders",
    "approx_transfer_size_quantiles",
    "classify_wallet_kind",
    "forecast_daily_transfers",
    "narrative_report",
    "predict_wallet_return",
    "segment_wallets",
    "transfer_anomaly_scores",
    "wallet_communities",
    "weekly_compliance_report",
}


def get_reference_sql(name: str) -> str:
    return getattr(
        importlib.import_module(f"{QUERIES[name].__module__}_sql"), name.upper()
    )


class SqlParityBase:
    """Base class for SQL parity tests. Subclasses provide a `ledger` fixture of (session, input directory)."""

    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, ledger):
        """Submit the class's selected queries concurrently, since running them serially leaves most cores idle."""
        query_names = [
            item.callspec.params["name"]
            for item in request.session.items
            if item.cls is request.cls
        ]
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(lambda name: QUERIES[name](*ledger).toArrow(), name)
            for name in query_names
        }
        pool.shutdown(cancel_futures=True)

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
    )
    def test_query_matches_reference_sql(self, ledger, results, name):
        _, input_dir = ledger
        assert_same_rows(
            results[name].result(), run_sql(input_dir, get_reference_sql(name))
        )


class TestSampleLedger(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def ledger(cls, spark, data_root):
        return spark, str(data_root / "sf0.01")


class TestAwkwardLedger(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def ledger(cls, cluster_like, tmp_path_factory):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(skew, "HOT_KEY_ROWS", 5)
            yield cluster_like, write_edge_case_ledger(
                tmp_path_factory.mktemp("awkward")
            )

    @pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
    def test_query_without_sql_returns_rows(self, results, name):
        assert results[name].result().num_rows > 0


class TestEmptyLedger(SqlParityBase):
    @pytest.fixture(scope="class")
    @classmethod
    def ledger(cls, spark, tmp_path_factory):
        """Create a ledger that is empty except for one block header, which extraction requires."""
        header = {"block_number": 1, "block_timestamp": START}
        return spark, write_ledger(
            tmp_path_factory.mktemp("empty"), chain_blocks=[header]
        )

    @pytest.mark.parametrize("name", sorted(QUERIES_WITHOUT_SQL))
    def test_query_without_sql_returns_fixed_row_count(self, results, name):
        expected_row_counts = {
            "approx_active_wallets": 165,
            "forecast_daily_transfers": 14,
            "narrative_report": 6,
        }
        assert results[name].result().num_rows == expected_row_counts.get(name, 0)
