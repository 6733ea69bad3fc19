"""Test corpus queries that have a SQL equivalent against that SQL run in DuckDB."""

import duckdb
import pytest

from tests.support import assert_same_rows
from tokenledger.llm import queries, queries_sql


@pytest.mark.parametrize(
    "name", [name.lower() for name in vars(queries_sql) if name.isupper()]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = str(data_root / "sf0.01")
    with duckdb.connect() as connection:
        for table in ("documents", "labels", "benchmark", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
