"""Test data builders and result comparison helpers. All addresses and hashes are synthetic."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from itertools import count
from operator import itemgetter
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tokenledger.config import DEFAULTS, ZERO_ADDRESS
from tokenledger.operators.staging import stage_transfers
from tokenledger.sources.schemas import TABLES

START = datetime(2025, 10, 1, tzinfo=UTC)
FIRST_BLOCK = 2_147_000_000

_serial_numbers = count(1)


def address(number: int) -> str:
    """Return a valid address that sorts in the same order as `number`."""
    return f"0x{number:040x}"


def transfer(
    sender: str, receiver: str, amount, day: int = 0, second: float = 0, **overrides
) -> dict:
    """Build a decoded transfer with a unique hash, `day` days and `second` seconds after `START`."""
    elapsed = timedelta(days=day, seconds=second)
    return {
        "block_number": FIRST_BLOCK + int(elapsed.total_seconds()),
        "block_timestamp": START + elapsed,
        "transfer_date": (START + elapsed).date(),
        "tx_hash": f"0x{next(_serial_numbers):064x}",
        "log_index": 0,
        "from_address": sender,
        "to_address": receiver,
        "amount": Decimal(amount),
        "is_mint": sender == ZERO_ADDRESS,
        "is_burn": receiver == ZERO_ADDRESS,
    } | overrides


def make_refetch(row: dict, fetch_id: int, hour: int = 0, **overrides) -> dict:
    """Build a refetched version of a transfer, fetched `hour` hours after a fixed base time."""
    fetched_at = START + timedelta(days=200, hours=hour)
    return (
        row
        | {"fetch_id": fetch_id, "fetched_at": fetched_at, "is_removed": False}
        | overrides
    )


def raw_log(row: dict, **overrides) -> dict:
    """Build the raw log that decodes to the given transfer."""
    address_topics = [
        "0x" + row[column][2:].rjust(64, "0")
        for column in ("from_address", "to_address")
    ]
    return {
        "address": DEFAULTS.token.contract,
        "topics": [DEFAULTS.token.transfer_topic, *address_topics],
        "data": f"0x{int(row['amount'] * 10**6):064x}",
        "block_number": hex(row["block_number"]),
        "block_hash": f"0x{row['block_number']:064x}",
        "time_stamp": hex(int(row["block_timestamp"].timestamp())),
        "gas_price": "0x3b9aca00",
        "gas_used": "0xc350",
        "log_index": hex(row["log_index"]),
        "transaction_hash": row["tx_hash"],
        "transaction_index": "0x",
    } | overrides


def make_arrow_table(table: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table]))


def frame(spark: SparkSession, table: str, rows: Iterable[Mapping] = ()) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table, rows), TABLES[table])


def create_staged_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return stage_transfers(frame(spark, "decoded_transfers", rows))


def write_ledger(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every input table to `folder` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in TABLES:
        pq.write_table(
            make_arrow_table(table, tables.get(table, ())), folder / f"{table}.parquet"
        )
    return str(folder)


def run_sql(folder: Path | str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in an input folder."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return connection.sql(query).to_arrow_table()


def measured(df: DataFrame, metric: str, node_prefix: str = "") -> int:
    """Execute `df` and sum a SQL metric over the physical plan nodes whose name starts with `node_prefix`."""
    df.collect()
    total = 0
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name.startswith(node_prefix) and node.metrics().contains(metric):
            total += node.metrics().apply(metric).value()
    return total


def corrupt_data_pages(file: Path) -> None:
    """Overwrite a Parquet file's data pages so row reads fail, leaving the footer and Bloom filters intact."""
    metadata = pq.read_metadata(file)
    row_groups = [metadata.row_group(i) for i in range(metadata.num_row_groups)]
    size = sum(
        group.column(i).total_compressed_size
        for group in row_groups
        for i in range(group.num_columns)
    )
    with file.open("r+b") as stream:
        stream.seek(len(b"PAR1"))
        stream.write(b"\xff" * size)
    file.with_name(f".{file.name}.crc").unlink(missing_ok=True)


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, with timestamps in UTC."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def index_rows_by_key(result: DataFrame | pa.Table, *keys: str) -> dict:
    """Map each row's key to its non-key columns. Keys must be unique; composite keys become tuples."""
    rows = collect_records(result)
    rows_by_key = {
        itemgetter(*keys)(row): {c: v for c, v in row.items() if c not in keys}
        for row in rows
    }
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def index_column_by_key(result: DataFrame | pa.Table, key: str, value: str) -> dict:
    """Map the `key` column to the `value` column. Keys must be unique."""
    return {
        row_key: row[value] for row_key, row in index_rows_by_key(result, key).items()
    }


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row.values(), expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def _sorted_rows(table: pa.Table) -> list[dict]:
    sort_columns = [
        field.name for field in table.schema if not pa.types.is_floating(field.type)
    ]
    return sorted(
        table.to_pylist(),
        key=lambda row: [(row[c] is None, row[c]) for c in sort_columns],
    )


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
