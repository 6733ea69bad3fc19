"""Tests for scratch tables, keyed tables and the warehouse."""

from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tests.support import (
    START,
    address,
    index_column_by_key,
    frame,
    collect_records,
    transfer,
)
from tokenledger.plans.ledger import Ledger
from tokenledger.sources import scratch
from tokenledger.sources.batch_log import BatchLog
from tokenledger.sources.datasets import write_dataset
from tokenledger.sources.keyed_table import KeyedTable
from tokenledger.sources.schemas import DECODED_TRANSFERS
from tokenledger.sources.warehouse import DATE_COLUMN, Warehouse

A, B = address(0xA), address(0xB)


def test_scratch_table_uses_checkpoint_dir_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    (tmp_path / "bystander").write_text("")
    with scratch.materialized(spark.range(3)) as df:
        assert df.count() == 3
        assert all(str(tmp_path) in path for path in df.inputFiles())
    assert [path.name for path in tmp_path.rglob("*") if path.is_file()] == [
        "bystander"
    ]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(
            SimpleNamespace(conf={}, sparkContext=spark_context), "scratch"
        )


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL("id long, value int"),
        ["id"],
        max_batches=2,
    )
    assert not table.exists() and table.read().isEmpty()

    expected = {}
    for version, (first_id, last_id, deleted_id) in enumerate(
        [(0, 4, 9), (2, 6, 3), (3, 4, 4), (0, 0, 0), (4, 7, 5)]
    ):
        updates_df = spark.range(first_id, last_id + 1).withColumn(
            "value", lit(version)
        )
        for _ in range(2):
            table.upsert(updates_df, version, is_deleted=col("id") == deleted_id)
        expected |= dict.fromkeys(range(first_id, last_id + 1), version)
        expected.pop(deleted_id, None)
        assert index_column_by_key(table.read(), "id", "value") == expected

    table.replace(spark.range(1).withColumn("value", lit(-1)))
    assert index_column_by_key(table.read(), "id", "value") == {0: -1}


def test_keyed_table_cleans_up_only_its_own_snapshots(spark, tmp_path):
    df = spark.range(1)
    previous_run, current_run = (
        KeyedTable(spark, str(tmp_path), df.schema, ["id"]) for _ in range(2)
    )
    for table in (previous_run, current_run, current_run, current_run):
        table.replace(df)
    assert sorted(
        int(path.name[:12]) for path in tmp_path.iterdir() if path.is_dir()
    ) == [0, 2, 3]


def test_failed_keyed_table_write_is_not_visible_to_readers(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL("id long"), ["id"])
    table.replace(spark.range(2))
    with pytest.raises(Exception, match="executor lost"):
        table.replace(
            spark.range(50).selectExpr(
                "if(id < 49, id, raise_error('executor lost')) AS id"
            )
        )
    table.upsert(spark.range(2, 3))
    assert sorted(row["id"] for row in collect_records(table.read())) == [0, 1, 2]


def test_failed_write_or_validation_preserves_previous_table(spark, warehouse):
    def fail_validation(df):
        raise ValueError("not what was sent")

    for row_count in (1, 2, 3):
        warehouse.replace_table("numbers", spark.range(row_count))
        with pytest.raises(Exception, match="executor lost"):
            warehouse.replace_table(
                "numbers",
                spark.range(9).filter("id < 8 OR raise_error('executor lost')"),
            )
        with pytest.raises(ValueError, match="not what was sent"):
            warehouse.replace_table("numbers", spark.range(9), verify=fail_validation)
        assert warehouse.read("numbers").count() == row_count
    spark.sql(f"DROP TABLE {warehouse.name('numbers')}")
    assert warehouse.restore("numbers") and warehouse.read("numbers").count() == 3


def test_batch_log_compacts_directories_and_appends_idempotently(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL("id long"))
    for batch_id in (*range(8), 7, *range(8, 34), 33):
        log.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    assert sorted(row["id"] for row in collect_records(log.read())) == list(range(34))
    assert sum(path.is_dir() for path in tmp_path.iterdir()) == 6


def test_default_database_is_stable_and_distinct_per_query(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    assert (
        ledger.target(None, "publish")
        == ledger.target(None, "publish")
        != ledger.target(None, "merge")
    )


def test_replace_dates_adds_overwrites_and_clears_partitions(spark, warehouse):
    initial_df = frame(
        spark, "decoded_transfers", [transfer(A, B, day, day) for day in (0, 1, 2)]
    )
    warehouse.replace_table("moves", initial_df, [DATE_COLUMN])
    dates = [START.date() + timedelta(day) for day in range(4)]
    replacements_df = frame(
        spark, "decoded_transfers", [transfer(A, B, 20, 2), transfer(A, B, 30, 3)]
    )
    warehouse.replace_dates("moves", dates[1:], replacements_df)
    assert index_column_by_key(warehouse.read("moves"), DATE_COLUMN, "amount") == {
        dates[0]: 0,
        dates[2]: 20,
        dates[3]: 30,
    }


def test_attached_files_are_read_only(spark, warehouse, tmp_path):
    rows = [transfer(A, B, 1)]
    path = str(tmp_path / "theirs")
    external_df = write_dataset(
        frame(spark, "decoded_transfers", rows), path, [DATE_COLUMN]
    )
    assert collect_records(warehouse.attach("moves", path, DECODED_TRANSFERS)) == rows
    with pytest.raises(ValueError, match="attached"):
        warehouse.replace_dates("moves", [START.date()], external_df)
    assert warehouse.replace_table("moves", frame(spark, "decoded_transfers")).isEmpty()
    assert collect_records(spark.read.parquet(path)) == rows


def test_attach_does_not_drop_managed_table(spark, warehouse, tmp_path):
    spark.range(3).write.saveAsTable(warehouse.name("managed"))
    with pytest.raises(ValueError, match="delete"):
        warehouse.attach("managed", str(tmp_path), DECODED_TRANSFERS)
    assert warehouse.read("managed").count() == 3


def test_warehouse_reopens_by_database_name(spark, warehouse):
    assert Warehouse.open(spark, warehouse.database) == warehouse
    with pytest.raises(ValueError):
        Warehouse.open(spark, "no`such; name")
