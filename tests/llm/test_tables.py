"""Test intermediate tables for jobs that share a Spark session."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from threading import Event
from urllib.parse import urlparse

from tokenledger.llm import tables


def test_concurrent_writes_restore_session_config(spark, monkeypatch):
    first_started = Event()
    second_started = Event()
    first_finished = Event()
    original_write = tables.ScratchTable
    conf_values = []

    def blocking_write(df):
        started, awaited = (
            (second_started, first_finished)
            if first_started.is_set()
            else (first_started, second_started)
        )
        started.set()
        assert awaited.wait(120)
        conf_values.append(spark.conf.get(tables._SHUFFLE_CLEANUP))
        return original_write(df)

    monkeypatch.setattr(tables, "ScratchTable", blocking_write)
    with ThreadPoolExecutor(2) as pool:
        first = pool.submit(tables.store, spark.range(1))
        assert first_started.wait(120)
        second = pool.submit(tables.store, spark.range(2))
        assert first.result().count() == 1
        first_finished.set()
        assert second.result().count() == 2
    assert (
        conf_values == ["true", "true"]
        and spark.conf.get(tables._SHUFFLE_CLEANUP) == "false"
    )


def test_store_and_clean_up_deletes_only_its_own_intermediate_tables(spark):
    existing_df = tables.store(spark.range(3))
    intermediate_files = []

    def compute():
        intermediate_df = tables.store_and_clean_up(
            lambda: tables.store(existing_df.filter("id > 0"))
        )
        intermediate_files.extend(
            Path(urlparse(file).path) for file in intermediate_df.inputFiles()
        )
        return intermediate_df

    assert tables.store_and_clean_up(compute).count() == 2 and existing_df.count() == 3
    assert intermediate_files and not any(file.exists() for file in intermediate_files)
