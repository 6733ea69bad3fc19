"""End-to-end pipeline from raw logs to validated marts."""

import logging

from tokenledger.config import TokenSpec
from tokenledger.jobs import ingest, marts
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

STAGES = ("decode", "load", "lookups", "publish", "check")


def rebuild_from_raw_logs(
    log_folder: str,
    warehouse: Warehouse,
    token: TokenSpec,
    lookup_folder: str | None = None,
    start_at: str = STAGES[0],
) -> marts.CheckRun:
    """Decode the raw logs, load them and the lookups, publish the models and check them.

    `log_folder` contains `raw_logs`, and also the two lookup tables unless `lookup_folder` is given.

    An exception in any stage aborts the run; a failed check neither aborts it nor rolls anything back.
    Stages are idempotent: each reads only what earlier stages stored and overwrites its own output.
    An interrupted run can be restarted from the beginning, or resumed by setting `start_at` to the
    interrupted stage.
    """
    if start_at not in STAGES:
        raise ValueError(
            f"the stages are {', '.join(STAGES)}; there is no {start_at!r}"
        )
    inputs = InputFolder(warehouse.spark, log_folder)
    lookups = InputFolder(warehouse.spark, lookup_folder or log_folder)
    decoded_path = warehouse.path(ingest.DECODED_FILES_PATH)

    def should_run(stage: str) -> bool:
        if is_enabled := STAGES.index(stage) >= STAGES.index(start_at):
            log.info("stage: %s", stage)
        return is_enabled

    if should_run("decode"):
        quarantine_path = warehouse.path(ingest.UNDECODABLE_LOGS_PATH)
        ingest.decode_raw_logs(
            inputs.read("raw_logs"), decoded_path, quarantine_path, token
        )
    if should_run("load"):
        ingest.load_table(warehouse, decoded_path)
    if should_run("lookups"):
        ingest.load_lookups(warehouse, lookups, token)
    if should_run("publish"):
        models = marts.publish_marts(warehouse, token)
    else:
        marts.restore_catalog(warehouse, token)
        models = marts.read_models(warehouse)
    log.info("stage: check")
    return marts.check_models(models)
