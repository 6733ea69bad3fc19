"""Analytics for the transfer ledger of an ERC-20 token."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tokenledger.config import DEFAULTS, Settings
from tokenledger.jobs import dashboard, ingest, marts, rebuild, refresh, weekly
from tokenledger.operators import search
from tokenledger.operators.exports import AMOUNT_UNITS, WHOLE_TOKENS, ExportSource
from tokenledger.plans.catalog import QUERIES, QUERY_MODULES, discover_queries
from tokenledger.session import build_session
from tokenledger.sources.inputs import InputFolder
from tokenledger.sources.warehouse import Warehouse

# Exit code for a command that completed but failed a data quality check.
EXIT_CHECKS_FAILED = 3


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tokenledger").setLevel(logging.INFO)
    return options.command(options)


def _cmd_list(options: argparse.Namespace) -> int:
    """List the built-in queries."""
    for module in QUERY_MODULES:
        print(f"\n{module.__doc__.splitlines()[0]}")
        for name, query in discover_queries(module).items():
            print(f"  {name:32}{query.__doc__.splitlines()[0]}")
    return 0


def _cmd_run(options: argparse.Namespace) -> int:
    """Run a query and show or save its result."""
    query = QUERIES[options.query]
    params = inspect.signature(query).parameters
    if options.interval and "interval" not in params:
        raise SystemExit(f"{options.query} is not a stream, so it takes no --interval")
    if options.database and "warehouse" not in params:
        raise SystemExit(
            f"{options.query} stores nothing in a database; use --output to save it"
        )
    if options.location and not options.database:
        raise SystemExit("--location needs --database")

    spark = build_session()
    kwargs = {
        "settings": options.settings,
        "warehouse": _open_warehouse(options) if options.database else None,
        "interval": options.interval,
    }
    result = query(
        spark, options.data, **{name: kwargs[name] for name in kwargs.keys() & params}
    )
    return _output_result(result, options)


def _cmd_rebuild(options: argparse.Namespace) -> int:
    """Rebuild, publish and validate the marts from raw logs."""
    warehouse = _open_warehouse(options)
    result = rebuild.rebuild_from_raw_logs(
        options.data,
        warehouse,
        options.settings.token,
        options.lookups,
        options.start_at,
    )
    result.models.show(truncate=False)
    if options.report:
        print(weekly.weekly_report(warehouse, options.settings.period))
    return 0 if result.passed else EXIT_CHECKS_FAILED


def _cmd_publish(options: argparse.Namespace) -> int:
    """Publish the models from existing database tables, e.g. after an import."""
    warehouse = _open_warehouse(options)
    if options.labels:
        labels = InputFolder(warehouse.spark, options.labels).read(ingest.LABEL_TABLE)
        ingest.load_lookup(warehouse, ingest.LABEL_TABLE, labels)
    marts.describe_models(marts.publish_marts(warehouse, options.settings.token)).show(
        truncate=False
    )
    return 0


def _cmd_refresh(options: argparse.Namespace) -> int:
    """Merge refetched transfers and incrementally update the published marts."""
    warehouse = _open_warehouse(options)
    refetched = InputFolder(warehouse.spark, options.data).read("refetched_transfers")
    refresh.update_marts(
        warehouse, refetched, options.settings.token, options.within_days
    )
    return 0


def _cmd_check(options: argparse.Namespace) -> int:
    """Run the data quality checks on the published models."""
    warehouse = _open_warehouse(options)
    marts.restore_catalog(warehouse, options.settings.token)
    checks = marts.check_models(marts.read_models(warehouse))
    return 0 if checks.passed else EXIT_CHECKS_FAILED


def _cmd_report(options: argparse.Namespace) -> int:
    """Print the weekly report on the published marts."""
    print(weekly.weekly_report(_open_warehouse(options), options.settings.period))
    return 0


def _cmd_panel(options: argparse.Namespace) -> int:
    """Show or save a dashboard panel, reading only the published marts."""
    return _output_result(
        dashboard.serve_panel(_open_warehouse(options), options.panel), options
    )


def _cmd_import(options: argparse.Namespace) -> int:
    """Overwrite the transfer table, and optionally the opening balances, with an external Parquet export."""
    warehouse = _open_warehouse(options)
    token = options.settings.token
    unit = options.amount_unit
    if options.opening:
        transfers = ExportSource(options.path, dict(options.column), unit)
        opening = ExportSource(
            options.opening, amount_unit=options.opening_unit or unit
        )
        ingest.import_ledger(warehouse, transfers, opening, token)
    else:
        ingest.import_export(
            warehouse, options.path, dict(options.column), amount_unit=unit, token=token
        )
    return 0


def _find(options: argparse.Namespace) -> int:
    """Look up transfers by wallet or transaction hash in write_dataset output, and show or save them."""
    transfers = build_session().read.parquet(options.path)
    if options.hash:
        return _output_result(
            search.find_transfers_by_tx_hash(transfers, options.hash), options
        )
    return _output_result(
        search.find_transfers_by_wallet(transfers, options.wallet), options
    )


def _output_result(result: DataFrame, options: argparse.Namespace) -> int:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)
    return 0


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse.open(build_session(), options.database, options.location)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tokenledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    commands = {
        "list": _cmd_list,
        "run": _cmd_run,
        "import": _cmd_import,
        "rebuild": _cmd_rebuild,
        "publish": _cmd_publish,
        "refresh": _cmd_refresh,
        "check": _cmd_check,
        "report": _cmd_report,
        "panel": _cmd_panel,
        "find": _find,
    }
    parsers = {
        name: subparsers.add_parser(name, help=func.__doc__)
        for name, func in commands.items()
    }
    for name, command in commands.items():
        parsers[name].set_defaults(command=command)

    for name in ("run", "rebuild", "refresh"):
        parsers[name].add_argument(
            "--data", required=True, help="the folder of input tables"
        )
    for name in commands.keys() - {"list", "find"}:
        add = parsers[name].add_argument
        add(
            "--settings",
            type=Settings.from_toml,
            default=DEFAULTS,
            help="a TOML file of settings",
        )
        add(
            "--database",
            required=name != "run",
            help="the database of tables and views",
        )
        add("--location", help="the database's folder (default: the catalog's choice)")

    for name in ("run", "panel", "find"):
        add = parsers[name].add_argument
        add("--output", help="a new folder for the whole result, as Parquet")
        add(
            "--rows",
            type=int,
            default=20,
            help="how many rows to show without --output",
        )

    parsers["refresh"].add_argument(
        "--within-days", type=int, help="how far an event can have moved"
    )
    parsers["publish"].add_argument(
        "--labels", help="a folder with wallet_labels to load first"
    )
    parsers["panel"].add_argument("panel", choices=dashboard.PANELS)

    add = parsers["import"].add_argument
    add("path", help="the export's file or folder")
    add(
        "--column",
        nargs=2,
        action="append",
        default=[],
        metavar=("OURS", "THEIRS"),
        help="a renamed column",
    )
    add(
        "--amount-unit",
        choices=AMOUNT_UNITS,
        default=WHOLE_TOKENS,
        help="whole tokens, or base units",
    )
    add(
        "--opening",
        help="an export of opening balances, with the columns address and balance",
    )
    add(
        "--opening-unit",
        choices=AMOUNT_UNITS,
        help="the unit of those (default: as --amount-unit)",
    )

    parsers["find"].add_argument("path", help="the folder of staged transfers")
    add = parsers["find"].add_mutually_exclusive_group(required=True).add_argument
    add("--wallet", help="an address, in any case")
    add("--hash", nargs="+", help="transaction hashes, as they were loaded")

    add = parsers["run"].add_argument
    add("query", choices=QUERIES, metavar="QUERY", help="a name from the list command")
    add(
        "--interval",
        help="keep a stream running, with a batch every so often: '1 minute'",
    )

    add = parsers["rebuild"].add_argument
    add(
        "--lookups",
        help="the folder of labels and opening balances (default: as --data)",
    )
    add(
        "--start-at",
        choices=rebuild.STAGES,
        default=rebuild.STAGES[0],
        help="resume at a stage",
    )
    add("--report", action="store_true", help="print the weekly report afterwards")
    return parser
