"""Close an accounting period so that later builds only need transfers from the closing date onward."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from tokenledger.config import TokenSpec
from tokenledger.functions.units import Units
from tokenledger.jobs.ingest import LABEL_TABLE, OPENING_TABLE, TRANSFER_TABLE
from tokenledger.operators.staging import stage_transfers
from tokenledger.operators.supply import daily_mint_burn
from tokenledger.operators.wallets import wallet_activity
from tokenledger.sources import files
from tokenledger.sources.datasets import write_dataset
from tokenledger.sources.inputs import SUPPLY_TABLE, InputFolder
from tokenledger.together import run_concurrently


def close_period(
    ledger: InputFolder, closing_date: date, token: TokenSpec, output_path: str
) -> InputFolder:
    """Roll transfers before the closing date into the opening balances and supply of a new input folder.

    In the new folder, `opening_balances` holds every carried-forward balance, however small or negative,
    `opening_supply` holds the carried-forward supply and its date, and `decoded_transfers` holds the
    transfers that are still open. Labels are copied too. Builds from that folder produce the same final
    supply and balances as the original ledger. The transfers closed by this call are archived in
    `closed_transfers`, and the original ledger is not modified.

    A ledger already closed at `closing_date` is returned unchanged. A date before the last close
    raises a ValueError.
    """
    spark = ledger.spark
    if (last_close := ledger.last_close()) and closing_date <= last_close.closing_date:
        if closing_date < last_close.closing_date:
            raise ValueError(
                f"the ledger is closed up to {last_close.closing_date}, and cannot be reopened"
            )
        return ledger
    if any(
        files.paths_overlap(spark, ledger.path(table), output_path)
        for table in (TRANSFER_TABLE, OPENING_TABLE)
    ):
        raise ValueError(f"cannot close a ledger into its own files at {output_path}")

    decoded = ledger.read(TRANSFER_TABLE)
    is_closed = (col("transfer_date") < closing_date).eqNullSafe(True)
    closed_transfers = write_dataset(
        decoded.filter(is_closed), f"{output_path}/closed_transfers"
    )
    units = Units.of(closed_transfers)
    wallets = wallet_activity(
        stage_transfers(closed_transfers), ledger.read(OPENING_TABLE)
    )
    opening_supply = units.constant(ledger.token(token).opening_supply)
    carried_supply = units.exact(
        "{} + {}", opening_supply, "coalesce(sum(daily_net_change), 0)"
    )
    tables = {
        TRANSFER_TABLE: decoded.filter(~is_closed),
        OPENING_TABLE: wallets.selectExpr(
            "wallet_address AS address", "current_balance AS balance"
        ),
        SUPPLY_TABLE: daily_mint_burn(closed_transfers).agg(
            lit(closing_date).alias("closing_date"),
            expr(carried_supply).alias("carried_supply"),
        ),
    }
    if ledger.has(LABEL_TABLE):
        tables[LABEL_TABLE] = ledger.read(LABEL_TABLE)
    run_concurrently(
        spark,
        *(
            partial(write_dataset, df, f"{output_path}/{name}")
            for name, df in tables.items()
        ),
    )
    return InputFolder(spark, output_path)


def carried_balances(closed_ledger: InputFolder) -> DataFrame:
    """Return each wallet's carried-forward and current balance, using only the output of `close_period`."""
    supply = closed_ledger.read(SUPPLY_TABLE).select("carried_supply").scalar()
    transfers = stage_transfers(closed_ledger.read(TRANSFER_TABLE))
    return wallet_activity(transfers, closed_ledger.read(OPENING_TABLE)).select(
        "wallet_address",
        col("starting_balance").alias("carried_balance"),
        supply.alias("carried_supply"),
        "current_balance",
    )
