"""Enrich wallets with owner labels from a manually maintained lookup table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, lower

UNKNOWN_LABEL = "Unknown"


def label_wallets(
    df: DataFrame,
    labels: DataFrame,
    address_column: str = "wallet_address",
    label_column: str = "wallet_label",
) -> DataFrame:
    """Add the label for each row's address, matched case-insensitively and defaulting to 'Unknown'.

    An address with multiple labels gets the minimum one, so the join never duplicates rows.
    """
    lookup = labels.groupBy(lower("address").alias("_listed")).agg(
        F.min("label").alias("_label")
    )
    # No broadcast hint: Spark broadcasts the lookup table while it is under the size threshold.
    # Above that, joining on an expression of the lookup key forces a dedicated shuffle on both
    # sides, which adaptive query execution requires in order to split a skewed address.
    join_condition = lower(address_column) == lower("_listed")
    return (
        df.join(lookup, join_condition, "left")
        .withColumn(label_column, coalesce("_label", lit(UNKNOWN_LABEL)))
        .drop("_listed", "_label")
    )


def label_counterparties(transfers: DataFrame, labels: DataFrame) -> DataFrame:
    """Add `from_label` and `to_label`."""
    with_sender_label = label_wallets(transfers, labels, "from_address", "from_label")
    return label_wallets(with_sender_label, labels, "to_address", "to_label")
