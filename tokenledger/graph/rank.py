"""Rank wallets by PageRank over the token payment graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from tokenledger.functions.amounts import total
from tokenledger.graph.contraction import relabel_endpoints
from tokenledger.graph.links import CachedEdges
from tokenledger.operators.frames import union_all_by_name
from tokenledger.operators.ordering import add_row_number
from tokenledger.operators.staging import filter_payments
from tokenledger.sources.scratch import ScratchTable, materialized


def wallet_flow_rank(
    transfers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over payments, weighted by amount. Ranks sum to 1.

    The rank of dangling nodes (wallets that send nothing) is redistributed evenly. Their total is
    1 minus the senders' total, so their individual ranks are only computed in the last iteration.
    """
    grouped_payments = filter_payments(transfers).groupBy(
        col("from_address").alias("source"), col("to_address").alias("target")
    )
    with materialized(
        grouped_payments.agg(F.sum("amount").cast("double").alias("amount"))
    ) as flows:
        wallets = _assign_node_ids(flows)
        edges = CachedEdges(
            relabel_endpoints(flows, wallets, old="wallet_address", new="node")
        )
    wallet_count, sender_count = wallets.agg(count("*"), count("sent")).first()
    uniform_rank = 1 / max(wallet_count, 1)

    nodes = wallets.select("node", "sent")
    ranks = ScratchTable(nodes.withColumn("flow_rank", lit(uniform_rank)))
    with edges:
        for remaining in reversed(range(iterations)):
            inflows = edges.leaving(ranks.rows).selectExpr(
                "target AS node", "flow_rank * (amount / sent) AS inflow"
            )
            total_sender_rank = (
                ranks.rows.filter("sent IS NOT NULL").agg(total("flow_rank")).scalar()
            )
            rank = (1 - damping * total_sender_rank) * uniform_rank + damping * col(
                "inflow"
            )
            ranks = ranks.replace(
                union_all_by_name(ranks.rows if remaining else nodes, inflows)
                .filter(col("node") <= (sender_count if remaining else wallet_count))
                .groupBy("node")
                .agg(F.max("sent").alias("sent"), total("inflow").alias("inflow"))
                .select("node", "sent", rank.alias("flow_rank"))
            )
    return wallets.join(ranks.rows, "node").select("wallet_address", "flow_rank")


def _assign_node_ids(flows: DataFrame) -> DataFrame:
    """Return each wallet with a numeric `node` ID, senders first, and its total `sent` (null if none).

    Numeric IDs are a fifth the size of addresses, which shrinks each iteration's shuffle.
    """
    endpoints = flows.selectExpr(
        "stack(2, source, amount, target, NULL) AS (wallet_address, sent)"
    )
    wallets = endpoints.groupBy("wallet_address").agg(F.sum("sent").alias("sent"))
    return add_row_number(wallets, [col("sent").isNull(), "wallet_address"], "node")
