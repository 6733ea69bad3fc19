"""Graph algorithms on the wallet transfer graph.

Each algorithm iterates joins and aggregations, checkpointing every iteration's state to a scratch
table. This truncates lineage, so plans stay small and an executor failure costs at most one iteration.
Within the algorithms, a wallet is a `node` and an edge goes from a `source` node to a `target` node.
"""
