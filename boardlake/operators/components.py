"""Connected components of an edge table, by repeated contraction.

Each round every node moves to the first of its neighbours and itself in a
round-specific order; edges are then renamed to the moved nodes, and those that
became loops disappear.  About half of the nodes vanish per round, so a chain of
n nodes needs about log2(n) rounds, a clique or star one or two.  A node with
very many edges costs only partial aggregates and joins that adaptive execution
can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardlake.session import materialize

# Odd multiplier whose multiples spread over all 64 bits (2^64 / golden ratio).
_SPREAD = 0x9E3779B97F4A7C15


def _order_mask(round_no: int) -> int:
    """A signed 64-bit constant; XOR with it reorders the ids differently each round."""
    mask = (round_no * _SPREAD) % 2**64
    return mask - 2**64 if mask >= 2**63 else mask


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every bigint node of an edge a-b that joins two nodes.

    component is the smallest node that can be reached.  Repeated edges and
    loops are allowed; edges with a null end are ignored.
    """
    live = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where(F.col("a") != F.col("b"))
    live = materialize(live, "component-edges")
    hops = []
    while not live.isEmpty():
        mask = F.lit(_order_mask(len(hops))).cast("bigint")
        ends = live.select(
            F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
        )
        first = ends.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("m"))
        hop = first.select(
            F.col("a").alias("node"),
            F.least("m", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("to"),
        )
        hops.append(hop := materialize(hop, "component-hops"))
        live = (
            live.join(hop.select(F.col("node").alias("a"), F.col("to").alias("a2")), "a")
            .join(hop.select(F.col("node").alias("b"), F.col("to").alias("b2")), "b")
            .where(F.col("a2") != F.col("b2"))
            .select(F.least("a2", "b2").alias("a"), F.greatest("a2", "b2").alias("b"))
            .distinct()
        )
        live = materialize(live, "component-edges")
    if not hops:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = hops.pop()
    for hop in reversed(hops):
        later = roots.select(F.col("node").alias("to"), F.col("to").alias("root"))
        roots = hop.join(later, "to", "left").select("node", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "component-roots")
    smallest = roots.groupBy("to").agg(F.min("node").alias("component"))
    return roots.join(smallest, "to").select("node", "component")
