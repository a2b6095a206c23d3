"""Connected components of a graph given as a table of edges.

Two steps alternate until nothing changes: every node hands the least node it knows to
its larger neighbours, then to its smaller ones.  The number of rounds grows with the
logarithm of a component's size, not with its longest path, and each round is two
aggregates with their joins.  Every round's edges are written to the shared work folder,
so plans stay short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.session import stored


def _to_least(edges: DataFrame) -> DataFrame:
    """Each ``(u, v)`` with the least node among ``u`` and its neighbours.

    ``side`` is no grouping column, so both sides are shuffled for the join and adaptive
    execution can split the edges of a node with very many of them.
    """
    sided = edges.withColumn("side", F.col("u") % 2)
    least = sided.groupBy("u").agg(F.min("v").alias("m"), F.max("side").alias("side"))
    return sided.join(least, ["u", "side"]).select("u", "v", F.least("u", "m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node on an edge; ``component`` is its least node.

    ``edges`` has two columns of one integer type.  Loops and repeated edges are allowed;
    a node that should appear without neighbours needs a loop.
    """
    a, b = edges.columns
    edges = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = stored(edges, "components")
    nodes = edges.select(F.col("u").alias("node")).union(edges.select("v")).distinct()
    links = edges.where("u != v")
    state = None
    while True:
        both = links.union(links.select("v", "u"))
        links = _to_least(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = _to_least(links)
        links = stored(
            small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", "m"))
            .where("u != v").distinct(), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == state:
            break
        state = now
    return nodes.join(links.select(F.col("u").alias("node"), F.col("v").alias("component")), "node", "left").select(
        "node", F.coalesce("component", "node").alias("component"))
