"""Connected components of a bipartite graph, by contraction.

Nodes on the left (for example crashes) are linked through shared right nodes (for
example vehicles). In each round every left node is merged into the smallest left node that it
shares a right node with, and the edges move to the merged nodes. Edges that no longer link
anything drop out, so the graph shrinks quickly, and the loop ends when none is left. Then the
rounds' mappings are applied to each other, the last and smallest first.

The graph is never expanded into left-left pairs, so a right node shared by very many
left nodes costs linear, not quadratic, work. Each round's tables are stored in the
shared folder. That cuts the lineage, lets a lost executor be recovered from the last round,
and gives every join a freshly shuffled side, so that Spark can split a giant component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.session import stored


def merged_nodes(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Rows (left, component) for the left nodes that share a right node with another one.

    ``component`` is the smallest left id of the node's component.
    """
    edges = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).where("l IS NOT NULL AND r IS NOT NULL")
    edges = stored(edges)
    rounds: list[DataFrame] = []
    while True:
        smallest = edges.groupBy("r").agg(F.min("l").alias("low"), F.max("l").alias("high"))
        links = stored(smallest.where("low < high").select("r", "low"))
        if links.isEmpty():
            break
        edges = edges.join(links, "r").select("l", "r", "low")
        parents = stored(edges.groupBy("l").agg(F.min("low").alias("parent")))
        rounds.append(parents)
        edges = stored(edges.select("l", "r").join(parents, "l").select(F.col("parent").alias("l"), "r").distinct())
    if not rounds:
        return edges.select(F.col("l").alias(left), F.col("l").alias("component")).limit(0)
    found = rounds.pop()
    while rounds:
        later = found.select(F.col("l").alias("parent"), F.col("parent").alias("next"))
        found = stored(rounds.pop().join(later, "parent", "left").select("l", F.coalesce("next", "parent").alias("parent")))
    return found.select(F.col("l").alias(left), F.col("parent").alias("component"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component label (smallest left id) of every left node that has an edge."""
    nodes = edges.where(F.col(left).isNotNull() & F.col(right).isNotNull()).select(left).distinct()
    return nodes.join(merged_nodes(edges, left, right), left, "left").select(
        left, F.coalesce("component", left).alias("component"))
