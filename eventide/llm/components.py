"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``links(a, b)``; nodes of one component share a root.

    Every round points each node at the smallest node among itself and its neighbours and
    replaces the links by those between the chosen nodes, until none is left. Node ids
    should be hashes: with a random order a round removes a constant share of the nodes,
    so the number of rounds grows with the logarithm of the longest chain. Aggregations
    combine before they shuffle, so a node with very many links is no heavier than others.
    """
    links = links.where("a != b").select("a", "b")
    links = materialize(links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    roots = links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    while not links.isEmpty():
        chosen = links.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("from"), F.least("a", "b").alias("to"))
        chosen = materialize(chosen, "chosen")
        roots = materialize(
            roots.join(chosen, roots["root"] == chosen["from"], "left")
            .select("node", F.coalesce("to", "root").alias("root")), "roots")
        near, far = chosen.toDF("a", "to_a"), chosen.toDF("b", "to_b")
        links = materialize(
            links.join(near, "a").join(far, "b").where("to_a != to_b")
            .select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
    return roots
