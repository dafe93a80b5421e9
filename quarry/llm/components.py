"""Connected components of a graph given as edges between numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from quarry.llm.frames import Workspace, staged


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for edges ``a``, ``b``.

    Large-star and small-star steps alternate until every node points at its
    component's smallest: a logarithmic number of rounds, each an aggregate with
    partial minima and a join.  Hubs with very many neighbours are thus never
    gathered.  Every round is written to the shared folder.
    """
    def star(pairs: DataFrame) -> DataFrame:
        """Hang the neighbours ``v`` of every ``u`` under the smallest of them and ``u``."""
        least = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        return pairs.join(least, "u")

    with Workspace(edges.sparkSession, "links") as work:
        links = work.staged(edges.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                       .distinct())
        while True:
            both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
            large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            small = star(large.where("u != v").distinct())
            small = (small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                     .unionByName(small.select("u", F.col("m").alias("v"))).where("u != v").distinct())
            after = work.staged(small)
            # Done when every node has one link, and none of its links leads to a node with a link.
            loose = after.groupBy("u").agg(F.count("*").alias("n"), F.min("v").alias("v"))
            open_links = loose.where("n > 1").select("u").limit(1).count() or after.join(
                after.select(F.col("u").alias("v")), "v", "left_semi").limit(1).count()
            links = after
            if not open_links:
                return staged(links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                              .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()),
                              "components")
