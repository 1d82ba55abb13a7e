"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcraft.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id reachable, for every id in the
    columns ``a`` and ``b`` of ``links``.

    Each round merges every id into its smallest neighbour and keeps the links
    between what is left, so the graph at least halves and a star of any size
    is gone after two rounds. Rounds are written to the shared work folder.
    """
    links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a < b").distinct())
    labels = links.select(F.col("a").alias("id"), F.col("a").alias("component")).limit(0)
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        parents = materialize(both.groupBy("a").agg(F.min("b").alias("b"))
                              .select(F.col("a").alias("id"), F.least("a", "b").alias("parent")))
        moved = parents.select(F.col("id").alias("component"), "parent")
        new = parents.join(labels, "id", "left_anti")
        labels = materialize(
            labels.join(moved, "component", "left").select("id", F.coalesce("parent", "component").alias("component"))
            .union(new.select("id", "parent")))
        ends = [parents.select(F.col("id").alias(c), F.col("parent").alias(f"parent_{c}")) for c in "ab"]
        links = materialize(links.join(ends[0], "a").join(ends[1], "b")
                            .select(F.least("parent_a", "parent_b").alias("a"), F.greatest("parent_a", "parent_b").alias("b"))
                            .where("a < b").distinct())
    return labels
