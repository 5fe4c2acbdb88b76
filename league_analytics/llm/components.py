"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from league_analytics.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with,
    for every node in the columns ``a`` and ``b`` of ``links``.

    Every round merges each node into its smallest neighbour and keeps only
    the links between merged nodes, of which at most half as many are left.
    """
    edges = stored(links.select("a", "b").where("a != b").distinct(), "links")
    labels = None
    while labels is None or not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("a", F.min("b")).alias("component")), "merged")
        into = lambda end: merged.select(F.col("node").alias(end), F.col("component").alias(f"{end}_into"))
        edges = stored(
            edges.join(into("a"), "a").join(into("b"), "b")
            .select(F.col("a_into").alias("a"), F.col("b_into").alias("b")).where("a != b").distinct(),
            "links",
        )
        if labels is None:
            labels = merged
        else:
            further = merged.select(F.col("node").alias("component"), F.col("component").alias("further"))
            labels = stored(
                labels.join(further, "component", "left").select("node", F.coalesce("further", "component").alias("component")),
                "labels",
            )
    return labels
