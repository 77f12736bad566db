"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelcast.llm.rows import stored


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every linked node with the smallest node it can reach: columns ``node``, ``component``.

    Each round moves every node to the smallest label among its neighbours and
    then to that label's own label, so the distance to the smallest node at
    least halves and long chains end after a few rounds. Minima are
    aggregated before each shuffle; a node with any number of links costs one
    row per task. Links with a null end and links from a node to itself are
    ignored. Rounds are written to the checkpoint folder.
    """
    ends = links.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a <> b")
    both = stored(ends.unionByName(ends.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = (
            both.join(labels, both.b == labels.node)
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        moved = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("to"))
        roots = labels.select(F.col("node").alias("to"), F.col("component").alias("root"))
        labels_next = stored(
            moved.join(roots, "to", "left").select(
                "node", F.least("to", "root").alias("component"), (F.least("to", "root") < F.col("component")).alias("moved")
            )
        )
        labels = labels_next.select("node", "component")
        if labels_next.where("moved").isEmpty():
            return labels
