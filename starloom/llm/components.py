"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.sources.sinks import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (``a``, ``b``): ``node``, ``component``.

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so chains shorten by half or more. Rounds are written to the
    shared folder, and the loop ends when no label has changed.
    """
    both = materialise(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialise(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))
        .withColumn("component", F.least("node", "component")), "labels",
    )
    while True:
        near = (
            both.join(labels.withColumnsRenamed({"node": "b"}), "b")
            .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        )
        reached = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("next")
        )
        jump = labels.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        new = materialise(
            reached.join(jump, "next").select("node", "old", F.least("next", "beyond").alias("component")),
            "labels",
        )
        labels = new.select("node", "component")
        if new.filter("component != old").isEmpty():
            return labels
