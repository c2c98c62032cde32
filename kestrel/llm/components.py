"""Connected components of a graph given as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of ``links`` (``left, right``); the component is its smallest node.

    Each round a node takes the smallest label among its own and its neighbours', then the label of
    that label, so distances shrink fast.  Labels are minima, combined before they are shuffled: a
    node may have any number of links.  Every round is written to ``folder``."""
    both = stored(links.select("left", "right").union(links.select("right", "left")).distinct(), folder, "links")
    labels = stored(both.groupBy("left").agg(F.least(F.col("left"), F.min("right")).alias("component"))
                    .withColumnRenamed("left", "node"), folder, "labels-0")
    turn = 0
    while True:
        turn += 1
        near = (both.join(labels.withColumnRenamed("node", "right"), "right")
                .groupBy("left").agg(F.min("component").alias("near")).withColumnRenamed("left", "node"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("new"))
        hop = labels.select(F.col("node").alias("new"), F.col("component").alias("hop"))
        found = stored(lower.join(hop, "new").select("node", F.least("new", "hop").alias("next"), "component"),
                       folder, f"labels-{turn}")
        labels = found.select("node", F.col("next").alias("component"))
        if found.filter("next < component").isEmpty():
            return labels
