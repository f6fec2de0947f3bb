"""Connected components of a link table, by falling labels and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demand_engine.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """(node, component) for every node in ``links`` (a, b); component: the smallest node reachable.

    Each step a node takes the smallest label around it, then the label of that label,
    so long chains halve. Every step's labels are written, which cuts the lineage.
    """
    both = links.where("a <> b").select("a", "b").union(links.where("a <> b").select(F.col("b"), F.col("a")))
    both = scratch.keep(both.distinct(), f"{name}-links")
    labels = scratch.keep(
        both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), f"{name}-0"
    )
    step = 0
    while True:
        step += 1
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("_near")).agg(
            F.min("component").alias("_least")
        )
        low = labels.join(near, labels["node"] == near["_near"]).select(
            "node", F.least("component", "_least").alias("_to"), F.col("component").alias("_was")
        )
        jump = labels.select(F.col("node").alias("_via"), F.col("component").alias("_beyond"))
        labels = scratch.keep(
            low.join(jump, low["_to"] == jump["_via"]).select(
                "node", F.least("_to", "_beyond").alias("component"), (F.least("_to", "_beyond") < F.col("_was")).alias("_fell")
            ),
            f"{name}-{step}",
        )
        fell = labels.where("_fell").limit(1).count()
        labels = labels.select("node", "component")
        if not fell:
            return labels
