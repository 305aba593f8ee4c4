"""Connected components of a large graph, by spreading the smallest label."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laptrace.llm.staging import staged


def component_labels(edges: DataFrame) -> DataFrame:
    """For each node on an edge (columns ``a``, ``b``), the smallest node it can reach, as ``label``.

    Each round a node takes the smallest label among its neighbours, then the
    label of that label, so chains shorten by doubling.  Rounds read written
    tables and merge them, since a broadcast would gather one on the driver.
    """
    both = staged(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = staged(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "node"), "labels")
    while True:
        near = (
            both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b")
            .groupBy("a")
            .agg(F.min("label").alias("near"))
            .withColumnRenamed("a", "node")
        )
        hooked = labels.join(near.hint("merge"), "node").select("node", "label", F.least("label", "near").alias("next"))
        # A node may also take its label's own label of the last round.
        root = labels.select(F.col("node").alias("next"), F.col("label").alias("root"))
        moved = staged(
            hooked.join(root.hint("merge"), "next", "left").select("node", F.col("label").alias("old"), F.least("next", "root").alias("label")),
            "labels",
        )
        labels = moved.select("node", "label")
        if moved.where("label <> old").isEmpty():
            return labels
