"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links`` (columns ``a`` and ``b``) with the smallest
    node of their component.  Returns ``node`` and ``label``.

    In each turn a node takes the smallest label among its neighbours, then its
    label's own label, so that the turns follow the logarithm of a chain's length.
    Each turn is written to the shared folder.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node"))
                             .agg(F.least(F.min("a"), F.min("b")).alias("label")), "labels")
    while True:
        near = (both.join(labels, both["b"] == labels["node"])
                    .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        # A label is a node of the same component; its label may be smaller.
        lower = (labels.join(near, "node")
                       .select("node", F.col("label").alias("old"), F.least("label", "near").alias("label")))
        above = labels.select(F.col("node").alias("label"), F.col("label").alias("above"))
        turned = materialize(lower.join(above, "label")
                                  .select("node", "old", F.least("label", "above").alias("label")), "labels")
        if turned.where("old <> label").isEmpty():
            return turned.select("node", "label")
        labels = turned.select("node", "label")
