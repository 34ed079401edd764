"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.session import work_root


def connect(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` for every node of ``links`` (``a``, ``b``): the smallest node it is connected to.

    Labels spread along the links and then jump to their own label's label, so the
    number of turns grows with the logarithm of the longest chain. Each turn's
    labels are checkpointed.
    """
    work_root(links.sparkSession)
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label"))
    labels = labels.checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        spread = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        jump = labels.select(F.col("node").alias("at"), F.col("label").alias("further"))
        turned = (
            spread.join(jump, F.col("label") == F.col("at"), "left")
            .select("node", "old", F.least("label", "further").alias("label"))
            .checkpoint()
        )
        labels = turned.select("node", "label")
        if turned.where("old <> label").isEmpty():
            return labels
