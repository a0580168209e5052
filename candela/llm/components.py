"""Connected components of a graph given as links, by joins and grouping only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.plans.store import release, stage


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (``a``, ``b``): the smallest node it is joined to.

    Every round takes the smallest label among a node and its neighbours, then the label of that
    label, so long chains shrink quickly. Rounds are stored; nothing is gathered on the driver but
    whether a label changed. No links give no rows.
    """
    both = stage(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("m"))
                   .select("node", F.least("node", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.select("node", "component"), F.col("b") == F.col("node")).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        lower = (labels.select("node", F.col("component").alias("old")).join(near, "node")
                 .select("node", "old", F.least("old", "near").alias("next")))
        of_label = labels.select(F.col("node").alias("next"), F.col("component").alias("further"))
        moved = stage(lower.join(of_label, "next", "left")
                      .select("node", "old", F.least("next", "further").alias("component")), "labels")
        release(labels)
        labels = moved
        if labels.where("component != old").isEmpty():
            release(both)
            return labels.select("node", "component")
