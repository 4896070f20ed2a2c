"""Connected components of a large, sparse graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.common import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that ``links`` (a, b) names.

    Each pass gives a node the smallest label among its neighbours and then
    that label's own label, so chains shorten quickly. Labels only fall; a pass
    that leaves their sum unchanged is the last. Returns ``node``,
    ``component``; no links give no rows.
    """
    both = saved(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = saved(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")))
    total = F.sum(F.col("component").cast("decimal(38,0)"))
    before, now = None, labels.agg(total).first()[0]
    while now != before:
        near = both.join(labels, both["b"] == labels["node"]).select(F.col("a").alias("node"), "component")
        fallen = saved(near.union(labels).groupBy("node").agg(F.min("component").alias("component")))
        owners = fallen.select(F.col("node").alias("component"), F.col("component").alias("root"))
        labels = saved(fallen.join(owners, "component").select("node", F.col("root").alias("component")))
        before, now = now, labels.agg(total).first()[0]
    return labels
