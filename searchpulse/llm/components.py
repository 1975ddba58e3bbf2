"""Connected components of a graph given by its links, as Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchpulse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for the nodes in
    ``links`` (``a``, ``b``).

    Every node takes the smallest label among its neighbours, then the label of
    its label, until nothing changes. The second step halves the way to go, so
    long chains take few rounds. Each round is written out, which cuts lineage.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("component")))
    while True:
        seen = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        own = labels.join(seen, labels["node"] == seen["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("next"))
        up = labels.select(F.col("node").alias("of"), F.col("component").alias("higher"))
        found = materialize(own.join(up, F.col("next") == F.col("of")).select("node", "old", F.least("next", "higher").alias("component")))
        if found.where("component <> old").isEmpty():
            return found.select("node", "component")
        labels = found.select("node", "component")
