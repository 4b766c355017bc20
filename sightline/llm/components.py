"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sightline.llm.tables import stored

ROWS_PER_FILE = 1_000_000


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: (node, component) for links (a, b).

    Every round takes the smallest label among a node's neighbours and then the label of that label, so
    that long chains shorten by half. Labels stay in Spark tables; only the count of changes is read. Each
    round writes as few files as the number of links asks for, so that small graphs take short rounds.
    """
    both = links.select("a", "b").union(links.select("b", "a")).where("a <> b").distinct()
    edges = stored(both, "links")
    files = 1 + edges.count() // ROWS_PER_FILE
    labels = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("component")).withColumnRenamed("a", "node")
    labels = stored(labels.coalesce(files), "labels")
    while True:
        near = edges.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", F.col("component").alias("old"), F.least("component", "near").alias("up"))
        above = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        lowest = lower.join(above, "up", "left").select("node", "old", F.least("up", "top").alias("component"))
        step = stored(lowest.coalesce(files), "labels")
        labels = step.select("node", "component")
        if step.where("component <> old").isEmpty():
            return labels


def bucket_components(members: DataFrame) -> DataFrame:
    """The smallest node reachable from every node through shared buckets: (node, component) for members (bucket, node).

    Every node is first linked with the smallest node of just one of its buckets. The other buckets then link
    whole components, so a group that meets in many buckets has about one link a node, not one a node and bucket.
    """
    least = members.groupBy("bucket").agg(F.min("node").alias("least"))
    links = members.join(least, "bucket").groupBy("node").agg(F.min("least").alias("b"))
    near = connected_components(links.withColumnRenamed("node", "a")).withColumnRenamed("component", "near")
    placed = members.join(near, "node", "left").select("bucket", "node", F.coalesce("near", "node").alias("near"))
    placed = stored(placed, "placed")
    lowest = placed.groupBy("bucket").agg(F.min("near").alias("b"))
    between = placed.select("bucket", "near").distinct().join(lowest, "bucket").where("near <> b").select(F.col("near").alias("a"), "b")
    upper = connected_components(between).withColumnRenamed("node", "near")
    return placed.select("node", "near").distinct().join(upper, "near", "left").select("node", F.coalesce("component", "near").alias("component"))
