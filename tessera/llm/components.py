"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself.

    ``both_ways`` looks at all neighbours and moves the larger ones; otherwise
    only smaller neighbours count and the node itself moves along.
    """
    if both_ways:
        around = links.union(links.select("b", "a")).toDF("node", "other")
    else:
        around = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
    lowest = around.groupBy("node").agg(F.min("other").alias("low")).select(
        "node", F.least("node", "low").alias("low"))
    joined = around.join(lowest, "node")
    if both_ways:
        moved = joined.where("other > node").select(F.col("other").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("other").alias("a"), F.col("low").alias("b")).union(
            lowest.select("node", "low"))
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; the component is its smallest node.

    ``links`` has two columns of one orderable type.  Alternating star
    contractions need a number of rounds that grows with the logarithm of the
    longest chain; each round is written to the shared checkpoint folder.
    Self-links, repeated links and links with a null end are ignored; an empty
    graph has no components.
    """
    first, second = links.columns
    current = cut_lineage(links.select(F.greatest(first, second).alias("a"),
                                       F.least(first, second).alias("b"))
                          .where("a <> b").distinct())
    state = None
    while True:
        seen = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen[0] == 0 or seen == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state = seen
        current = cut_lineage(_to_smallest(_to_smallest(current, True), False))
