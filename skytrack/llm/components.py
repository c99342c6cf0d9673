"""Connected components of a graph held in a DataFrame of links.

Alternating star contraction: in turn, every node's larger neighbours and
every node's smaller neighbours are linked to the smallest of them. Both steps
keep the components and end in one star per component around its smallest
node, after a number of rounds that grows with the logarithm of its size.
Links never leave the executors; only two totals per round reach the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrack.runtime import materialize


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    least = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.where("other > node").join(least, "node").select(F.col("other").alias("high"), "low").distinct()


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least.toDF("high", "low")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links``, named by the smallest node.

    ``links`` has two columns of one orderable type; direction and repeats do
    not matter. Links with a null end and links from a node to itself are
    ignored, so a node without a link to another is absent.
    """
    pairs = links.toDF("a", "b").where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    state = F.struct(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")))
    before = None
    while True:
        pairs = materialize(_smaller_to_smallest(_larger_to_smallest(pairs)), "stars")
        now = pairs.agg(state).first()[0]
        if now == before:
            return pairs.toDF("node", "component")
        before = now
