"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """For every linked node (``node``) the smallest node that links reach (``component``).

    In each round every node joins the neighbour that comes first in a random order, and the
    links between the joined nodes go on to the next round.  The order is drawn anew each time,
    so long chains shrink by a constant factor as well.  Null nodes and links of a node to
    itself are left out; repeated links count once.
    """
    ends = links.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b")
    current = materialize(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    labels: DataFrame | None = None
    step = 0
    while labels is None or not current.isEmpty():
        step += 1
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda node: F.struct(F.xxhash64(node, F.lit(step)).alias("draw"), F.col(node).alias("node"))
        joined = both.groupBy("a").agg(F.min(order("b")).alias("first")).select(F.col("a").alias("node"), F.least("first", order("a"))["node"].alias("root"))
        joined = materialize(joined, "joined")
        side = lambda name: joined.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
        moved = current.join(side("a"), "a").join(side("b"), "b").where("root_a <> root_b")
        current = materialize(moved.select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct(), "links")
        if labels is None:
            labels = joined
        else:
            later = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            labels = labels.join(later, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
