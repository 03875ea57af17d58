"""Connected components of a document graph, computed by hooking and pointer jumping."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, when

from orderlens.llm.corpus import broadcast_if_small, materialize
from orderlens.scratch import Scratch


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``high, low`` pairs that map each node to the smallest id in its component.

    ``edges_df`` holds pairs with ``high > low``. The smallest id of a component has no output row.
    In each iteration, a node's parent is its smallest neighbour with a lower id. The node is attached
    to its grandparent, and every other edge is rewired to the ancestors of its endpoints. This halves
    path lengths until only stars remain. A node's neighbours are only combined in a partial aggregate
    and in joins that Spark can split, so skew from high-degree nodes is not a problem. Every
    iteration is materialized.
    """
    edges_df = materialize(edges_df.select("high", "low"), scratch)
    while True:
        parents_df = materialize(
            edges_df.groupBy("high").agg(F.min("low").alias("low")), scratch
        )
        lookup_df = broadcast_if_small(parents_df)
        ancestors_df = (
            edges_df.join(lookup_df.toDF("high", "parent"), "high")
            .join(lookup_df.toDF("parent", "grandparent"), "parent", "left")
            .join(lookup_df.toDF("low", "above_low"), "low", "left")
        )
        high_ancestor = coalesce("grandparent", "parent")
        low_ancestor = coalesce("above_low", "low")
        is_parent_edge = col("low") == col("parent")
        changes = Observation()
        rewired_df = ancestors_df.observe(
            changes,
            count_if(~is_parent_edge | (high_ancestor != col("low"))).alias("links"),
        )
        new_high = when(is_parent_edge, col("high")).otherwise(
            greatest(high_ancestor, low_ancestor)
        )
        rewired_df = rewired_df.select(
            new_high.alias("high"), least(high_ancestor, low_ancestor).alias("low")
        )
        edges_df = materialize(rewired_df.filter("high > low"), scratch)
        if edges_df.isEmpty() or not changes.get["links"]:
            return parents_df
