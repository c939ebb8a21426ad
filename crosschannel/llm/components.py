"""Connected components of links between documents, as a few joins per step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crosschannel.llm.batches import durable


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node has one root, which is no node itself."""
    sides = edges.select(F.explode(F.array(
        F.struct(F.col("node").alias("name"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("root").alias("name"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("side"))
    return sides.groupBy("side.name").agg(F.sum("side.up").alias("up"), F.max("side.down").alias("down")).where(
        F.col("up") + F.col("down") > 1).isEmpty()


def components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b) but the least of its component: node and root, that least.

    Each step hangs every node's larger neighbours on its least one, then every node and its
    smaller neighbours, until every component is a star; the number of steps grows with the
    logarithm of the longest chain. No node's neighbours ever need to be in one place.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).where(
        "node != root").distinct()
    while not _are_stars(edges):
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        large = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root"))
        least = large.groupBy("node").agg(F.min("root").alias("least"))
        edges = durable(large.join(least, "node").select(
            F.col("root").alias("node"), F.col("least").alias("root")).where(
            "node != root").union(least).distinct())
    return edges


def joined_components(roots: DataFrame, links: DataFrame) -> DataFrame:
    """The roots (node, root) of `components` after more links (a, b); only the components that the
    links touch are joined again."""
    ends = links
    for end in ("a", "b"):
        ends = ends.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")),
                         end, "left").withColumn(end, F.coalesce(f"root_{end}", end)).drop(f"root_{end}")
    moved = components(durable(ends.where("a != b").distinct()))
    after = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("moved")), "root", "left")
    return durable(after.select("node", F.coalesce("moved", "root").alias("root")).union(moved))
