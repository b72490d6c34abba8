"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkloom.llm.slices import join_groups, slices_held
from linkloom.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); a component is named by its smallest node.

    Links are rewired in turns: each node hands its larger neighbours, then its
    smaller ones, to the smallest node it knows. The number of turns grows with the
    logarithm of a component's size, links never multiply, and a node with many
    links is met by aggregation, and by joins that split its links over tasks.
    """

    def stars(links: DataFrame) -> DataFrame:
        """Larger neighbours of every node go to its smallest known node."""
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"), slices_held("b")).withColumn("least", F.least("a", "least"))
        return join_groups(both.where("b > a"), least, ["a"], ["b"]).select(F.col("least").alias("a"), "b").where("a < b")

    def joined(links: DataFrame) -> DataFrame:
        """Smaller neighbours of every node, and the node itself, go to the smallest of them."""
        least = links.groupBy("b").agg(F.min("a").alias("least"), slices_held("a"))
        moved = join_groups(links, least, ["b"], ["a"]).select(F.col("least").alias("x"), F.col("a").alias("y"))
        return moved.union(least.select("least", "b")).where("x < y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct()

    def state(links: DataFrame) -> tuple:
        return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    links = materialize(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct())
    now = state(links)
    while now[0]:
        links = materialize(joined(stars(links)))
        before, now = now, state(links)
        if before == now:
            break
    return links.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
