"""Connected components of a graph given as a table of links.

Rounds of two steps turn every component into a star around its smallest node
(Kiveris et al., "Connected Components in MapReduce and Beyond", 2014). In a
large step each node hands its larger neighbours to the smallest node it
knows; in a small step it does so with its smaller ones. Chains halve, so the
number of rounds grows with the logarithm of the longest chain. Each step is a
grouped minimum, combined before the shuffle, and a join, whose hot keys
adaptive execution splits: no node's neighbours are ever gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomill.session import fresh_dir


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written once, and a summary that changes whenever they do."""
    path = fresh_dir(links.sparkSession, "components")
    links.write.parquet(path)
    links = links.sparkSession.read.schema(links.schema).parquet(path)
    return links, tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One step: link the neighbours on one side of each node to the smallest node around it."""
    around = links.select("a", "b").union(links.select("b", "a")) if larger else links
    smallest = around.groupBy("a").agg(F.min("b").alias("least"))
    joined = around.join(smallest, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct()
    return joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(smallest.select("a", F.col("least").alias("b"))).where("a > b").distinct()


def component_roots(links: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, root)`` for every linked node: the smallest node it is connected with.

    Links have no direction; repeated links, links from a node to itself and
    links with a null end change nothing. Nodes without a link to another are
    their own component and are left out.
    """
    current = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    current, state = _stored(current)
    while state[0]:
        current, after = _stored(_towards_smallest(_towards_smallest(current, larger=True), larger=False))
        if after == state:
            break
        state = after
    return current.select(F.col("a").alias("node"), F.col("b").alias("root")).union(current.select("b", "b").distinct())
