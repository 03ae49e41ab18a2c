"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from occuflow.session import materialize


def _hook_larger(links: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node next to it.

    The smallest neighbours are written before they are joined: Spark can then
    split the links of a node that very many others hang on.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("root")).select("a", F.least("a", "root").alias("root"))
    return both.join(materialize(smallest, "smallest_neighbours"), "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hook_smaller(links: DataFrame) -> DataFrame:
    """Link every node, and its other smaller neighbours, to its smallest neighbour (here a > b)."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    others = links.join(smallest, "a").where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return others.unionByName(smallest.withColumnRenamed("root", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between long ids: every linked id and the smallest id of its component.

    Both kinds of hooking repeat until each component is a star around its
    smallest id, which takes a number of steps in the order of the logarithm
    of its size. Each step is written to the shared folder, so a lost executor
    costs at most one step. Repeated links, links in both directions and links
    of an id to itself are fine; ids without a link to another are left out.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    state = None
    while True:
        links = materialize(links, "components")
        before, state = state, links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        links = _hook_smaller(_hook_larger(links))
    roots = links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
