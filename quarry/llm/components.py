"""Connected components of a link table, by alternating star operations.

Both steps are joins and grouped minima, so the links stay distributed.  In
the large-star step every node hands its larger neighbours to the smallest
node it knows, in the small-star step its smaller ones; a chain of any length
shrinks to one star in a logarithmic number of rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.staging import staged


def _rewire(links: DataFrame, towards_larger: bool) -> DataFrame:
    """One star step over links (a, b): each node's neighbours get its smallest known node."""
    both = links.union(links.select("b", "a")) if towards_larger else links.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    moved = both.join(least, "a")
    if towards_larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        own = least.select("a", F.col("low").alias("b"))
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).union(own)
    return moved.where("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of the links (a, b) with the smallest node it can reach.

    Returns ``node`` and ``component`` for nodes with a link to another node.
    Repeated links, links to oneself and an empty table are fine.
    """
    links = staged(links.where("a <> b").distinct(), "links")
    mark = None
    while True:
        links = staged(_rewire(_rewire(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        mark = now
