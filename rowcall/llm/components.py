"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcall.sources.sinks import materialize


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with, for every node with an edge.

    ``edges`` has the columns a and b.  In each round all neighbours of a node
    link to the smallest of them, which halves distances; each round is written,
    so a lost executor costs one round.  Edges stay as many as nodes or fewer
    than before, and hubs are reduced by the aggregate before the shuffle.
    """
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    links, state = _written(links)
    while True:
        both = links.union(links.select(F.col("to"), F.col("node")))
        smallest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        moved = both.join(smallest, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        own = smallest.select("node", F.col("least").alias("to"))
        links, after = _written(moved.union(own).where("node <> to").distinct())
        if after == state:
            break
        state = after
    return links.select("node", F.col("to").alias("component")).union(links.select("to", "to")).distinct()


def _written(links: DataFrame) -> tuple[DataFrame, tuple]:
    written = materialize(links, "components")
    return written, tuple(written.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "to"))).first())
