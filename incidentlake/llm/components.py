"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from incidentlake.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, component).

    ``links`` has two long columns, ``a`` and ``b``, in any order and with
    repeats. Nodes without a link to another node are not returned, nor are
    links with a NULL end. Every round links each node to the smallest node of
    its neighbourhood, first for its larger, then for its smaller neighbours,
    until only stars are left; the number of rounds grows with the logarithm
    of the longest path. Only minima are grouped, never neighbour lists.
    """
    edges = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(state) == seen or not state[0]:
            break
        seen = tuple(state)
        edges = stored(_link_smaller(_link_larger(edges)), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def _link_larger(edges: DataFrame) -> DataFrame:
    """Links the larger neighbours of each node to the smallest of its neighbourhood."""
    both = edges.union(edges.select("b", "a"))
    lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (
        edges.select(F.col("b").alias("a"), F.col("a").alias("larger"))
        .join(lowest, "a")
        .select(F.col("larger").alias("a"), F.col("low").alias("b"))
        .distinct()
    )


def _link_smaller(edges: DataFrame) -> DataFrame:
    """Links the smaller neighbours of each node, and the node, to the smallest of them."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return (
        edges.join(lowest, "a")
        .select(F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e"))
        .select("e.a", "e.b")
        .where("a <> b")
        .distinct()
    )
