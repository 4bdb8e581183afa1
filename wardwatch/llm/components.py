"""Connected components of a link table, by alternating star contractions.

Links are joined by sorting, as each round would otherwise send a copy of them through the driver.
"""
from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.frames import save


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per ``u`` of pairs ``(u, v)``: ``m``, the least of itself and its ``v``."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour above a node to the node's lowest neighbour."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.join(_lowest(both).hint("merge"), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its lower neighbours to the lowest of them."""
    lowest = _lowest(edges)
    moved = edges.join(lowest.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest.select("u", F.col("m").alias("v"))).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of ``links (src, dst)`` with the smallest node they are connected to.

    Returns ``(node, component)`` for every node with a link to another one. Each
    round's links are written to the shared work folder; their number never grows,
    and rounds end when the links stay the same: stars around the smallest nodes.
    """
    edges = save(links.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
                 .distinct(), "components")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen, edges = state, save(_small_star(_large_star(edges)), "components")
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            .union(edges.select("v", "v").distinct()))
