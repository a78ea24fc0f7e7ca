"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Every `a` with the least of itself and its `b`s."""
    return links.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """For each node that has links (columns a and b): node, and component, its least member.

    Alternates two steps until nothing changes. The large star links every
    neighbour above a node to the node's least neighbour; the small star does so
    with the neighbours below it. Both keep what is connected connected, and end
    in stars around the least members after a number of rounds that grows with
    the logarithm of the graph. The minimum is aggregated before it is joined
    back, so a node with very many links is no single task's burden.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (
            both.join(_to_least(both), F.col("a") == F.col("node"))
            .where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b"))
            .distinct()
        )
        small = large.join(_to_least(large), F.col("a") == F.col("node")).select(
            F.explode(
                F.array(
                    F.struct(F.col("b").alias("a"), F.col("least").alias("b")),
                    F.struct(F.col("a").alias("a"), F.col("least").alias("b")),
                )
            ).alias("link")
        )
        links = stored(small.select("link.*").where("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = now
