"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tables import materialise


def _signature(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Rows ``(node, root)`` for every linked node, ``root`` the smallest node reachable.

    Alternates two star operations that hang each node's neighbours on their
    smallest one. A logarithmic number of rounds suffices, and no step gathers
    the neighbours of a node: minima are aggregated and joined back.
    """
    edges = materialise(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    )
    before = None
    while (now := _signature(edges)) != before:
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        joined = large.join(lowest, "u")
        small = joined.select("u", F.col("m").alias("v")).union(joined.where("v != m").select("v", "m"))
        edges = materialise(small.distinct())
    roots = edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return roots.union(edges.select("v", "v")).distinct()
