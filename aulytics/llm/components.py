"""Connected components of a graph of links, without gathering any component in one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aulytics.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node of the component of every node in ``links`` (columns ``a``, ``b``, both long).

    Alternates two rewrites until nothing changes: every node passes its
    smallest neighbour first to its larger, then to its smaller neighbours.
    The links of each component shrink to a star around its smallest node.
    Nodes without a link to another node are not returned.
    """
    edges = cut_lineage(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        larger = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = cut_lineage(smaller.union(least.select("u", F.col("m").alias("v"))).where("u != v").distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(edges.select("v", "v").distinct())
