"""Connected components of a link table, as joins and aggregations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import shared_root


def connected_components(links: DataFrame) -> DataFrame:
    """Links `a`, `b` (long) to `node`, `component`, the smallest node reachable, for linked nodes.

    Alternates two steps until every component is a star around its smallest node: each node
    passes its larger neighbours on to its smallest one, then its smaller neighbours. Minima
    are combined before the shuffle and the joins can be split by adaptive execution, so a hub
    with very many links is no single task's work. Every step is checkpointed to the shared
    folder. Nulls, self links and repeated links are ignored; no links give no rows.
    """
    shared_root(links.sparkSession)
    stars = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    stars = stars.where("a > b").distinct().checkpoint()
    seen = None
    while True:
        # Larger neighbours: with m the smallest of a node and its neighbours, (v, m) for each v above it.
        ways = stars.union(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ways.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        up = ways.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Smaller neighbours: all of them, and the node itself, go to the smallest.
        least = up.groupBy("a").agg(F.min("b").alias("m"))
        moved = up.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = least.select("a", F.col("m").alias("b")).union(moved).distinct().checkpoint()
        # Both steps only ever lower labels, so an unchanged digest of the links means they are stars.
        digest = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("long"))).first()
        if digest == seen:
            break
        seen = digest
    own = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(own)
