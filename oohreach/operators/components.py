"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oohreach.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``links`` (a, b): rows (node, root), roots included.

    Alternates between joining larger and smaller neighbours to the smallest
    one, which halves distances, until no link changes. Every step is written
    to the shared checkpoint folder. Nulls link nothing.
    """
    def least(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("a").agg(F.min("b").alias("m"))

    links = materialize(links.dropna().filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        # Each node tells its larger neighbours about its smallest one.
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        near = least(both).select("a", F.least("a", "m").alias("m"))
        large = both.filter("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        # Then its smaller neighbours join the smallest of them.
        low = least(large)
        links = materialize(large.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").union(low.select("a", F.col("m").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
