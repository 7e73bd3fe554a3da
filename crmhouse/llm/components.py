"""Connected components of a table of links, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmhouse.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b): the smallest node it is connected to.

    Each step links neighbours to the smallest node around them, so paths halve and the links end
    as stars. Minima are pre-aggregated before the shuffle and stored before the joins back, so
    that Spark broadcasts small ones and splits a hub with very many neighbours over several tasks.
    Links to oneself, repeated links and an empty table are allowed; links with a null end are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter(F.col("a") != F.col("b")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = materialize(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")), "least")
        large = materialize(both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")), "large_star")
        least = materialize(large.groupBy("a").agg(F.min("b").alias("m")), "least")
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").unionAll(
            least.select("a", F.col("m").alias("b"))
        )
        edges = materialize(small.distinct(), "links")
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 2**31)).first()
        if seen == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", F.col("b").alias("component")).distinct()
            )
        before = seen
