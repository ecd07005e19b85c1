"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kursbuch.storage import materialize


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable (``component``) for every ``node`` of the edges (a, b).

    Rounds of the large-star and small-star steps pull all nodes of a component
    to its smallest one; their number grows with the logarithm of its size. The
    steps take minima by aggregation, so a node with very many edges is no group
    that one task must hold. Edges and minima are read from written tables where they
    meet, as adaptive execution splits a join of a frequent node only between plain
    shuffles. Edges with a null end are left out.
    """
    stars = materialize(edges.select("a", "b").where("a != b").distinct(), "edges")
    state = None
    while True:
        links = _both_ways(stars)
        least = materialize(links.groupBy("a").agg(F.least("a", F.min("b")).alias("least")), "minima")
        large = links.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        downward = materialize(
            large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
        least = materialize(downward.groupBy("a").agg(F.min("b").alias("least")), "minima")
        small = downward.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b").unionByName(
            least.select("a", F.col("least").alias("b")))
        stars = materialize(small.distinct(), "edges")
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
