"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finguard.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest id of its component, for the ids in ``edges`` (a, b).

    Each round joins every id's larger neighbours, then its smaller ones, to the smallest id
    it knows, until no edge changes. The number of rounds grows with the logarithm of the
    longest chain, and every round is stored, so a lost executor repeats one round only.
    Ids without an edge to another id are left out.
    """
    stars = materialize(_downward(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))))
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        larger = _downward(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        smaller = larger.groupBy("a").agg(F.min("b").alias("m"))
        moved = F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b"))
        stars = materialize(_downward(larger.join(smaller, "a").select(moved.alias("a"), F.col("m").alias("b"))))
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == before:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now


def _downward(edges: DataFrame) -> DataFrame:
    return edges.where("a > b").distinct()
