"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardsentry.session import reliable_checkpoint


def _to_smallest(edges: DataFrame) -> DataFrame:
    """For each ``a``, tie it and all its ``b`` to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that can be reached from it.

    ``edges`` has the columns ``a`` and ``b``; direction, loops and repeats do not
    matter, and ids without an edge are not returned. Neighbours are tied to the
    smallest of them in turns, first the larger ones, then the smaller ones, until
    every id hangs on its component's smallest. The turns grow with the logarithm of
    the longest path. No id's neighbours are gathered in one place.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = reliable_checkpoint(edges), None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Ids that are the smallest of their neighbours keep their own edges this way.
        large = large.where("a <> b").distinct()
        small = _to_smallest(large)
        edges = (
            small.select(F.col("b").alias("a"), F.col("m").alias("b"))
            .union(small.select("a", F.col("m").alias("b")))
            .where("a <> b")
            .distinct()
        )
        edges = reliable_checkpoint(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
    )
