"""Connected components of links, as repeated joins that shrink every component to a star."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coverwise.session import stored


def components(links: DataFrame, folder: str) -> DataFrame:
    """The smallest id reachable from each linked id: ``id``, ``component``.

    ``links`` has ``a`` and ``b``, numbers or text, in either order; null and self links
    are ignored. Each step points the larger neighbours of an id, then its smaller ones, at
    the smallest. The number of steps grows with the logarithm of the longest chain.
    ``folder`` takes one table per step, so no step depends on files of a lost executor.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = stored(edges, f"{folder}/links-0")
    before, step = None, 0
    while (state := edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()) != before:
        before, step = state, step + 1
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
        larger = both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        smallest = larger.groupBy("a").agg(F.min("b").alias("root"))
        smaller = larger.join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))
        edges = stored(smaller.union(smallest.select("a", "root")).where("a <> b").distinct(), f"{folder}/links-{step}")
    roots = edges.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "id")
    return roots.union(roots.select("component", "component").distinct())
