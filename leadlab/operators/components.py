"""Connected components of a graph that is kept in Spark all the time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlab.session import written


def components(links: DataFrame) -> DataFrame:
    """(node, root) for each node of links (a, b); root is the smallest node reachable.

    Nodes can be of any type that has an order. Each round links a node's
    larger neighbours to its smallest one, then a node to the smallest among its
    smaller ones, until only stars are left; a path of n nodes takes about
    log n rounds. A hot node costs one row for each neighbour, and neighbours
    are never gathered in a list. Null ends are left out.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a is not null and b is not null and a != b").distinct()
    edges, before = written(edges, "links"), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(smallest, "a")
        edges = written(
            small.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(smallest.select("a", F.col("least").alias("b")))
            .where("a != b").distinct(), "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
