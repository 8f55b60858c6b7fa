"""Connected components of a graph given as a table of links."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.text import stored


def smallest_reached(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray
                     ) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column of a matrix of links leads to."""
    top = np.iinfo(np.int64).max
    while linked.size:
        low = np.minimum(rows, np.where(linked, columns, top).min(1))
        high = np.minimum(columns, np.where(linked, low[:, None], top).min(0))
        if (low == rows).all() and (high == columns).all():
            break
        rows, columns = low, high
    return rows, columns


def _point_to_smallest(links: DataFrame, both_ways: bool) -> DataFrame:
    """Tie the neighbours of each node to the smallest one among them and the node."""
    if both_ways:
        links = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    tied = links.join(smallest, "a")
    if both_ways:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return (tied.filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(smallest.select("a", F.col("low").alias("b"))))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node that has a link; ``links`` has columns a and b.

    ``component`` is the smallest node that can be reached. Links of a node
    with itself and links with a null end count for nothing. Each round ties
    neighbours to smaller nodes, first over all links and then downwards,
    until every node hangs on its component's smallest one; the number of
    rounds grows with the logarithm of the graph's size.
    """
    spark = links.sparkSession
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"),
                         (F.col("a") != F.col("b")).alias("real")).filter("real").drop("real")
    links, before = stored(spark, links.distinct(), "links"), None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before or not state[0]:
            break
        before = state
        flatter = _point_to_smallest(_point_to_smallest(links, True).distinct(), False)
        links = stored(spark, flatter.filter("a != b").distinct(), "links")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
