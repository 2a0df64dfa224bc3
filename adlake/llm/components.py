"""Connected components of a graph given as a table of links, for graphs of any size.

Every node points to the smallest node that it knows. Each round links a node's larger neighbours, and then
its smaller ones, to the smallest; the graph turns into stars around the smallest node of each component
in few rounds, however long its chains are. The links of every round are written to shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlake.llm.storage import new_folder, stored


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger neighbours of every node, or the node and its smaller ones, to the smallest of them."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else links
    least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = both.join(least, "a")
    if larger:
        return moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
    own = least.select("a", F.col("least").alias("b"))
    return moved.select(F.col("b").alias("a"), F.col("least").alias("b")).unionAll(own).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest node, for every node of ``links`` (a, b) that isn't itself the
    smallest of its component."""
    folder = new_folder(links.sparkSession, "components")
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current, before, step = stored(ordered.distinct(), f"{folder}/0"), None, 0
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before or not state[0]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before, step = state, step + 1
        current = stored(_to_smallest(_to_smallest(current, larger=True), larger=False), f"{folder}/{step}")
