"""Last-write-wins selection: the state an ordered sequence of insert-or-replace upserts leaves."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# As many whole documents as a task sorts in a few hundred MB.
ROWS_PER_TASK = 400_000


def spread_by_key(rows: DataFrame, count: int, keys: Sequence[str]) -> DataFrame:
    """Deal out ``count`` wide ``rows`` by ``keys``, so that tasks that sort them don't grow with the table.

    Rows that fit the cluster's cores stay where they are: Spark then drops repeated ones before its own shuffle.
    """
    tasks = math.ceil(count / ROWS_PER_TASK)
    return rows.repartition(tasks, *keys) if tasks > rows.sparkSession.sparkContext.defaultParallelism else rows


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column]) -> DataFrame:
    """Keep, for each key, the row that is last in ``order`` (ascending columns; the last row wins).

    A ``row_number() == 1`` filter lets Spark insert a partial per-key limit before the shuffle, so
    repeated versions are dropped map-side and only survivors cross the network.
    """
    ordering = [(F.col(c) if isinstance(c, str) else c).desc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*ordering)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
