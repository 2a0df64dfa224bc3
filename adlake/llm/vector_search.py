"""Exact top-k search by inner product with two cover trees.

Vectors are dealt into blocks of bounded size, and every block of queries meets every block of candidates:
blocks, not rows, are paired. In a task, both blocks become trees of nested balls. A pair of balls is
pruned as a whole when no candidate in the one can beat the worst k-th score of any query in the other: for
centres q and p with radii r and s, no product inside exceeds ``q.p + |q| s + |p| r + r s``. Surviving pairs
are split, the wider ball first, down to leaves whose products are computed exactly. The best k of every
block pair are then merged per query.

Defined cases: vectors that are null or hold null or non-finite components take no part; vectors of unequal
lengths are never compared; equal scores go to the smaller id; with fewer than k candidates all are
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value

QUERIES_PER_BLOCK = 1_024
ROWS_PER_BLOCK = 8_192
LEAF = 64
SLACK = 1e-6


@dataclass
class Ball:
    """A node of a cover tree: the rows in ``rows`` lie within ``radius`` of ``centre``."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    norm: float
    parts: tuple[Ball, ...] = ()


def cover_tree(vectors: np.ndarray, rows: np.ndarray | None = None) -> Ball:
    """Nested balls over ``vectors``: each is split between centres that are far apart, whose balls cover it."""
    rows = np.arange(len(vectors)) if rows is None else rows
    own = vectors[rows]
    centre = own.mean(axis=0)
    distance = np.sqrt(((own - centre) ** 2).sum(axis=1))
    ball = Ball(rows, centre, float(distance.max()), float(np.sqrt(centre @ centre)))
    if len(rows) > LEAF and ball.radius > 0:
        first = own[distance.argmax()]
        to_first = ((own - first) ** 2).sum(axis=1)
        second = own[to_first.argmax()]
        nearer = to_first <= ((own - second) ** 2).sum(axis=1)
        if 0 < nearer.sum() < len(rows):
            ball.parts = (cover_tree(vectors, rows[nearer]), cover_tree(vectors, rows[~nearer]))
    return ball


def highest(q: Ball, p: Ball) -> float:
    """No inner product between the two balls is higher."""
    return float(q.centre @ p.centre) + q.norm * p.radius + p.norm * q.radius + q.radius * p.radius


def search(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores (queries x k) of the best candidates of every query, -1 and -inf where there are fewer.
    A query is no candidate of its own."""
    best = np.full((len(queries), k), -np.inf)
    found = np.full((len(queries), k), -1, dtype=np.int64)
    roots = cover_tree(queries), cover_tree(vectors)
    pending, order = [(-highest(*roots), 0, *roots)], 0
    while pending:
        bound, _, q, p = heapq.heappop(pending)
        worst = best[q.rows, -1].min()
        if -bound < worst - SLACK * (1 + abs(worst)):
            continue
        if not q.parts and not p.parts:
            scores = queries[q.rows] @ vectors[p.rows].T
            scores[query_ids[q.rows][:, None] == ids[p.rows][None, :]] = -np.inf
            all_scores = np.hstack([best[q.rows], scores])
            all_ids = np.hstack([found[q.rows], np.broadcast_to(ids[p.rows], scores.shape)])
            top = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
            best[q.rows] = np.take_along_axis(all_scores, top, axis=1)
            found[q.rows] = np.take_along_axis(all_ids, top, axis=1)
            continue
        split_query = bool(q.parts) and (not p.parts or q.radius > p.radius)
        for pair in [(x, p) for x in q.parts] if split_query else [(q, x) for x in p.parts]:
            order += 1
            heapq.heappush(pending, (-highest(*pair), order, *pair))
    return found, best


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(vector.isNotNull() & finite, F.lit(False))


def _dealt(vectors: DataFrame, is_query: Column) -> DataFrame:
    """Every vector in each pair of blocks that needs it: the queries (``asks``) of a block with the rows of
    every block of candidates, and the other way round. Vectors of different lengths share no pair."""
    rows = vectors.select("vec_id", "vector", F.size("vector").alias("dim"), is_query.alias("asks"))
    blocks = rows.groupBy("dim").agg(
        F.ceil(F.count_if("asks") / QUERIES_PER_BLOCK).alias("query_blocks"),
        F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("row_blocks"),
    )
    rows = rows.join(blocks.where("query_blocks > 0"), "dim").withColumn("hash", F.xxhash64("vec_id", "vector"))

    def every(blocks: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(blocks) - 1))

    def own(blocks: str) -> Column:
        return F.pmod("hash", blocks)

    columns = ["dim", "query_block", "row_block", "asks", "vec_id", "vector"]
    queries = rows.where("asks").withColumn("query_block", own("query_blocks")).withColumn("row_block", every("row_blocks"))
    others = rows.withColumn("asks", F.lit(False)).withColumn("row_block", own("row_blocks")).withColumn("query_block", every("query_blocks"))
    return queries.select(columns).unionAll(others.select(columns))


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` candidates with the highest inner product for every row of
    ``vectors`` (vec_id, vector) that ``is_query`` holds for; all other rows are its candidates."""

    def one(block: pd.DataFrame) -> pd.DataFrame:
        queries, rows = block[block["asks"]], block[~block["asks"]]
        if not len(queries) or not len(rows):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        ids = queries["vec_id"].to_numpy()
        found, best = search(ids, np.stack(queries["vector"]), rows["vec_id"].to_numpy(), np.stack(rows["vector"]), k)
        there = np.isfinite(best)
        return pd.DataFrame(
            {"query_id": np.repeat(ids, there.sum(axis=1)), "vec_id": found[there], "score": best[there]}
        )

    found = (
        _dealt(vectors.where(usable(F.col("vector"))), is_query)
        .groupBy("dim", "query_block", "row_block")
        .applyInPandas(one, "query_id long, vec_id long, score double")
    )
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "vec_id"))), 1, k)
    return (
        found.groupBy("query_id")
        .agg(best.alias("best"))
        .select("query_id", F.posexplode("best").alias("place", "hit"))
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.minus")).alias("score"))
    )


ship_by_value(__name__)
