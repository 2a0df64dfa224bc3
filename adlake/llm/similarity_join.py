"""Near-duplicate documents by the Jaccard similarity of their word n-grams, without missing a link.

The hashes of all n-grams have one global order. It is cut into fragments, the same for all documents of
about one size, so every document's set falls into parts. Two linked sets differ in fewer n-grams than there
are fragments, hence some of their parts are equal. Documents that share a part are gathered into clusters,
and in a cluster the overlap of two documents is counted in each fragment separately and summed per pair.

Passages that many documents quote make equal parts too. At least ``m`` parts of linked sets are equal, so
each document can leave out its ``m - 1`` most common parts: the rarest of the equal ones stays in both.

Scale: equal sets are found first, and one document stands for all. A cluster is cut into blocks of bounded
size; a task compares two blocks and returns links that connect documents not connected yet, not all pairs.

Defined cases: a text without words has an empty set and no links; a text with fewer than n words has one
n-gram, all its words; repeated rows of an id are one document each but share its component; an empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy import uint64 as u64
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.components import connected_components
from adlake.llm.storage import new_folder, small_side, stored
from adlake.llm.words import word_windows

BLOCK_DOCS = 256
FRAGMENT_GRAMS = 2_048
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
SETS = "doc_id long, n_grams long, set_hash binary, grids array<struct<common:int,parts:array<long>>>"


def mixed_bits(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers whose results look random."""
    x = (x ^ (x >> u64(32))) * u64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> u64(32))) * u64(0xD6E8FEB86659FD93)
    return x ^ (x >> u64(32))


@dataclass(frozen=True)
class Rule:
    """Sets of ``n``-grams are linked if 100 * intersection >= ``percent`` * union."""

    n: int
    percent: int

    def __post_init__(self):
        if not 80 <= self.percent <= 100:
            raise ValueError("percent must be from 80 to 100: less similar sets need not have equal parts")

    @property
    def growth(self) -> float:
        return 100 / min(self.percent, 99)

    def grid(self, size: int) -> int:
        """Class of sizes; linked sets are of the same class or of neighbouring ones."""
        return int(np.log(size) / np.log(self.growth) + 1e-9)

    def most_apart(self, grid: int) -> int:
        """In how many n-grams two linked sets of at most this class can differ."""
        return int(2 * self.growth ** (grid + 1) * (100 - self.percent) / (100 + self.percent))


def gram_set(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams of a text, A-Z in lower case."""
    windows = word_windows((text or "").encode().translate(LOWER))
    words = np.concatenate([np.fromiter(map(xxhash.xxh64_intdigest, w), "u8", len(w)) for w in windows])
    n = min(n, len(words))
    if not n:
        return words
    grams = np.zeros(len(words) - n + 1, "u8")
    for k in range(n):
        grams = mixed_bits(grams + words[k : k + len(grams)])
    return np.unique(grams)


def set_parts(grams: np.ndarray, rule: Rule) -> Iterator[tuple[int, np.ndarray]]:
    """Hashes of the non-empty parts of a set, for its own class of sizes and the next, and how many of the
    most common ones may be left out.

    Equal parts can both be empty. If a set has too many empty parts for one that isn't to be certain, the
    order is shuffled and cut again, until it has few enough; linked sets then meet at the earlier cut.
    """
    for grid in (rule.grid(len(grams)), rule.grid(len(grams)) + 1):
        apart = rule.most_apart(grid)
        fragments, order, cut = apart + apart // 4 + 2, grams, 0
        while True:
            fragment = ((order >> u64(32)) * u64(fragments)) >> u64(32)
            starts = np.flatnonzero(np.diff(fragment, prepend=u64(fragments)))
            label = u64(grid << 40 | cut << 32) + fragment[starts]
            common = len(starts) - apart - 1
            yield max(common, 0), mixed_bits(np.add.reduceat(mixed_bits(order), starts) ^ mixed_bits(label))
            if common >= 0:
                break
            cut += 1
            order = np.sort(mixed_bits(order + u64(cut)))


def describe_sets(docs: DataFrame, rule: Rule) -> DataFrame:
    """Size, hash and parts of every document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grid = pa.struct([("common", pa.int32()), ("parts", pa.list_(pa.int64()))])
        for batch in batches:
            sizes, hashes, grids = [], [], []
            for text in batch["text"]:
                grams = gram_set(text.as_py(), rule.n)
                sizes.append(len(grams))
                hashes.append(hashlib.blake2b(grams.tobytes(), digest_size=16).digest())
                cuts = set_parts(grams, rule) if len(grams) else ()
                grids.append([{"common": common, "parts": parts.view("i8")} for common, parts in cuts])
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(hashes, pa.binary()), pa.array(grids, pa.list_(grid))],
                names=["doc_id", "n_grams", "set_hash", "grids"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(describe, SETS)


def candidate_links(sets: DataFrame) -> DataFrame:
    """Links (a, b) that connect all documents of ``sets`` that could be linked."""
    grids = sets.select("doc_id", F.posexplode("grids").alias("grid", "cut"))
    parts = grids.select("doc_id", "grid", "cut.common", F.explode("cut.parts").alias("part"))
    sharing = Window.partitionBy("part")
    shared = parts.withColumns(
        {"n_docs": F.count("*").over(sharing), "first": F.min("doc_id").over(sharing)}
    ).where("n_docs > 1")
    place = F.row_number().over(Window.partitionBy("doc_id", "grid").orderBy(F.desc("n_docs"), "part"))
    rare = shared.withColumn("place", place).where("place > common")
    # The first document of a part may itself leave the part out, which only makes clusters larger.
    return rare.select(F.col("doc_id").alias("a"), F.col("first").alias("b")).where("a <> b").distinct()


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets of ``left`` with all of ``right``, summed over the fragments of
    the n-grams' order."""
    total = np.zeros((len(left), len(right)), "f4")
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    for start in range(0, len(shared), FRAGMENT_GRAMS):
        fragment = shared[start : start + FRAGMENT_GRAMS]
        total += _members(left, fragment) @ _members(right, fragment).T
    return total


def _members(sets: list[np.ndarray], fragment: np.ndarray) -> np.ndarray:
    there = np.zeros((len(sets), len(fragment)), "f4")
    for row, grams in zip(there, sets, strict=True):
        own = grams[np.searchsorted(grams, fragment[0]) : np.searchsorted(grams, fragment[-1], "right")]
        at = np.minimum(np.searchsorted(fragment, own), len(fragment) - 1)
        row[at[fragment[at] == own]] = 1
    return there


def spanning_links(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Links that connect whatever the symmetric matrix ``linked`` connects, one fewer than documents at most."""
    unseen = np.ones(len(linked), bool)
    for root in range(len(linked)):
        pending = [root] if unseen[root] else []
        unseen[root] = False
        while pending:
            node = pending.pop()
            found = np.flatnonzero(linked[node] & unseen)
            unseen[found] = False
            pending += found.tolist()
            yield from ((node, other) for other in found.tolist())


def verified_links(docs: DataFrame, clusters: DataFrame, rule: Rule, folder: str) -> DataFrame:
    """Links (a, b) between documents of one cluster (doc_id, cluster) that connect all linked ones."""

    def grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [gram_set(text.as_py(), rule.n).tobytes() for text in batch["text"]]
            yield batch.drop_columns(["text"]).append_column("grams", pa.array(sets, pa.binary()))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(g, "u8") for g in block["grams"]]
        ids, sizes = block["doc_id"].to_numpy(), np.array(list(map(len, sets)))
        both = overlaps(sets, sets).astype("i8")
        linked = 100 * both >= rule.percent * (sizes[:, None] + sizes[None, :] - both)
        links = np.array(list(spanning_links(linked)), "i8").reshape(-1, 2)
        return pd.DataFrame({"a": ids[links[:, 0]], "b": ids[links[:, 1]]})

    blocks = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))
    members = small_side(clusters.join(blocks, "cluster"), f"{folder}/members")
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(members, "doc_id")
    own, other = F.pmod(F.xxhash64("doc_id"), "blocks"), F.explode(F.expr("sequence(0, blocks - 1)"))
    return (
        texts.select("doc_id", "cluster", "blocks", "text")
        .mapInArrow(grams, "doc_id long, cluster long, blocks long, grams binary")
        .withColumn("other", other)
        .withColumns({"one": F.least(own, "other"), "two": F.greatest(own, "other")})
        .groupBy("cluster", "one", "two")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id, the smallest id that links lead to, of every row of ``docs``
    (doc_id, text)."""
    rule, folder = Rule(n, percent), new_folder(docs.sparkSession, "similarity-join")
    sets = stored(describe_sets(docs, rule), f"{folder}/sets")
    # One document stands for all with an equal set.
    equal = sets.where("n_grams > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    copies = sets.select("doc_id", "set_hash").join(equal.where("copies > 1"), "set_hash").where("doc_id > first")
    single = sets.join(small_side(copies.select("doc_id"), f"{folder}/copies"), "doc_id", "left_anti")
    clusters = with_roots(connected_components(candidate_links(single))).toDF("doc_id", "cluster")
    links = stored(verified_links(docs, clusters, rule, folder), f"{folder}/links")
    found = connected_components(links).toDF("first", "linked")
    groups = equal.join(found, "first", "left").select("set_hash", F.coalesce("linked", "first").alias("component_id"))
    return (
        sets.select("doc_id", "n_grams", "set_hash")
        .join(groups, "set_hash", "left")
        .select("doc_id", F.col("n_grams").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def with_roots(components: DataFrame) -> DataFrame:
    """``components`` (node, component) and a row for the smallest node of each."""
    roots = components.select(F.col("component").alias("node"), "component").distinct()
    return components.unionAll(roots)


def one_of_each(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near duplicates, that with the smallest id."""
    others = near_duplicates(docs, n, percent).where("doc_id > component_id").select("doc_id")
    dropped = small_side(others, f"{new_folder(docs.sparkSession, 'similarity-join')}/dropped")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


ship_by_value(__name__)
