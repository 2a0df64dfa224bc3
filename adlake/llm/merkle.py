"""A Merkle tree over the rows of a data set: one root that vouches for every row, and a proof for each.

Rows are the leaves. The leaves of a source, in the order of their ids, form a tree in which every 16 neighbours
share a parent; the roots of all sources form a last tree, in the order of the sources, whose root stands for the
data set. A parent keeps a copy of its hash's state before each of its children. To check a row that may have
changed, its leaf is folded up to the root: each parent resumes from the state before the changed child and only
hashes the new digest and what stands right of it.

A task works on a block of 256 neighbours and two levels of the tree, so a source of any size spreads over many
tasks. Going up, each block leaves one node for the next round; going down, each block is handed its path to the root.

Defined cases: a null value differs from an empty one; a null source is a source of its own, ordered first; rows that
share an id are ordered by their digest and each get a proof; a source of one row has that leaf as its root; an
empty table gives an empty result; columns that aren't named are ignored.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.storage import new_folder, small_side, stored

FANOUT = 16
BLOCK = FANOUT**2
HEX = 64

NODES = "tree string, position long, size long, digest string"
PATHS = "tree string, block long, slots array<int>, families array<string>, subroot string, root string"
PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def row_digest(*values: Column) -> Column:
    """Hexadecimal SHA-256 of a row: each value as its number of UTF-8 bytes, a colon and the value, or ``-`` if null."""
    texts = [value.cast("string") for value in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


class Parent:
    """A node that keeps the state of its hash before each child. ``family`` has its children's digests end to end."""

    def __init__(self, family: str):
        self.family, self.before, state = family.encode(), [], sha256()
        for at in range(0, len(self.family), HEX):
            self.before.append(state.copy())
            state.update(self.family[at : at + HEX])
        self.digest = state.hexdigest()

    def siblings(self, slot: int) -> bytes:
        return self.family[: slot * HEX] + self.family[(slot + 1) * HEX :]

    def with_child(self, slot: int, digest: str) -> str:
        """The node's digest if the child at ``slot`` had another ``digest``."""
        state = self.before[slot].copy()
        state.update(digest.encode() + self.family[(slot + 1) * HEX :])
        return state.hexdigest()


def _levels(digests: list[str], size: int) -> list[list[Parent]]:
    """The parents above a block's nodes, level by level: two levels, or up to the root of a tree of ``size`` nodes
    that fits into one block."""
    levels = []
    while len(digests) > 1 if size <= BLOCK else len(levels) < 2:
        levels.append([Parent("".join(digests[at : at + FANOUT])) for at in range(0, len(digests), FANOUT)])
        digests = [parent.digest for parent in levels[-1]]
    return levels


def _raised(rows: pa.Table) -> pa.Table:
    """The node that a block of nodes comes to."""
    rows = rows.sort_by("position")
    size, digests = rows["size"][0].as_py(), rows["digest"].to_pylist()
    levels = _levels(digests, size)
    top = levels[-1][0].digest if levels else digests[0]
    node = {"tree": rows["tree"][0].as_py(), "position": rows["position"][0].as_py() // BLOCK, "size": -(-size // BLOCK), "digest": top}
    return pa.Table.from_pylist([node], rows.select(["tree", "position", "size", "digest"]).schema)


def _own_paths(levels: list[list[Parent]], place: int) -> list[tuple[Parent, int]]:
    """Each parent above the node at ``place`` of a block, with the slot of the child that leads to it."""
    return [(level[place // FANOUT ** (k + 1)], place // FANOUT**k % FANOUT) for k, level in enumerate(levels)]


def _lowered(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The paths from each node of a block to the root, given the path of the block."""
    rows, path = rows.sort_by("position"), above.to_pylist()[0]
    levels = _levels(rows["digest"].to_pylist(), rows["size"][0].as_py())
    out = []
    for place, position in enumerate(rows["position"].to_pylist()):
        own = _own_paths(levels, place)
        slots, families = [slot for _, slot in own], [parent.family.decode() for parent, _ in own]
        out.append(path | {"block": position, "slots": slots + path["slots"], "families": families + path["families"]})
    return pa.Table.from_pylist(out, above.schema)


def _proved(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The proof of each leaf of a block, and the root that its presented digest leads to."""
    rows, path = rows.sort_by("position"), above.to_pylist()[0]
    levels = _levels(rows["digest"].to_pylist(), rows["size"][0].as_py())
    upper = [(Parent(family), slot) for family, slot in zip(path["families"], path["slots"], strict=True)]
    beside = b"".join(parent.siblings(slot) for parent, slot in upper)
    proofs, roots = [], []
    for place, folded in enumerate(rows["presented"].to_pylist()):
        own = _own_paths(levels, place)
        proofs.append(sha256(b"".join(parent.siblings(slot) for parent, slot in own) + beside).hexdigest())
        for parent, slot in (*own, *upper):
            folded = parent.with_child(slot, folded)
        roots.append(folded)
    n = len(proofs)
    columns = [rows["doc_id"], rows["digest"], pa.array([path["subroot"]] * n), pa.array([path["root"]] * n), pa.array(proofs), pa.array(roots)]
    return pa.table(columns, names=[field.split()[0] for field in PROOFS.split(", ")])


def _placed(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` with their ``position`` in their ``tree`` by ``order``, and its ``size``. Sorts by ranges over all trees,
    then adds up rows per tree and task."""
    key = ["tree", *order]
    ordered = rows.repartitionByRange(*key).sortWithinPartitions(*key).withColumn("row", F.monotonically_increasing_id())
    ordered = stored(ordered, f"{folder}/ordered").withColumn("part", F.shiftright("row", 33))
    parts = ordered.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("part")) - F.col("n")
    starts = parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    joined = ordered.join(small_side(starts, f"{folder}/starts"), ["tree", "part"])
    return joined.withColumn("position", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _grown(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """The layers of nodes from ``nodes`` up to one node per tree."""
    layers, size = [nodes], nodes.agg(F.max("size")).first()[0]
    while size > 1:
        blocks = layers[-1].select("tree", "position", "size", "digest").groupBy("tree", F.floor(F.col("position") / BLOCK))
        layers.append(stored(blocks.applyInArrow(_raised, NODES), f"{folder}/layer{len(layers)}"))
        size = -(-size // BLOCK)
    return layers


def _with_paths(nodes: DataFrame, paths: DataFrame, function, schema: str) -> DataFrame:
    blocks = nodes.groupBy("tree", F.floor(F.col("position") / BLOCK))
    return blocks.cogroup(paths.groupBy("tree", "block")).applyInArrow(function, schema)


def proofs(rows: DataFrame) -> DataFrame:
    """Build the tree over ``rows`` (doc_id, source, leaf, presented) and check each row against it.

    ``leaf`` is the digest that a row had when the data set was sealed, ``presented`` the one that it has now. Returns
    doc_id, leaf, the root of its source (``subroot``), the ``root`` of all, ``proof_sha256`` (SHA-256 of all siblings on
    the way to the root, from the bottom, left to right), ``folded_root`` (the root that the presented digest leads to)
    and ``verified``, whether the two roots are equal."""
    folder = new_folder(rows.sparkSession, "merkle")
    # The prefix tells a null source from an empty one and keeps the order: null first, then by bytes.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")).alias("tree")
    leaves = rows.select(tree, F.col("doc_id").cast("long").alias("doc_id"), F.col("leaf").alias("digest"), "presented")
    leaves = stored(_placed(leaves, ["doc_id", "digest"], f"{folder}/leaves"), f"{folder}/placed")
    if leaves.isEmpty():
        return rows.sparkSession.createDataFrame([], PROOFS).withColumn("verified", F.lit(True))
    layers = _grown(leaves, f"{folder}/sources")
    # The roots of the sources are the leaves of one last tree.
    subroots = layers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    subroots = stored(_placed(subroots, ["source"], f"{folder}/subroots"), f"{folder}/placed-subroots")
    tops = _grown(subroots, f"{folder}/top")
    paths = tops[-1].select(
        "tree",
        F.col("position").alias("block"),
        F.array().cast("array<int>").alias("slots"),
        F.array().cast("array<string>").alias("families"),
        F.lit("").alias("subroot"),
        F.col("digest").alias("root"),
    )
    for depth, layer in enumerate(reversed(tops[:-1])):
        paths = stored(_with_paths(layer.select("tree", "position", "size", "digest"), paths, _lowered, PATHS), f"{folder}/top-paths{depth}")
    named = subroots.select(F.col("position").alias("block"), "source", "digest")
    paths = paths.drop("tree", "subroot").join(named, "block").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("block"), "slots", "families", F.col("digest").alias("subroot"), "root"
    )
    for depth, layer in enumerate(reversed(layers[1:-1])):
        paths = stored(_with_paths(layer, paths, _lowered, PATHS), f"{folder}/paths{depth}")
    return _with_paths(leaves, paths, _proved, PROOFS).withColumn("verified", F.col("folded_root") == F.col("root"))


ship_by_value(__name__)
