"""Trees, proofs and folded roots equal plain ones, for trees of one to three levels."""

from __future__ import annotations

import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from adlake.llm import merkle
from tests.llm.rows import documents, empty


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def folded(nodes, fanout, place=None, changed=None):
    """Root of ``nodes``, the siblings on the way of the node at ``place`` and the root if it were ``changed``."""
    siblings = []
    while len(nodes) > 1:
        if place is not None:
            start = place - place % fanout
            family = nodes[start : start + fanout]
            siblings += family[: place - start] + family[place - start + 1 :]
            changed = digest(*family[: place - start], changed, *family[place - start + 1 :])
            place //= fanout
        nodes = [digest(*nodes[at : at + fanout]) for at in range(0, len(nodes), fanout)]
    return nodes[0], siblings, changed


def plain_proofs(rows, fanout):
    trees = {}
    for doc_id, source, leaf, presented in rows:
        trees.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf, presented))
    names = sorted(trees, key=lambda s: (s is not None, (s or "").encode()))
    for leaves in trees.values():
        leaves.sort()
    roots = [folded([leaf for *_, leaf, _ in trees[name]], fanout)[0] for name in names]
    out = []
    for k, name in enumerate(names):
        for at, (known, doc_id, leaf, presented) in enumerate(trees[name]):
            _, lower, changed = folded([x[2] for x in trees[name]], fanout, at, presented)
            root, upper, changed = folded(roots, fanout, k, changed)
            out.append((doc_id if known else None, leaf, roots[k], root, digest(*lower, *upper), changed, changed == root))
    return out


@pytest.mark.parametrize("fanout, sizes", [(3, {None: 40, "": 1, "b": 9, "é": 10, "z": 200, "c": 2}), (16, {"a": 300, None: 5}), (16, {"a": 1})])
def test_proofs_equal_a_plain_tree(spark, monkeypatch, fanout, sizes):
    monkeypatch.setattr(merkle, "FANOUT", fanout)
    monkeypatch.setattr(merkle, "BLOCK", fanout**2)
    rng, rows = random.Random(fanout), []
    for source, n in sizes.items():
        for _ in range(n):
            leaf = digest(str(rng.random()))
            rows.append((rng.choice([None, *range(1000)]), source, leaf, leaf if rng.random() < 0.7 else digest(leaf)))
    df = spark.createDataFrame(rows, "doc_id long, source string, leaf string, presented string").withColumn("tree", F.lit(1))
    got = sorted(map(repr, map(tuple, merkle.proofs(df).collect())))
    assert got == sorted(map(repr, plain_proofs(rows, fanout)))


def test_digest_of_odd_rows(spark):
    docs = documents(spark)
    columns = ["doc_id", "source", "text"]
    got = docs.select(*columns, merkle.row_digest(*map(F.col, columns)).alias("leaf")).collect()
    assert [r.leaf for r in got] == [plain_leaf(r.doc_id, r.source, r.text) for r in got]


def test_no_rows(spark):
    rows = empty(spark).select("doc_id", "source", F.lit("").alias("leaf"), F.lit("").alias("presented"))
    assert merkle.proofs(rows).count() == 0
