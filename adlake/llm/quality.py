"""Rejecting junk and abusive documents with a classifier trained on weak labels.

Several cheap labellers each name one kind of fault: symbols instead of prose, the same words over and over, abuse. They
overlap and err in their own ways, and so do the people who reviewed some of the documents. Expectation-maximisation
estimates how often each of them speaks up for sound documents and for each kind of fault, from agreement alone, and
gives every document of a training sample, reviewed or not, a posterior probability of being bad. Abusive words aren't
given: they are the features that stand mostly in documents reviewed as toxic.

The posteriors train a linear scorer over hashed features: words, runs of four characters in them (which catch
inflected and compounded forms) and the shape of the text. The scorer then judges all documents, by their whole texts.

Only the fit uses a sample: at most ``REVIEWED`` reviewed documents and about ``UNREVIEWED`` others, of a very long one
``MOST_FEATURES`` features.

Defined cases: null and empty texts are rejected as empty; repeated rows get equal scores; an empty table gives an empty
result; with no documents to learn from, every non-empty document is kept; all columns of the documents stay as they are.
"""

from __future__ import annotations

import operator
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.llm.words import word_windows

REVIEWED = 6_000
UNREVIEWED = 2_000
MOST_FEATURES = 8_192
BUCKETS = 1 << 20
RUN = 4
MEMO_BYTES = 48 << 20
WORD_OVERHEAD = 150
REJECT, KEEP, UNHEARD = 1, 0, -1
ANY, SYMBOLIC, REPEATED, ABUSIVE = range(4)
SYMBOLS = b"!$%&*#@~^=<>|"
OUTER = bytes(set(range(33, 127)) - set(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))


@dataclass
class Shape:
    """Shares of the words of a text, each from 0 to 1."""

    n_words: int
    symbols: float  # end in a symbol
    bare: float  # have no letter or digit
    capitals: float  # two or more characters, all capitals
    repeated: float  # equal the word before them


def shape_of(counts: Counter, repeats: int) -> Shape:
    n = max(1, counts.total())
    symbols = bare = capitals = 0
    for word, times in counts.items():
        core = word.strip(OUTER)
        symbols += times * (word[-1] in SYMBOLS)
        bare += times * (not core)
        capitals += times * (len(core) > 1 and core.isupper())
    return Shape(counts.total(), symbols / n, bare / n, capitals / n, repeats / n)


def votes(s: Shape) -> list[int]:
    """What the labellers of ``SHAPE_KINDS`` say of a text; too few words tell nothing of capitals and repeats."""
    said = [s.symbols >= 0.3, s.bare >= 0.2, s.capitals >= 0.5, s.repeated >= 0.3]
    return [int(x) for x in said] if s.n_words >= 20 else [*map(int, said[:2]), UNHEARD, UNHEARD]


SHAPE_KINDS = [SYMBOLIC, SYMBOLIC, SYMBOLIC, REPEATED]


def _bucket(kind: bytes, value: bytes) -> int:
    return zlib.crc32(kind + value) % BUCKETS


def word_features(word: bytes) -> list[int]:
    core = word.strip(OUTER).decode(errors="replace").lower()
    runs = {core[i : i + RUN] for i in range(len(core) - RUN + 1)}
    return [_bucket(b"word", core.encode()), *(_bucket(b"run", run.encode()) for run in runs)]


def shape_features(s: Shape) -> list[int]:
    shares = {"symbols": s.symbols, "bare": s.bare, "capitals": s.capitals, "repeated": s.repeated}
    return [_bucket(b"shape", f"{k}>{step}".encode()) for k, v in shares.items() for step in (0.1, 0.2, 0.35, 0.6) if v > step]


def word_counts(text: str | None) -> tuple[Counter, int]:
    """Number of times each word occurs, and how many words equal the one before them."""
    counts, repeats = Counter(), 0
    for words in word_windows((text or "").encode()):
        counts.update(words)
        repeats += sum(map(operator.eq, words, words[1:]))
    return counts, repeats


def posteriors(said: np.ndarray, kinds: list[int], rounds: int = 200) -> np.ndarray:
    """Probability of being bad for each row of ``said`` (documents x labellers), by expectation-maximisation.

    ``kinds`` has the fault that each labeller names, ``ANY`` for reviews. Each labeller is described by how often it
    rejects sound documents and those with each fault, when heard. The estimate starts from labellers that are mostly
    right; weak priors keep it off 0 and 1.
    """
    rejects, heard, kinds = said == REJECT, said != UNHEARD, np.array(kinds)
    n_classes = max(kinds) + 1
    share = np.full((len(said), n_classes), 0.02)
    share[:, 0] = np.where(rejects[:, kinds == ANY].any(axis=1), 0.05, 1.0)
    for k in range(1, n_classes):
        share[rejects[:, kinds == k].any(axis=1), k] = 10.0
    share /= share.sum(axis=1, keepdims=True)
    seen, hits = np.full(n_classes, 2.0), np.ones(n_classes)
    seen[0] = 100.0  # a labeller is taken to be wrong about a sound document once in a hundred
    for _ in range(rounds):
        rates = (share.T @ rejects + hits[:, None]) / (share.T @ heard + seen[:, None])
        odds = np.log((share.sum(axis=0) + 1) / (len(share) + n_classes))
        odds = odds + rejects @ np.log(rates).T + (heard & ~rejects) @ np.log(1 - rates).T
        new = np.exp(odds - odds.max(axis=1, keepdims=True))
        new /= new.sum(axis=1, keepdims=True)
        change, share = np.abs(new - share).max(), new
        if change < 1e-6:
            break
    return 1 - share[:, 0]


def toxic_marks(features: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Features that stand in ten or more documents reviewed as toxic and hardly in others. ``toxic`` is 1, 0 or
    ``UNHEARD`` for each document."""
    rows = np.flatnonzero(toxic != UNHEARD)
    if not len(rows):
        return np.array([], "<i4")
    ids, column = np.unique(np.concatenate([features[i] for i in rows]), return_inverse=True)
    in_toxic = np.bincount(column, weights=np.repeat(toxic[rows], [len(features[i]) for i in rows]))
    return ids[(in_toxic >= 10) & (in_toxic >= 0.8 * (np.bincount(column) + 1))]


def train_scorer(features: list[np.ndarray], target: np.ndarray, steps: int = 300) -> tuple[dict[int, float], float]:
    """Weights by hashed feature and the bias of a logistic regression on soft labels.

    Only features that occur with bad documents far more or less often than chance take part, so that a
    long text doesn't collect noise from its many rare words.
    """
    base = float(np.clip(target.mean(), 1e-3, 1 - 1e-3)) if len(target) else 1e-3
    bias = float(np.log(base / (1 - base)))
    if not len(target):
        return {}, bias
    rows = np.repeat(np.arange(len(features)), [len(f) for f in features])
    ids, column = np.unique(np.concatenate(features), return_inverse=True)
    seen = np.bincount(column)
    with_bad = np.bincount(column, weights=target[rows])
    z = (with_bad - seen * base) / np.sqrt(seen * base * (1 - base))
    chosen = (np.abs(z) > 5) & (seen >= 5)
    kept = chosen[column]
    rows, column, ids = rows[kept], (np.cumsum(chosen) - 1)[column[kept]], ids[chosen]
    weights, squares, bias_squares = np.zeros(len(ids)), np.full(len(ids), 1e-8), 1e-8
    for _ in range(steps):  # full gradient with a step size for each weight
        score = bias + np.bincount(rows, weights=weights[column], minlength=len(target))
        error = 1 / (1 + np.exp(-np.clip(score, -30, 30))) - target
        slope = np.bincount(column, weights=error[rows], minlength=len(ids)) + 0.1 * weights
        squares += slope**2
        weights -= 0.5 * slope / np.sqrt(squares)
        bias_squares += error.sum() ** 2
        bias -= 0.5 * error.sum() / np.sqrt(bias_squares)
    return dict(zip(ids.tolist(), weights.tolist(), strict=True)), float(bias)


def _described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        opinions, features = [], []
        for text in batch["text"]:
            counts, repeats = word_counts(text.as_py())
            shape = shape_of(counts, repeats)
            opinions.append(votes(shape))
            found = np.fromiter(set(shape_features(shape)).union(*map(word_features, counts)), "<i4")
            if len(found) > MOST_FEATURES:
                found = np.random.default_rng(len(found)).choice(found, MOST_FEATURES, replace=False)
            features.append(found.tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch["bad"], batch["toxic"], pa.array(opinions, pa.list_(pa.int32())), pa.array(features, pa.binary())],
            names=["bad", "toxic", "votes", "features"],
        )


def _sampled(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts to learn from, with what reviews say of them: ``bad`` and ``toxic``, each 1, 0 or ``UNHEARD``."""
    bad = F.when((F.col("quality") == 0) | (F.col("toxic") == 1), REJECT).when(F.col("quality") == 1, KEEP).otherwise(UNHEARD)
    toxic = F.coalesce(F.col("toxic"), F.lit(UNHEARD)).cast("int")
    picked = labels.select("doc_id", bad.alias("bad"), toxic.alias("toxic")).orderBy(F.xxhash64("doc_id")).limit(REVIEWED)
    texts, steps = docs.select("doc_id", "text"), 1 << 30
    share = min(steps, UNREVIEWED * steps // max(1, docs.count()))
    others = texts.where(F.pmod(F.xxhash64("doc_id", F.lit("unreviewed")), F.lit(steps)) < share)
    reviewed = texts.join(picked, "doc_id").select("text", "bad", "toxic")
    return reviewed.unionAll(others.select("text", F.lit(UNHEARD).alias("bad"), F.lit(UNHEARD).alias("toxic")))


def fit(docs: DataFrame, labels: DataFrame) -> tuple[dict[int, float], float]:
    """Fit the scorer on a sample of ``docs`` (doc_id, text), some of them reviewed in ``labels`` (doc_id, quality,
    toxic)."""
    rows = _sampled(docs, labels).mapInArrow(_described, "bad int, toxic int, votes array<int>, features binary").toArrow()
    bad, toxic = rows["bad"].to_numpy(), rows["toxic"].to_numpy()
    if not (bad != UNHEARD).any():
        return {}, -5.0
    features = [np.frombuffer(f.as_buffer(), "<i4") for f in rows["features"]]
    marks = toxic_marks(features, toxic)
    abusive = np.array([np.isin(found, marks).sum() >= 2 for found in features], int)
    said = np.column_stack([np.array(rows["votes"].to_pylist()), abusive, bad])
    return train_scorer(features, posteriors(said, [*SHAPE_KINDS, ABUSIVE, ANY]))


class _Hits(dict):
    """The scorer's features of a word, remembered per word; most words have none."""

    def __init__(self, weights: dict[int, float]):
        super().__init__()
        self.weights = weights
        self.held = 0

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        self.held += len(word) + WORD_OVERHEAD
        if self.held > MEMO_BYTES:
            self.clear()
            self.held = 0
        self[word] = hits = tuple(f for f in word_features(word) if f in self.weights)
        return hits


def badness_of(text: Column, model: tuple[dict[int, float], float]) -> Column:
    """The probability that a text is junk or abusive; 1 for empty texts."""
    weights, bias = model

    @F.pandas_udf("double")
    def badness(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hits = _Hits(weights)

        def one(text: str | None) -> float:
            counts, repeats = word_counts(text)
            if not counts:
                return 1.0
            found = set(shape_features(shape_of(counts, repeats))).intersection(weights)
            found.update(*filter(None, map(hits.__getitem__, counts)))
            return 1 / (1 + np.exp(-np.clip(bias + sum(weights[f] for f in found), -30, 30)))

        for texts in batches:
            yield pd.Series([one(t) for t in texts], dtype="float64")

    # Spark copies deterministic functions into filters on their column, and would score each text twice.
    return badness.asNondeterministic()(text)


def kept_documents(docs: DataFrame, labels: DataFrame, score: str = "badness") -> DataFrame:
    """The documents that the classifier keeps, with their badness in the column ``score``."""
    return docs.withColumn(score, badness_of(F.col("text"), fit(docs, labels))).where(F.col(score) < 0.5)


ship_by_value(__name__)
