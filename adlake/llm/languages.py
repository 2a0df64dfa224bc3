"""Which languages a text is written in, and in what proportions.

Every language has a likelihood for runs of three characters, learned from documents whose language is known. A text
is taken as a mixture: each of its words comes from one of the languages, in proportions that expectation-maximisation
estimates from the likelihoods of the words. More languages always fit better, so each one beyond the first must raise
the log-likelihood by a penalty that grows with the length of the text. The language with the largest proportion is
the prediction, its proportion the score.

Whole texts are read; a text is reduced to its distinct words and their counts, however long it is. The model is fitted
on about ``SAMPLE`` documents of each language, picked by a hash of their id.

Defined cases: null texts, texts without letters and all texts if nothing could be learned are ``und`` with score 0;
documents without a known language teach nothing; repeated rows get equal results; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value

SAMPLE = 5_000
WORD = re.compile(r"[^\W\d_]+")
BREAK = re.compile(r"[\W\d_]")
SPACE = ord(" ")
BUCKETS = 1 << 17
SMOOTHING = 0.05
PENALTY = 4.0
MEMO_BYTES = 64 << 20
UNKNOWN = "und"


def letter_words(text: str | None, size: int = 1 << 20) -> Counter[str]:
    """How often each word of letters occurs in a text, in lower case; a long text is cut where a word ends."""
    counts, start = Counter(), 0
    text = (text or "").lower()
    while start < len(text):
        end = BREAK.search(text, start + size)
        end = end.start() if end else len(text)
        counts.update(WORD.findall(text, start, end))
        start = end
    return counts


def run_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the runs of three characters in ``words``, the space before and after a word included: one for each
    character of a word, with the spaces between words. Also says which of them belong to words, and where each word
    starts."""
    codes = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le", "replace"), "<u4")
    mixed = (codes[:-2] * np.uint32(2_654_435_761) + codes[1:-1]) * np.uint32(2_246_822_519) + codes[2:]
    lengths = np.fromiter(map(len, words), "i8", len(words)) + 1
    return (mixed ^ (mixed >> np.uint32(15))) % BUCKETS, codes[1:-1] != SPACE, np.cumsum(lengths) - lengths


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of runs per language over all documents of a task: one dense row for each language."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        words: dict[str, Counter] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"], strict=True):
            words.setdefault(lang, Counter()).update(letter_words(text.as_py()))
        for lang, counts in words.items():
            if counts:
                buckets, inside, starts = run_buckets(list(counts))
                times = np.repeat([*counts.values()], np.diff(starts, append=len(buckets) + 1))[: len(buckets)]
                total = np.bincount(buckets, times * inside, BUCKETS)
                totals[lang] = totals.get(lang, 0) + total
    for lang, total in totals.items():
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found, pa.int32()), pa.array(total[found].astype("i8"))],
            names=["lang", "bucket", "n"],
        )


def fit(docs: DataFrame, sample: int = SAMPLE) -> tuple[list[str], np.ndarray]:
    """Languages and the log-likelihood of each bucket in each of them (buckets x languages), from ``docs`` (doc_id,
    text, lang). Of a language with more than ``sample`` documents, about that many are read."""
    known = docs.where("lang is not null").select("doc_id", "text", F.col("lang").cast("string").alias("lang"))
    sizes = {row["lang"]: row["count"] for row in known.groupBy("lang").count().collect()}
    if not sizes:
        return [], np.zeros((BUCKETS, 0), "f4")
    steps = 1 << 20
    shares = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(steps, -(-sample * steps // n)))))
    picked = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(steps)) < shares[F.col("lang")])
    counts = picked.select("lang", "text").mapInArrow(_counted, "lang string, bucket int, n long")
    rows = counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(sizes)
    table = np.full((BUCKETS, len(languages)), SMOOTHING)
    column = {lang: k for k, lang in enumerate(languages)}
    table[rows["bucket"].to_numpy(), [column[lang] for lang in rows["lang"].to_pylist()]] += rows["n"].to_numpy()
    return languages, np.log(table / table.sum(axis=0)).astype("f4")


def mixture(likelihoods: np.ndarray, times: np.ndarray, rounds: int = 30) -> tuple[np.ndarray, float]:
    """Proportions of the languages and the log-likelihood of a text, from the ``likelihoods`` of its words (words x
    languages, 1 for the best language of a word) and how often each occurs."""
    shares, total, before = np.full(likelihoods.shape[1], 1 / likelihoods.shape[1]), times.sum(), -np.inf
    for _ in range(rounds):
        words = likelihoods @ shares
        score = float(times @ np.log(words))
        if score - before < 0.01:
            break
        before = score
        shares = shares * ((times / words) @ likelihoods) / total
    return shares, score


def proportions(scores: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Proportions of the languages in a text; 0 for those that it doesn't need.

    ``scores`` are log-likelihoods of its words (words x languages). The text gets the set of languages whose
    log-likelihood, less the penalty for each language beyond the first, is highest: the one best language, or the
    leading languages of the full mixture."""
    best = scores.max(axis=1, keepdims=True)
    alone = times @ (scores - best)
    first, penalty = int(alone.argmax()), PENALTY * np.log1p(times.sum())
    result = np.zeros(scores.shape[1])
    result[first] = 1.0
    if -alone[first] <= penalty:  # no mixture can gain more than this
        return result
    likelihoods = np.exp(np.maximum(scores - best, -30))
    shares, full = mixture(likelihoods, times)
    highest = alone[first]
    if full - highest <= penalty:
        return result
    order = np.argsort(-shares, kind="stable")
    for n in range(2, len(order) + 1):
        chosen = order[:n]
        part, score = mixture(likelihoods[:, chosen], times)
        if score - penalty * (n - 1) > highest:
            highest, result = score - penalty * (n - 1), np.zeros(len(order))
            result[chosen] = part
        if full - penalty * n <= highest:
            break
    return result


class WordScores(dict):
    """Row numbers of words in a growing table of their log-likelihoods."""

    def __init__(self, model: np.ndarray):
        super().__init__()
        self.model = model
        self.limit = MEMO_BYTES // (4 * model.shape[1] + 150)
        self.table = np.zeros((1024, model.shape[1]), "f4")

    def _add(self, words: list[str]) -> None:
        buckets, inside, starts = run_buckets(words)
        scores = np.add.reduceat(self.model[buckets] * inside[:, None], starts)
        while len(self) + len(words) > len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[len(self) : len(self) + len(words)] = scores
        self.update(zip(words, range(len(self), len(self) + len(words)), strict=True))

    def of(self, counts: Counter[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-likelihoods of the words in ``counts``, and how often each occurs."""
        if len(self) + len(counts) > self.limit:
            self.clear()
        if new := [word for word in counts if word not in self]:
            self._add(new)
        rows = np.fromiter(map(self.__getitem__, counts), "i8", len(counts))
        return self.table[rows].astype("f8"), np.fromiter(counts.values(), "f8", len(counts))


def with_languages(docs: DataFrame, model: tuple[list[str], np.ndarray]) -> DataFrame:
    """``doc_id`` and the language of each text by ``model``: lang_pred, its proportion as ``score``, and all
    ``languages`` found in the text with their proportions."""
    languages, table = model
    shared = docs.sparkSession.sparkContext.broadcast(table)  # BUCKETS x languages, whatever the corpus

    def one(text: str | None, words: WordScores) -> dict[str, float]:
        counts = letter_words(text)
        if not any(c.isalpha() for word in counts for c in word):
            return {}
        found = proportions(*words.of(counts))
        return {languages[k]: float(found[k]) for k in np.flatnonzero(found)}

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordScores(shared.value)
        for batch in batches:
            found = [one(text.as_py(), words) if languages else {} for text in batch["text"]]
            top = [max(x.items(), key=lambda item: item[1]) if x else (UNKNOWN, 0.0) for x in found]
            columns = [
                batch["doc_id"],
                pa.array([lang for lang, _ in top], pa.string()),
                pa.array([min(share, 1.0) for _, share in top], pa.float64()),
                pa.array([list(x.items()) for x in found], pa.map_(pa.string(), pa.float64())),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "lang_pred", "score", "languages"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(judged, "doc_id long, lang_pred string, score double, languages map<string, double>")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of the fit, to measure on: a third of all, by a checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def identified(docs: DataFrame) -> DataFrame:
    """Learn languages from the documents (doc_id, text, lang) that aren't held out and judge all of them."""
    found = with_languages(docs, fit(docs.where(~held_out(F.col("doc_id")))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "languages")


ship_by_value(__name__)
