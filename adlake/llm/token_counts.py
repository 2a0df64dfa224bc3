"""Counting the tokens of a corpus under a unigram vocabulary, without building the tokens.

A unigram tokenizer cuts a word into the pieces with the highest sum of scores. The best score of a
beginning of a word doesn't depend on what follows, so words that begin alike share the work: distinct words
go into a trie, and every node computes its best score and number of pieces once, from its ancestors. The
counts at the nodes where words end are all that a document needs.

Each task keeps its own trie, of bounded size, and no data moves between tasks.

Defined cases: null and empty texts have 0 tokens; a character outside the vocabulary counts as its UTF-8
bytes; repeated rows are counted each; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
from array import array
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from adlake.functions.shipping import ship_by_value
from adlake.llm.words import word_windows

WORD_START = "▁"
MAX_NODES = 1_000_000
UNKNOWN_PENALTY = 10.0
COUNTS = "doc_id long, n_words long, n_tokens long"


def piece_scores(model_file: str) -> dict[str, float]:
    """Log-probabilities of the pieces of a sentencepiece vocabulary.

    A merge vocabulary has ranks for scores; its pieces get the probabilities that Zipf's law gives to ranks.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    ids = [i for i in range(len(model)) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(ids, key=lambda i: -model.get_score(i))
    total = math.log(sum(1 / (rank + 1) for rank in range(len(ranked))))
    return {model.id_to_piece(i): -math.log(rank + 1) - total for rank, i in enumerate(ranked)}


class Trie(dict):
    """Number of tokens by word; a word not seen before is inserted."""

    def __init__(self, scores: dict[str, float]):
        super().__init__()
        self.scores = scores
        # Lengths of the longer pieces by their last three characters, as few pieces end like a given text.
        lengths: dict[str, set[int]] = {}
        for piece in scores:
            if len(piece) > 2:
                lengths.setdefault(piece[-3:], set()).add(len(piece))
        self.lengths = {ending: tuple(sorted(found)) for ending, found in lengths.items()}
        self.unknown = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
        self.reset()

    def reset(self) -> None:
        self.clear()
        self.edges: dict[tuple[int, str], int] = {}
        self.best, self.tokens = array("d", [0.0]), array("q", [0])

    def __missing__(self, word: bytes) -> int:
        if len(self.best) >= MAX_NODES:
            self.reset()
        text, path = WORD_START + word.decode(), [0]
        for end, char in enumerate(text, 1):
            edge = (path[-1], char)
            node = self.edges.get(edge)
            if node is None:
                node = self.edges[edge] = self._grow(text, end, path)
            path.append(node)
        self[word] = count = self.tokens[path[-1]]
        return count

    def _grow(self, text: str, end: int, path: list[int]) -> int:
        """A new node for ``text[:end]``; ``path`` has the nodes of all shorter beginnings."""
        best, tokens = self.best[path[end - 1]] + self.unknown, self.tokens[path[end - 1]] + len(text[end - 1].encode())
        for length in (1, 2, *self.lengths.get(text[max(0, end - 3) : end], ())):
            if length > end:
                break
            start = end - length
            score = self.scores.get(text[start:end])
            if score is not None and self.best[path[start]] + score > best:
                best, tokens = self.best[path[start]] + score, self.tokens[path[start]] + 1
        self.best.append(best)
        self.tokens.append(tokens)
        return len(self.best) - 1


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """doc_id, n_words and n_tokens of every row of ``docs`` (doc_id, text)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(scores)  # one entry per piece, whatever the corpus

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = Trie(vocabulary.value)
        for batch in batches:
            words, tokens = [], []
            for text in batch["text"]:
                parts = [(len(w), sum(map(trie.__getitem__, w))) for w in word_windows((text.as_py() or "").encode())]
                words.append(sum(n for n, _ in parts))
                tokens.append(sum(n for _, n in parts))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"].cast(pa.int64()), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                names=["doc_id", "n_words", "n_tokens"],
            )

    return docs.select("doc_id", "text").mapInArrow(count, COUNTS)


ship_by_value(__name__)
