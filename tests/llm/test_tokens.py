"""Token files are an exact round trip; token counts equal a search without a trie."""

from __future__ import annotations

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from adlake.llm import token_counts, token_files
from tests.llm.rows import documents, empty, sentence


# Capitals, marks and letters that change when lower-cased or composed, and special tokens as plain text.
ODD_WORDS = ["J\u030cab \u01f0ab", "\u0130. \u0130X", "ΑΣ ΑΣ. ς", "A\u030a Å.", "ǅ Ǆ. ẞ.", "Word. WORD, wOrd a.b b..", "<|ENDOFTEXT|> <|endoftext|>.", "½. x².", "你好. 你", "A\x00B."]


@pytest.fixture(scope="module")
def tokenizer_json():
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def test_files_hold_the_ids_of_whole_texts(spark, tokenizer_json):
    docs = documents(spark, ["It's 12 o'clock!", "a\u00a0b  c", *ODD_WORDS])
    tokenizer, start = Tokenizer.from_str(tokenizer_json), 0
    got = sorted(token_files.token_digests(spark, docs, tokenizer_json).collect(), key=lambda r: r.start)
    rows = sorted(docs.collect(), key=lambda r: r.doc_id)
    assert len(got) == len(rows)
    for row, found in zip(rows, got, strict=True):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert tuple(found) == (row.doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_blocks_are_joined_again(tmp_path):
    writer = token_files.PlaneWriter(str(tmp_path / "x.tokens"))
    docs = [(None, 0), (7, 1), (7, token_files.BLOCK_IDS), (8, 3 * token_files.BLOCK_IDS + 5)]
    packed = [(i, np.arange(n, dtype="<u4").tobytes()) for i, n in docs]
    for doc in packed:
        writer.add(*doc)
    writer.close()
    assert list(token_files.read_file(str(tmp_path / "x.tokens"))) == packed


def test_no_documents_no_tokens(spark, tokenizer_json):
    assert token_files.token_digests(spark, empty(spark), tokenizer_json).count() == 0
    assert token_counts.token_counts(empty(spark), {"a": -1.0}).count() == 0


def best_cut(word, scores, unknown):
    best = [(0.0, 0)]
    for end in range(1, len(word) + 1):
        options = [(best[end - 1][0] + unknown, best[end - 1][1] + len(word[end - 1].encode()))]
        for start in range(end):
            if word[start:end] in scores:
                options.append((best[start][0] + scores[word[start:end]], best[start][1] + 1))
        best.append(max(options, key=lambda o: o[0]))
    return best[-1][1]


def test_counts_equal_the_best_cut_of_each_word(spark, monkeypatch):
    rng = random.Random(3)
    pieces = {"▁", *"abcd", *(("▁" if rng.random() < 0.3 else "") + "".join(rng.choices("abcd", k=rng.randint(2, 4))) for _ in range(80))}
    scores = {piece: -rng.random() * 9 - 1 for piece in sorted(pieces)}
    docs = documents(spark, [sentence(rng, 50) for _ in range(5)])
    unknown = min(scores.values()) - token_counts.UNKNOWN_PENALTY
    want = sorted(
        (r.doc_id, len(w := (r.text or "").split()), sum(best_cut("▁" + x, scores, unknown) for x in w)) for r in docs.collect()
    )
    assert sorted(map(tuple, token_counts.token_counts(docs, scores).collect())) == want


def test_a_full_trie_starts_again(monkeypatch):
    monkeypatch.setattr(token_counts, "MAX_NODES", 4)
    trie = token_counts.Trie({"▁ab": -1.0, "c": -1.0})
    assert [trie[w] for w in (b"ab", b"abc", b"abcc", b"ab", "é".encode())] == [1, 2, 3, 1, 5]
