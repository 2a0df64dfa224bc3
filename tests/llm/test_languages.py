"""Languages of texts that weren't learned from, mixtures of two, and odd rows. All texts are made up."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from adlake.llm import languages
from tests.llm.rows import documents, empty

SYLLABLES = {"xx": ["ba", "bo", "lu", "mi", "ta", "re"], "yy": ["kra", "zsch", "tö", "vri", "gno", "re"], "zz": ["さ", "くら", "のは", "な"]}
SCHEMA = "doc_id long, text string, lang string, score string"


def text_in(lang, rng, n=40):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(1)
    rows = [(i, text_in(lang, rng), lang, "x") for i, lang in enumerate(rng.choices([*SYLLABLES], k=300))]
    rows += [(1000, f"{text_in('xx', rng, 60)} {text_in('yy', rng, 40)}", None, "x"), (1001, "123 !?", None, "x"), (1002, None, "xx", "x")]
    return spark.createDataFrame([*rows, rows[0]], SCHEMA)


def test_held_out_documents_get_their_language(corpus):
    found = {r.doc_id: r for r in languages.identified(corpus).collect()}
    truth = {r.doc_id: r.lang for r in corpus.collect()}
    held_out = [i for i, r in found.items() if r.held_out and i < 1000]
    assert len(held_out) > 50
    assert np.mean([found[i].lang_pred == truth[i] for i in held_out]) > 0.98
    assert set(found[1000].languages) == {"xx", "yy"} and found[1000].lang_pred == "xx"
    assert 0.5 < found[1000].score < 0.7
    assert [(found[i].lang_pred, found[i].score) for i in (1001, 1002)] == [("und", 0.0)] * 2


def test_runs_are_counted_per_word():
    words = ["ab", "a", "abc"]
    buckets, inside, starts = languages.run_buckets(words)
    assert [*starts] == [0, 3, 5] and [*inside] == [True, True, False, True, False, True, True, True]
    alone = {word: [*languages.run_buckets([word])[0]] for word in words}
    assert [*buckets[inside]] == [b for word in words for b in alone[word]]
    assert alone["ab"][0] == alone["abc"][0] != alone["a"][0]


def test_long_texts_are_cut_between_words():
    text = "one two-three " * 50
    assert languages.letter_words(text, size=7) == Counter(one=50, two=50, three=50)


def test_fixed_proportions_are_found():
    likelihoods = np.array([[1, 1e-9]] * 30 + [[1e-9, 1]] * 10)
    shares, _ = languages.mixture(likelihoods, np.ones(40))
    assert np.allclose(shares, [0.75, 0.25], atol=0.01)
    assert [*languages.proportions(np.log(likelihoods[:31]), np.ones(31))] != [1.0, 0.0]


def test_nothing_to_learn_from(spark):
    docs = documents(spark).selectExpr("doc_id", "text", "cast(null as string) lang")
    found = languages.identified(docs).collect()
    assert len(found) == docs.count() and {(r.lang_pred, r.score) for r in found} == {("und", 0.0)}
    assert languages.identified(empty(spark, SCHEMA)).count() == 0
