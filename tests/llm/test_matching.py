"""Near duplicates, vector search, secrets and archives against plain versions."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from adlake.llm import components, secret_scan, similarity_join, vector_search, warc
from tests.llm.rows import documents, empty, sentence


def shingles(text, n):
    words = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest(nodes, links):
    label = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    return label


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_duplicates_equal_all_pairs(spark, monkeypatch, n, percent):
    monkeypatch.setattr(similarity_join, "BLOCK_DOCS", 8)
    rng, texts = random.Random(n), []
    for length in (3, 12, 40, 150):
        for _ in range(3):
            base = sentence(rng, length).split()
            for _ in range(12):
                words = list(base)
                for _ in range(rng.randint(0, 1 + length // 30)):
                    words[rng.randrange(length)] = rng.choice(["new", "word", "Other"])
                texts.append(" ".join(words))
    docs = documents(spark, texts)
    sets = {r.doc_id: shingles(r.text, n) for r in docs.collect()}
    links = [
        (a, b)
        for a in sets
        for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    label = smallest(sets, links)
    got = similarity_join.near_duplicates(docs, n, percent).collect()
    assert len(got) == docs.count()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), label[i]) for i in sets}
    assert similarity_join.near_duplicates(empty(spark), n, percent).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(5, i) for i in range(50, 70)] + [(3, 3), (41, 40), (50, 51)]
    nodes = {x for link in links for x in link}
    table = spark.createDataFrame(links, "a long, b long")
    got = {r.node: r.component for r in components.connected_components(table).collect()}
    assert got == {n: c for n, c in smallest(nodes, links).items() if n != c}
    assert components.connected_components(table.limit(0)).count() == 0


def test_search_equals_all_products(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "ROWS_PER_BLOCK", 150)
    rng = np.random.default_rng(1)
    vectors = np.floor(rng.normal(size=(600, 6)) * 4 + rng.integers(0, 3, (600, 1)) * 8)
    vectors[300:330] = vectors[0]
    odd = [(1000, None), (1010, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (1020, [float("nan")] * 6), (1030, [1.0, 2.0]), (1040, [float("inf")] * 6)]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, "vec_id long, vector array<double>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in vector_search.top_k(table, F.col("vec_id") % 10 == 0).collect()}
    want = {}
    for q in range(0, 600, 10):
        scores = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(600), -scores)) if i != q][:5]
        want |= {(q, k + 1): (int(i), float(scores[i])) for k, i in enumerate(best)}
    assert got == want
    assert vector_search.top_k(table.limit(0), F.lit(True)).count() == 0


def test_secrets_by_pattern_and_by_format(spark):
    # All credentials are made up for the test.
    rng = random.Random(6)
    value = lambda: "AKIA" + "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", k=16))
    texts = [f"é Api_Key='{value()}' and {value()}" for _ in range(40)]
    texts += ["token: short", "ſecret=abcdefgh12", "PASSWORD = abc.def-12", "f" * 31 + " " + "0f" * 16, "plain-words-joined-by-signs-2024"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in secret_scan.secret_digests(docs).collect()}
    assert [got[40 + k].spans for k in range(5)][:4] == ["", "", "assign:0:21", "hex:32:64"]
    first = got[0].spans.split(",")
    assert first[0].startswith("assign:2:") and any(s.startswith("access:") for s in first)
    assert got[0].base_sha256 == hashlib.sha256(",".join(s for s in first if "format" not in s).encode()).hexdigest()
    assert len(secret_scan.secret_digests(docs).collect()) == docs.count()
    assert secret_scan.secret_digests(empty(spark)).count() == 0


def test_automata_prefer_their_own_format():
    rng = random.Random(8)
    make = lambda: "sk-" + "".join(rng.choices("0123456789abcdef", k=24))
    words = lambda: "-".join(rng.choice(["alpha", "beta", "gamma", "delta7"]) for _ in range(5))
    own, other = secret_scan.infer([make() for _ in range(300)]), secret_scan.infer([words() for _ in range(300)])
    better = [secret_scan.log_likelihood(own, v) > secret_scan.log_likelihood(other, v) for v in (make(), make(), words(), words())]
    assert better == [True, True, False, False]


def test_archives_return_every_payload(spark, monkeypatch):
    long, short = "ä€" * 400_000, "x" * 99
    htmls = ["y" * 100, "y" * 100, short, short, None, "", long, long, "WARC/1.1\r\n\r\n" * 20]
    rows = [(i + 5, None if i == 2 else f"http://a/\r\n{i}", h, 0) for i, h in enumerate(htmls)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, first int")
    pages = pages.withColumn("payload", F.encode("html", "UTF-8"))
    got = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in warc.archived(pages).collect()}
    refers = {6: 5, 12: 11}
    for page_id, _, html, _ in rows:
        data = (html or "").encode()
        kind = "revisit" if page_id in refers else "response"
        assert got[page_id] == (len(data), hashlib.sha256(data).hexdigest(), kind, refers.get(page_id))
    files = warc.write_archives(warc.chunk_rows(warc.plan_records(pages)), warc.new_folder(spark, "warc"))
    chunks = sorted((r.page_id, r.chunk, bytes(r.data)) for r in warc.read_archives(files).collect() if r.page_id == 11)
    assert len(chunks) > 1 and b"".join(data for *_, data in chunks) == long.encode()
    assert warc.archived(pages.limit(0)).count() == 0
