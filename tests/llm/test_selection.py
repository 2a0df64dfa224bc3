"""Mixing, url verdicts, leaks and quality on small made-up tables."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from adlake.llm import decontamination, mixing, quality, url_filter
from tests.llm.rows import documents, empty, sentence


def shared_out(sizes, weights, most):
    """Targets by sharing the excess again and again."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = {}, sum(sizes.values())
    while True:
        left = total - sum(full.values())
        free = sum(w for s, w in weight.items() if s not in full)
        targets = {s: full.get(s, left * w / free if free else 0) for s, w in weight.items()}
        above = {s: most * sizes[s] for s in names if s not in full and targets[s] > most * sizes[s]}
        if not above:
            return targets
        full |= above


def test_mix_meets_its_targets(spark):
    rng = random.Random(1)
    texts = [sentence(rng, rng.randint(1, 30)) for _ in range(400)]
    docs = documents(spark, texts).where("length(text) < 5000 or text is null").withColumn(
        "source", F.when(F.col("doc_id") < 300, "big").when(F.col("doc_id") < 310, "tiny").otherwise(F.col("source"))
    )
    rows = mixing.mix_report(docs).collect()
    source = {r.doc_id: r.source for r in docs.collect()}
    sizes, taken = {}, {}
    for r in rows:
        sizes[source[r.doc_id]] = sizes.get(source[r.doc_id], 0) + r["size"]
        taken[source[r.doc_id]] = taken.get(source[r.doc_id], 0) + r.taken
        assert r.taken <= 3 * r["size"]
    want = shared_out(sizes, (1, 2, 3), 3)
    for r in rows:
        assert r.source_size == sizes[source[r.doc_id]]
        assert abs(r.target - want[source[r.doc_id]]) < 1e-6
    assert all(abs(taken[s] - want[s]) <= 30 for s in sizes)
    assert sorted(map(tuple, mixing.mix_report(docs).collect())) == sorted(map(tuple, rows))
    mixed = mixing.mixed(docs)
    assert mixed.columns == docs.columns
    assert mixed.select(F.sum(mixing.word_count(F.col("text")))).first()[0] == sum(taken.values())
    assert mixing.mix_report(empty(spark)).count() == 0


RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/")]


def test_longest_rule_decides(spark):
    cases = {
        None: ("", "", None, "allow"),
        "no scheme.com/": ("", "", None, "allow"),
        "http://A.Example.com/en/1?x#y": ("a.example.com", "/en/1", "example.com/en/", "block"),
        "http://b.www.example.com/en/1": ("b.www.example.com", "/en/1", "www.example.com/en/", "allow"),
        "http://notexample.com/en/1": ("notexample.com", "/en/1", "com/", "allow"),
        "http://x.com": ("x.com", "", None, "allow"),
        "http://x.com?a://b/c": ("x.com", "", None, "allow"),
        "http://x.net/es/#a": ("x.net", "/es/", "net/es/", "block"),
        "http://x.net/es": ("x.net", "/es", None, "allow"),
        "http://É.ORG/Ä\n/": ("É.org", "/Ä\n/", None, "allow"),
    }
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, RULES).collect()}
    assert got == dict(enumerate(cases.values()))
    assert url_filter.judge_urls(pages.limit(0), RULES).count() == 0


def test_templates_of_mostly_blocked_pages_are_rejected(spark):
    # 60 item pages of one shop: the rule knows most of them by their first letter, the template the rest.
    urls = [f"http://shop.org/{'item' if i % 6 else 'x'}{chr(97 + i % 25)}{i}z" for i in range(60)] + ["http://other.org/a"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {r.page_id: r for r in url_filter.judge_urls(pages, [("block", "shop.org/item")]).collect()}
    assert verdicts[0].rule is None and verdicts[0].verdict == "block"
    assert verdicts[60].verdict == "allow"


def test_labels_reach_branches_of_the_same_structure(spark):
    # Numbered pages are blocked and named ones allowed where a rule knows their directory; /new and /more have no rule.
    urls = [f"http://x.net/{d}/{i}" for d in ("es", "fr", "new") for i in range(30)]
    urls += [f"http://x.net/{d}/{chr(97 + i)}.html" for d in ("help", "more") for i in range(15)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://y.net/new/1"])), "page_id long, url string")
    rules = [("block", "x.net/es/"), ("block", "x.net/fr/"), ("allow", "x.net/help/")]
    got = {(r.host, r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    blocked = {("x.net", d, "block") for d in ("es", "fr", "new")}
    assert got == blocked | {("x.net", "help", "allow"), ("x.net", "more", "allow"), ("y.net", "new", "allow")}


def test_labels_reach_branches_behind_many_larger_directories(spark):
    # 104 directories with a file ending of their own are larger than /es and /new, which alone have numbered pages.
    others = [a + b for a in "abcd" for b in "abcdefghijklmnopqrstuvwxyz"]
    urls = [f"http://x.net/{d}/{i}.{d}" for d in others for i in range(31)]
    urls += [f"http://x.net/{d}/{i}" for d in ("es", "new") for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rules = [("block", "x.net/es/"), ("allow", "x.net/aa/")]
    got = {(r.path.split("/")[1], r.verdict) for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == {("es", "block"), ("new", "block")} | {(d, "allow") for d in others}


QUESTION = "Every morning Alice rides 12 km along the quiet canal towards Paris, then carries 3 heavy baskets of ripe cherries home for her hungry brothers."


def test_leaks_are_found_with_other_values(spark):
    changed = QUESTION.replace("Alice", "Bruno").replace("12 km", "40 miles").replace("Paris", "Rome").replace("3", "7")
    around = sentence(random.Random(2), 30)
    texts = [f"{around}. {QUESTION} {around}", f"{around}. {changed}", around, " ".join(QUESTION.split()[:9]), QUESTION.upper().replace("ALICE", "Alice").replace("PARIS", "Paris")]
    benchmark = spark.createDataFrame([(1, QUESTION), (1, QUESTION), (2, None), (3, "too short")], "item_id long, text string")
    docs = documents(spark, texts)
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(docs, benchmark).collect()}
    assert found == {(0, 1): False, (1, 1): True, (4, 1): False}
    kept = decontamination.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 3
    assert decontamination.find_leaks(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_leaks(empty(spark), benchmark).count() == 0


def test_leaks_are_found_with_more_or_fewer_words(spark):
    short = "Which tall gardener waters seven yellow tulips before breakfast while singing old sailor songs loudly?"
    texts = [
        QUESTION.replace("Paris", "Rio Grande"),
        QUESTION.replace("then carries 3", "then carries 3 000"),
        QUESTION.replace("then carries", "then slowly carries"),
        QUESTION.replace("then carries", "carries"),
        short.replace("before", "after"),
        short.replace("before", "long before"),
        "Which tall gardener waters roses? Nobody knows, but old sailor songs are sung loudly before breakfast.",
    ]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, short)], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.changed for r in decontamination.find_leaks(documents(spark, texts), benchmark).collect()}
    assert found == {(0, 1): True, (1, 1): True, (2, 1): False, (3, 1): False, (4, 2): False, (5, 2): False}


def test_copies_of_items_of_any_length_and_script_are_found(spark):
    items = [
        "Who painted the blue ceiling?",
        "Which river feeds Lake Como in 1850?",
        "水在标准大气压下的沸点是多少摄氏度？",
        "1/2 + 3/4 - 5/8 * 7/9 = 11/13 or 17/19 or 23/29 or 31/37 ?",
        "ประเทศไทยมีกี่จังหวัด",
    ]
    texts = [f"{sentence(random.Random(n), 20)}. {item} {sentence(random.Random(n + 9), 20)}" for n, item in enumerate(items)]
    texts[2] = f"我们先看一个问题。{items[2]}答案很简单。"
    clean = ["Who painted the ceiling blue?", texts[1].replace("1850", "1950"), "水的沸点取决于大气压。", "1/2 cup and 3/4 spoon"]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(documents(spark, texts + clean), benchmark).collect()
    assert {(r.doc_id, r.item_id, r.changed) for r in found} == {(n, n, False) for n in range(len(items))}


def test_planted_copies_equal_a_search_of_all_places(spark):
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 6)))
    items = [[word() for _ in range(length)] for length in (2, 3, 4, 5, 6, 7, 8, 9, 12, 22, 23, 30) for _ in range(3)]
    texts = []
    for n in range(60):
        words = [word() for _ in range(rng.randint(0, 80))]
        for item in rng.sample(items, n % 4):
            at = rng.randint(0, len(words))
            words[at:at] = item
        texts.append(words)
    holds = lambda words, item: any(words[at : at + len(item)] == item for at in range(len(words)))
    want = {(d, i) for d, words in enumerate(texts) for i, item in enumerate(items) if holds(words, item)}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(documents(spark, [" ".join(t) for t in texts]), benchmark).collect()}
    # A later item may have been put into an earlier one, of which enough can be left to be recognised.
    assert want <= found and len(want) > 60
    for doc, item in found - want:
        assert len(items[item]) >= 8 and len(set(items[item]) & set(texts[doc])) == len(set(items[item]))


def test_classifier_generalises_to_unseen_documents(spark):
    # Made-up texts: prose, shouting and repetition, and abuse by words built on one invented stem.
    rng, rows, labels = random.Random(4), [], []
    for i in range(900):
        text = sentence(rng, 60)
        bad = i % 3 == 0
        if bad:
            words = text.split()
            text = [" ".join(w.upper() + "!!" for w in words), " ".join(words[:2] * 1 + [words[3]] * 50), text + f" {rng.choice('xyz')}quorv{rng.choice('mnp')}"][i // 3 % 3]
        rows.append((i, text))
        if i < 600:
            labels.append((i, 0 if bad and i // 3 % 3 < 2 else 1, int(bad and i // 3 % 3 == 2)))
    docs = spark.createDataFrame([*rows, (900, None), (901, "")], "doc_id long, text string")
    reviews = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    kept = {r.doc_id for r in quality.kept_documents(docs, reviews).collect()}
    right = sum((i in kept) == (i % 3 != 0) for i in range(600, 900))
    assert right >= 290 and not kept & {900, 901}
    assert quality.kept_documents(docs, reviews.limit(0)).count() == 900
    assert quality.kept_documents(docs.limit(0), reviews).count() == 0


def test_labellers_outvote_reviews_that_missed_a_fault():
    rng = np.random.default_rng(3)
    fault = np.repeat([0, 1, 2, 3], [700, 150, 80, 70])
    kinds = [*quality.SHAPE_KINDS, quality.ABUSIVE, quality.ANY]
    said = np.column_stack([(fault == k) & (rng.random(1000) < 0.9) for k in kinds[:-1]] + [fault > 0]).astype(int)
    missed = rng.choice(np.flatnonzero(fault), 20, replace=False)
    said[missed, -1] = quality.KEEP
    said[::5, -1] = quality.UNHEARD
    bad, heard = quality.posteriors(said, kinds) > 0.5, said[:, :-1].any(axis=1)
    assert heard[missed].sum() > 10 and bad[missed][heard[missed]].all()
    assert bad[heard].all() and not bad[fault == 0].any()


def test_columns_of_documents_stay(spark):
    docs = documents(spark, ["Some text."]).withColumn("badness", F.lit("mine"))
    kept = quality.kept_documents(docs, docs.selectExpr("doc_id", "1 quality", "0 toxic"), "score")
    assert kept.columns == [*docs.columns, "score"] and {r.badness for r in kept.collect()} == {"mine"}


def test_mix_keeps_columns_of_any_name(spark):
    names = ["target", "groups", "source_size", "epochs", "times", "_copy", "_key", "document", "a.b"]
    docs = documents(spark, ["a b c"] * 20).withColumns({name: F.concat(F.lit(name), F.col("doc_id")) for name in names})
    taken = {}
    for row in mixing.mixed(docs).collect():
        taken[row.doc_id] = taken.get(row.doc_id, 0) + 1
        assert all(row[name] == f"{name}{row.doc_id}" for name in names)
    sizes = {r.doc_id: (r.size, r.taken) for r in mixing.mix_report(docs).collect()}
    repeated = docs.groupBy("doc_id").count().where("count > 1").first().doc_id
    assert taken and all(taken.get(i, 0) * size == words for i, (size, words) in sizes.items() if size and i != repeated)
