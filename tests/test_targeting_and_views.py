"""Targeting dictionary, targeting performance, report planning, view refresh and change counts, each
checked against a plain-Python version over the odd tables (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import os
import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlake.functions.fingerprint import fingerprint_text
from adlake.functions.targeting import CLAUSE_FIELDS, INTEGER_FIELDS
from adlake.operators.tables import read_published
from adlake.plans import entities, insights, views
from tests.compare import spark_rows
from tests.conftest import data_dir


def _doc(text):
    try:
        d = json.loads(text)
    except ValueError:
        return None
    if not isinstance(d, dict):
        return None
    i = d.get("id")
    if i is None or i == "":
        return None
    return d


@pytest.fixture(scope="module")
def entity_frame():
    f = pd.read_parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))
    f["doc"] = f["json"].map(_doc)
    return f


def _values(field, values):
    if field in INTEGER_FIELDS:
        return frozenset(str(v) for v in values)
    return frozenset((None if v.get("id") is None else str(v.get("id")), v.get("name")) for v in values)


def _clause(obj):
    return frozenset((f, _values(f, obj[f])) for f in CLAUSE_FIELDS if obj.get(f) is not None)


def python_spec(doc):
    """Canonical clause set of an ad-set document: flexible_spec elements plus top-level fields."""
    t = doc.get("targeting")
    if not isinstance(t, dict):
        return frozenset()
    clauses = {_clause(c) for c in (t.get("flexible_spec") or []) if c is not None}
    clauses |= {frozenset([(f, _values(f, t[f]))]) for f in CLAUSE_FIELDS if t.get(f) is not None}
    return frozenset(clauses)


def test_spec_dictionary_bruteforce(spark, entity_frame):
    f = entity_frame[(entity_frame["feed"] == "adset") & entity_frame["doc"].notna()]
    groups: dict = {}
    for seq, doc in zip(f["seq"], f["doc"]):
        spec = python_spec(doc)
        if not spec:
            continue
        g = groups.setdefault(spec, {"first_seq": seq, "ids": set()})
        g["first_seq"] = min(g["first_seq"], seq)
        g["ids"].add(str(doc["id"]))
    expected = {(g["first_seq"], len(spec), len(g["ids"])) for spec, g in groups.items()}
    got = entities.targeting_spec_dictionary(spark, data_dir("odd")).collect()
    assert {(r["first_seq"], r["clauses"], r["ad_sets"]) for r in got} == expected
    ids = [r["spec_id"] for r in got]
    assert None not in ids and len(set(ids)) == len(ids)


def test_spec_dictionary_does_not_depend_on_arrival_order(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))
    a = spark_rows(entities.spec_dictionary_from(docs).select("spec_id", "clauses", "first_seq", "ad_sets"))[1]
    shuffled = docs.orderBy("seq", ascending=False).repartition(7)
    b = spark_rows(entities.spec_dictionary_from(shuffled).select("spec_id", "clauses", "first_seq", "ad_sets"))[1]
    assert sorted(a, key=repr) == sorted(b, key=repr)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_targeting_performance_bruteforce(spark, folder):
    root = data_dir(folder)
    cur = insights.load_daily_insights(spark, root).select("json", "spend", "clicks", "installs").toPandas()
    cur["adset_id"] = cur["json"].map(lambda t: json.loads(t).get("adset_id"))
    # Spec ids are read as text: pandas would turn a nullable bigint column into lossy floats.
    adsets = entities.sync_ad_sets(spark, root).select("id", F.col("targeting_spec_id").cast("string")).collect()
    spec_of = {r[0]: r[1] for r in adsets}
    first_of: dict = {}
    for i, s in adsets:
        if s is not None:
            first_of[s] = min(first_of.get(s, i), i)
    groups: dict = {}
    for r in cur.itertuples():
        s = spec_of.get(r.adset_id)
        g = groups.setdefault(s, {"ids": set(), "spend": decimal.Decimal(0), "clicks": 0, "installs": 0})
        if r.adset_id is not None:
            g["ids"].add(r.adset_id)
        g["spend"] += r.spend if r.spend is not None else 0
        g["clicks"] += 0 if pd.isna(r.clicks) else int(r.clicks)
        g["installs"] += 0 if pd.isna(r.installs) else int(r.installs)
    expected = {}
    for s, g in groups.items():
        cpi = None if g["installs"] == 0 else round(float(g["spend"]) / g["installs"], 6)
        expected[s] = (first_of.get(s), len(g["ids"]), g["spend"], g["clicks"], g["installs"], cpi)
    got = {}
    for r in views.targeting_performance(spark, root).collect():
        cpi = None if r["cpi"] is None else round(r["cpi"], 6)
        got[None if r["spec_id"] is None else str(r["spec_id"])] = (r["first_adset_id"], r["ad_sets"], r["spend"], r["clicks"], r["installs"], cpi)
    assert got == expected


def _sorted_rows(df):
    return sorted(spark_rows(df)[1], key=repr)


def test_refresh_writes_views_in_order_and_replaces_them(spark, monkeypatch):
    root = data_dir("odd")
    base = tempfile.mkdtemp(prefix="views-")
    counts = {r["view"]: r["rows"] for r in views.refresh_auto_ad_views_into(spark, root, base).collect()}
    jobs = {"applications": entities.applications, "ad_performance": views.ad_performance,
            "targeting_performance": views.targeting_performance}
    assert list(counts) == list(views.AUTO_AD_VIEWS)
    for name, job in jobs.items():
        expected = job(spark, root)
        assert counts[name] == expected.count()
        published = read_published(spark, base, name).select(*expected.columns)
        assert _sorted_rows(published) == _sorted_rows(expected)

    # A second refresh over other input replaces applications, then fails on ad_performance: the
    # earlier view shows the new rows, the later ones keep the first refresh's rows.
    before = {n: _sorted_rows(read_published(spark, base, n)) for n in jobs}

    def broken(inp):
        raise RuntimeError("ad_performance input is unavailable")

    monkeypatch.setattr(views, "ad_performance_from", broken)
    other = data_dir("sf0.001")
    with pytest.raises(RuntimeError):
        views.refresh_auto_ad_views_into(spark, other, base)
    assert _sorted_rows(read_published(spark, base, "applications")) == _sorted_rows(entities.applications(spark, other))
    assert _sorted_rows(read_published(spark, base, "ad_performance")) == before["ad_performance"]
    assert _sorted_rows(read_published(spark, base, "targeting_performance")) == before["targeting_performance"]


def test_change_counts_bruteforce(spark, entity_frame):
    f = entity_frame[entity_frame["doc"].notna()].copy()
    f["id"] = f["doc"].map(lambda d: str(d["id"]))
    f["fp"] = f["json"].map(fingerprint_text)
    expected: dict = {}
    last: dict = {}
    for r in f.sort_values(["snapshot", "seq"]).itertuples():
        row = expected.setdefault((r.account_id, r.feed, r.snapshot), [0, 0, 0])
        row[0] += 1
        key = (r.feed, r.id)
        if key not in last:
            row[1] += 1
        elif last[key] != r.fp:
            row[2] += 1
        last[key] = r.fp
    got = {
        (r["account_id"], r["feed"], r["snapshot"]): [r["fetched"], r["inserted"], r["updated"]]
        for r in entities.change_counts(spark, data_dir("odd")).collect()
    }
    assert got == expected


def test_spec_id_collisions(spark):
    import hashlib

    root = data_dir("odd")
    assert entities.spec_id_collisions(spark, root).count() == 0
    docs = spark.read.parquet(os.path.join(root, "entity_docs.parquet"))
    v = entities.valid_entity_docs(docs, "adset").select("id", "seq", "json")
    pairs = entities.with_targeting(v).where(F.col("spec_key").isNotNull()).select("spec_key", "targeting_spec_id").distinct().collect()
    for key, spec in pairs:
        assert spec == int(hashlib.sha256(key.encode()).hexdigest()[:15], 16)
    # Made-up rows: two different keys forced onto one id must be reported, repeats of one key must not.
    specs = spark.createDataFrame(
        [("[a]", 7, 5), ("[b]", 7, 3), ("[c]", 8, 1), ("[c]", 8, 2)], "spec_key string, targeting_spec_id bigint, seq bigint"
    )
    assert [tuple(r) for r in entities.spec_id_collisions_from(specs).collect()] == [(7, 2, 3)]
