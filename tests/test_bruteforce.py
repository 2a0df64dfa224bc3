"""Jobs without reference SQL checked against plain-Python versions over the odd tables."""

from __future__ import annotations

import json
import math
import os

import pandas as pd
import pytest

from adlake.functions.fingerprint import fingerprint_text
from adlake.plans import entities, rollups
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def entity_frame():
    return pd.read_parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))


def plain_number(text: str) -> int | float:
    """The number without a fraction of zeros, so that 1.0 and 1 are written alike."""
    number = float(text)
    return int(number) if number.is_integer() else number


def valid_docs(frame: pd.DataFrame) -> pd.DataFrame:
    def doc_id(text):
        try:
            d = json.loads(text)
        except ValueError:
            return None
        if not isinstance(d, dict):
            return None
        i = d.get("id")
        if i is None or i == "":
            return None
        return str(i)

    f = frame.copy()
    f["id"] = f["json"].map(doc_id)
    f = f[f["id"].notna()].copy()
    f["fp"] = f["json"].map(lambda text: json.dumps(json.loads(text, parse_float=plain_number), sort_keys=True))
    return f


def test_changed_rows_bruteforce(spark, entity_frame):
    f = valid_docs(entity_frame).sort_values(["snapshot", "seq"])
    expected = set()
    last: dict = {}
    for r in f.itertuples():
        key = (r.feed, r.id)
        if key not in last:
            expected.add((r.seq, r.feed, r.id, r.snapshot, "insert"))
        elif last[key] != r.fp:
            expected.add((r.seq, r.feed, r.id, r.snapshot, "update"))
        last[key] = r.fp
    got = {tuple(r) for r in entities.changed_rows(spark, data_dir("odd")).collect()}
    assert got == expected


def test_change_log_bruteforce(spark, entity_frame):
    f = valid_docs(entity_frame).sort_values("seq")
    expected = {}
    state: dict = {}
    for r in f.itertuples():
        key = (r.feed, r.id)
        prev = state.get(key)
        if prev is None or prev[0] != r.fp:
            version = 1 if prev is None else prev[1] + 1
            expected[(r.feed, r.id, version)] = [r.seq, r.seq]
            state[key] = (r.fp, version)
        else:
            expected[(r.feed, r.id, prev[1])][1] = r.seq
    got = {(r["feed"], r["id"], r["version"]): [r["first_seq"], r["last_seq"]] for r in entities.entity_change_log(spark, data_dir("odd")).collect()}
    assert got == expected


def test_fingerprints_match_python(spark, entity_frame):
    got = {r["seq"]: r["fingerprint"] for r in entities.document_fingerprints(spark, data_dir("odd")).collect()}
    for seq, text in zip(entity_frame["seq"], entity_frame["json"]):
        assert got[seq] == fingerprint_text(text)


def test_targeting_groups_do_not_depend_on_order(spark):
    root = data_dir("odd")
    a = {r["id"]: r["spec_key"] for r in entities.canonical_targeting(spark, root).collect()}
    # Same ad sets, read in the reverse order and split differently, must group identically.
    docs = spark.read.parquet(os.path.join(root, "entity_docs.parquet")).orderBy("seq", ascending=False).repartition(5)
    b = {r["id"]: r["spec_key"] for r in entities.current_ad_sets(docs).select("id", "spec_key").collect()}
    assert a == b
    ids = {r["id"]: r["targeting_spec_id"] for r in entities.sync_ad_sets(spark, root).collect()}
    for x in a:
        for y in a:
            assert (a[x] == a[y]) == (ids[x] == ids[y]) or a[x] is None or a[y] is None


def test_approximate_queries_within_bounds(spark):
    root = data_dir("sf0.01")
    from adlake.plans.insights import current_insights
    from adlake.sources.landed import read_table

    cur = current_insights(read_table(spark, root, "insight_docs")).select("id", "day", "region", "account_id", "spend", "installs").toPandas()
    exact_days = cur.groupby("day")["id"].nunique()
    est = {r["day"]: r["ads_estimate"] for r in rollups.distinct_ads_approx(spark, root).collect()}
    assert set(est) == set(exact_days.index)
    for day, n in exact_days.items():
        assert abs(est[day] - n) <= 0.05 * n

    cur["spend"] = cur["spend"].fillna(0).astype(float)
    per_ad = cur.groupby(["id", "region"], dropna=False).agg(spend=("spend", "sum"), installs=("installs", "sum")).reset_index()
    per_ad = per_ad[per_ad["installs"] > 0].copy()
    per_ad["cpi"] = per_ad["spend"] / per_ad["installs"]
    got = {r["region"]: r for r in rollups.cpi_quantiles_approx(spark, root).collect()}
    for region, grp in per_ad.groupby("region", dropna=False):
        key = None if isinstance(region, float) and math.isnan(region) else region
        values = sorted(grp["cpi"])
        n = len(values)
        row = got[key]
        assert row["ads"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            rank = math.ceil(q * n)
            slack = max(1, int(0.01 * n))
            allowed = values[max(0, rank - 1 - slack): rank + slack]
            assert any(abs(row[col] - v) < 1e-9 for v in allowed)

    totals = cur.groupby("account_id")["spend"].sum()
    share = totals / totals.sum()
    heavy = {r["account_id"]: r for r in rollups.heavy_spend_accounts_approx(spark, root).collect()}
    for acct, s in share.items():
        if s >= 0.05:
            assert acct in heavy
            assert abs(heavy[acct]["spend_estimate"] - totals[acct]) <= 0.01 * totals[acct]
        if s < 0.04:
            assert acct not in heavy
