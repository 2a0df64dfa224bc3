"""Entity lookups against a plain Python version, and what they leave in the stored tables."""

from __future__ import annotations

import json
import tempfile

import pytest

from adlake.plans import entities, insights, lookups, stored
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, INSIGHT_DOCS, LOOKUP_REPLIES, read_table
from tests.conftest import data_dir


def parsed(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def expected_states(replies, polled, figures):
    """States by (feed, id), from rows of replies, current entities and current insight documents."""
    known = {(r.feed, r.id): r for r in polled}
    named = set()
    for r in polled:
        doc = json.loads(r.json)
        creative = doc.get("creative")
        if r.feed == "ad":
            named |= {("adset", doc.get("adset_id")), ("campaign", doc.get("campaign_id"))}
            named.add(("creative", creative.get("id") if isinstance(creative, dict) else None))
    for r in figures:
        doc = json.loads(r.json)
        named |= {("ad", doc.get("ad_id")), ("adset", doc.get("adset_id")), ("campaign", doc.get("campaign_id"))}
    wanted = {key: (None, None) for key in named if isinstance(key[1], str) and key[1] and key not in known}
    for r in sorted(replies, key=lambda r: r.reply_id):
        body = parsed(r.body)
        answer, error = wanted.get((r.feed, r.entity_id), (None, None))[0], None
        if isinstance(body, dict) and "error" in body:
            error = body["error"].get("message") if isinstance(body["error"], dict) else None
        elif isinstance(body, dict) and (r.content_type or "").lower().startswith("application/json"):
            items = body["data"] if isinstance(body.get("data"), list) else [body]
            if items and isinstance(items[0], dict) and items[0].get("id") == r.entity_id:
                answer = (r.received_at, items[0])
        wanted[(r.feed, r.entity_id)] = (answer, error)
    states = {}
    for key, (answer, error) in wanted.items():
        ours = known.get(key)
        theirs = json.loads(ours.json) if ours else None
        if not answer:
            states[key] = ("kept" if ours else "missing", theirs, error)
        elif ours and ours.fetched_at > answer[0]:
            states[key] = ("stale", theirs, error)
        elif ours and theirs == answer[1]:
            states[key] = ("unchanged", theirs, error)
        else:
            states[key] = ("changed" if ours else "new", answer[1], error)
    return states


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_states_equal_plain_python(spark, folder):
    root = data_dir(folder)
    replies, docs, insight_docs = (read_table(spark, root, name) for name in (LOOKUP_REPLIES, ENTITY_DOCS, INSIGHT_DOCS))
    found = lookups.lookup_states(replies, docs, insight_docs).collect()
    got = {(r.feed, r.id): (r.state, json.loads(r.json) if r.json else None, r.error) for r in found}
    figures = insights.latest_valid_insights(insight_docs).collect()
    want = expected_states(replies.collect(), entities.current_entities(spark, root).collect(), figures)
    assert len(found) == len(got) and got == want
    assert {"changed", "missing"} <= {state for state, _, _ in got.values()}


def test_lookups_update_the_stored_tables_once(spark):
    root, base = data_dir("odd"), tempfile.mkdtemp(prefix="lookups-")
    names = (LOOKUP_REPLIES, ENTITY_DOCS, INSIGHT_DOCS, BUSINESS_ACCOUNTS)
    replies, docs, insight_docs, business = (read_table(spark, root, name) for name in names)
    stored.apply_poll(spark, docs, 1, business, base)

    def tables():
        rows = stored.stored_tables(spark, docs, insight_docs, business, base)
        return {(feed, r.id): json.loads(r.json) for feed, name in stored.TABLES.items() for r in rows[name].select("id", "json").collect()}

    before = tables()
    states = lookups.apply_lookups(spark, replies, docs, insight_docs, business, base).collect()
    want = before | {(r.feed, r.id): json.loads(r.json) for r in states if r.state in ("new", "changed")}
    assert tables() == want != before
    lookups.apply_lookups(spark, replies, docs, insight_docs, business, base)
    assert tables() == want


def test_lookups_of_empty_tables(spark):
    root = data_dir("odd")
    replies, docs, insight_docs = (read_table(spark, root, name).limit(0) for name in (LOOKUP_REPLIES, ENTITY_DOCS, INSIGHT_DOCS))
    assert lookups.lookup_states(replies, docs, insight_docs).count() == 0
