"""Worked cases of change detection, roster handling and completion webhooks on small rows built here.

All documents, accounts, businesses and webhook payloads below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from adlake.plans import entities
from adlake.plans.loading import sync_entity_batch

T0 = dt.datetime(2024, 7, 1)
APP = "880000000000001"


def entity_frame(spark, rows):
    """(seq, feed, snapshot, document) tuples as landed entity documents of account 1."""
    data = [(seq, feed, "1", snap, T0 + dt.timedelta(minutes=seq), json.dumps(doc) if isinstance(doc, dict) else doc)
            for seq, feed, snap, doc in rows]
    return spark.createDataFrame(data, "seq bigint, feed string, account_id string, snapshot int, fetched_at timestamp, json string")


def changes(spark, rows):
    return sorted((r["seq"], r["id"], r["change"]) for r in entities.changed_rows_from(entity_frame(spark, rows)).collect())


def test_reordered_keys_are_unchanged_but_reordered_arrays_are_updates(spark):
    a = '{"id": "5", "name": "x", "tags": [1, 2]}'
    same_keys_reordered = '{"tags": [1, 2], "name": "x", "id": "5"}'
    array_reordered = '{"id": "5", "name": "x", "tags": [2, 1]}'
    got = changes(spark, [(1, "ad", 1, a), (2, "ad", 2, same_keys_reordered), (3, "ad", 3, array_reordered)])
    assert got == [(1, "5", "insert"), (3, "5", "update")]


def test_only_the_value_of_a_number_counts(spark):
    docs = ['{"id": "5", "bid": 1.0}', '{"bid": 1.00, "id": "5"}', '{"id": "5", "bid": 1}', '{"id": "5", "bid": "1"}']
    got = changes(spark, [(n, "ad", n, doc) for n, doc in enumerate(docs, 1)])
    assert got == [(1, "5", "insert"), (4, "5", "update")]


def test_versions_a_a_b_a(spark):
    a, b = {"id": "7", "name": "a"}, {"id": "7", "name": "b"}
    got = changes(spark, [(1, "campaign", 1, a), (2, "campaign", 2, a), (3, "campaign", 3, b), (4, "campaign", 4, a)])
    assert got == [(1, "7", "insert"), (3, "7", "update"), (4, "7", "update")]


def test_missing_entities_stay_and_the_higher_seq_of_a_key_wins(spark):
    base = tempfile.mkdtemp(prefix="cases-")
    table, dead, staging = (os.path.join(base, n) for n in ("entities", "dead", "staging"))
    poll1 = entity_frame(spark, [(1, "ad", 1, {"id": "1", "name": "one"}), (2, "ad", 1, {"id": "2", "name": "two"})])
    # The second poll lacks ad 2 and carries ad 1 twice; the later document must be stored.
    poll2 = entity_frame(spark, [(4, "ad", 2, {"id": "1", "name": "newer"}), (3, "ad", 2, {"id": "1", "name": "older"})])
    sync_entity_batch(spark, poll1, table, dead, staging)
    stats = sync_entity_batch(spark, poll2, table, dead, staging)
    stored = {r["id"]: json.loads(r["json"])["name"] for r in spark.read.parquet(table).collect()}
    assert stored == {"1": "newer", "2": "two"}
    assert stats == [("ad", 2, 0, 1, 0)]


def test_a_renamed_account_is_one_removal_and_one_addition(spark):
    docs = entity_frame(spark, [
        (1, "account", 1, {"id": "act_1", "name": "old name"}),
        (2, "account", 1, {"id": "act_2", "name": "kept"}),
        (3, "account", 2, {"id": "act_1", "name": "new name"}),
        (4, "account", 2, {"id": "act_2", "name": "kept"}),
    ])
    got = sorted(tuple(r) for r in entities.account_roster_diff_from(docs).select("snapshot", "id", "name", "change").collect())
    assert got == [(2, "act_1", "new name", "added"), (2, "act_1", "old name", "removed")]


def test_owner_is_the_lowest_priority_listing_business(spark):
    business = spark.createDataFrame(
        [(2, "b2", "corp2", None, ["1", "3"]), (1, "b1", "corp1", "dept1", ["1"]), (3, "b3", "corp3", None, [])],
        "priority bigint, business_id string, corp string, dept string, accounts array<string>",
    )
    ids = spark.createDataFrame([("act_1",), ("act_3",), ("act_9",)], "id string")
    got = {r["id"]: (r["business_id"], r["corp"], r["claims"])
           for r in entities.with_owner(ids, entities.bare_account(ids["id"]), business).collect()}
    assert got == {"act_1": ("b1", "corp1", 2), "act_3": ("b2", "corp2", 1), "act_9": (None, None, 0)}


def payload(entries, obj="application"):
    return json.dumps({"object": obj, "entry": entries})


def entry(app, *changes):
    return {"id": app, "time": 1, "changes": [{"field": "ads", "value": {"verb": v, "report_id": r}} for v, r in changes]}
