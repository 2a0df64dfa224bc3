"""The pager and the API data source on canned replies (no network)."""

from __future__ import annotations

import json
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from adlake.sources import api
from adlake.sources.pager import Reply, page_through, replay_transport
from tests.conftest import data_dir

JSON = "application/json; charset=UTF-8"
# Replies below are made up for the test.
SHRINK = "Please reduce the amount of data you're asking for, then retry your request"


def page(items, paging=None):
    body = {"data": items}
    if paging is not None:
        body["paging"] = paging
    return Reply(200, JSON, json.dumps(body))


def error(message):
    return Reply(400, JSON, json.dumps({"error": {"message": message, "code": 1}}))


def recording(replies_list):
    calls = []
    inner = replay_transport(replies_list)

    def send(request):
        calls.append(request["params"])
        return inner(request)

    return send, calls


def test_cursor_pages_then_empty():
    send, calls = recording([
        page([{"id": "1"}], {"cursors": {"after": "a"}}),
        page([{"id": "2"}], {"cursors": {"after": "b"}, "next": "x"}),
        page([]),
    ])
    r = page_through(send, "act_1/ads", {}, 1000)
    assert [json.loads(x[3])["id"] for x in r.rows] == ["1", "2"]
    assert len(calls) == 3 and calls[1]["after"] == "a" and calls[2]["after"] == "b"
    assert r.outcome == "complete"


def test_single_object_is_one_row_and_error_wins():
    r = page_through(replay_transport([Reply(200, JSON, '{"id": "7", "name": "x"}')]), "7", {}, 1000)
    assert len(r.rows) == 1 and r.outcome == "complete"
    both = Reply(200, JSON, json.dumps({"data": [{"id": "1"}], "error": {"message": "boom"}}))
    r = page_through(replay_transport([both]), "p", {}, 1000)
    assert r.outcome == "failed" and not r.rows


def test_shrink_on_overload_and_fail_at_limit_one():
    send, calls = recording([error(SHRINK), error(SHRINK), page([{"id": "1"}])])
    r = page_through(send, "p", {}, 1000)
    assert [c["limit"] for c in calls] == [1000, 500, 250] and r.outcome == "complete"
    r = page_through(replay_transport([error(SHRINK)]), "p", {}, 1)
    assert r.outcome == "failed"
    r = page_through(replay_transport([error("(#17) User request limit reached")]), "p", {}, 1000)
    assert r.outcome == "failed"


def test_retries_unreadable_replies_up_to_seven():
    html = Reply(502, "text/html", "<html>bad gateway</html>")
    r = page_through(replay_transport([html] * 6 + [page([{"id": "1"}])]), "p", {}, 1000)
    assert r.outcome == "complete" and len(r.rows) == 1
    r = page_through(replay_transport([html] * 7 + [page([{"id": "1"}])]), "p", {}, 1000)
    assert r.outcome == "failed"


def test_offset_paging_advances_by_rows_received():
    nxt = {"next": "https://api.example.com/act_1/ads?limit=2&offset=2"}
    send, calls = recording([page([{"id": "1"}, {"id": "2"}], nxt), page([{"id": "3"}, {"id": "4"}], nxt), page([{"id": "5"}, {"id": "6"}], nxt), page([])])
    r = page_through(send, "p", {}, 2)
    assert [c.get("offset", 0) for c in calls] == [0, 2, 4, 6]
    assert len(r.rows) == 6


def test_data_source_drops_a_failed_account(spark):
    def factory(options):
        def send(request):
            if request["path"].startswith("act_2/") and request["params"].get("after") == "p2":
                return error("Invalid parameter")
            if request["params"].get("after") is None:
                return page([{"id": request["path"] + "-1"}], {"cursors": {"after": "p2"}})
            return page([])

        return send

    spark.dataSource.register(api.api_source(factory, "canned_api"))
    df = spark.read.format("canned_api").option("edge", "ads").option("accounts", "1,2,3").load()
    rows = df.collect()
    ok = [r for r in rows if r["error"] is None]
    assert {r["account_id"] for r in ok} == {"1", "3"}
    assert [r["account_id"] for r in rows if r["error"] is not None] == ["2"]


def test_lookup_and_submit_keep_a_status_per_row(spark):
    def lookup_factory():
        def send(request):
            if request["path"] == "bad":
                return error("Unsupported get request")
            return Reply(200, JSON, json.dumps({"id": request["path"]}))

        return send

    ids = spark.createDataFrame([("1",), ("bad",), ("3",)], "id string")
    got = {r["id"]: r["error"] is None for r in api.lookup_entities(ids, lookup_factory, "id,name").collect()}
    assert got == {"1": True, "bad": False, "3": True}

    def submit_factory():
        def send(request):
            if request["path"].startswith("act_2"):
                raise OSError("connection reset")
            return Reply(200, JSON, json.dumps({"report_run_id": request["path"] + "-r"}))

        return send

    plan = spark.createDataFrame(
        [("act_1", "2024-01-01", "2024-01-15"), ("act_2", "2024-01-01", "2024-01-15"), ("act_1", "2024-01-16", "2024-01-30")],
        "account_id string, chunk_from string, chunk_to string",
    ).select("account_id", F.to_date("chunk_from").alias("chunk_from"), F.to_date("chunk_to").alias("chunk_to"))
    out = api.submit_reports(plan, submit_factory).collect()
    assert sorted(r["status"] for r in out) == ["failed", "submitted", "submitted"]


def test_data_source_reads_parents_and_passes_parameters(spark):
    def factory(options):
        def send(request):
            # Replies are made up for the test: each path answers with one element naming it.
            body = {"id": request["path"], "params": sorted(request["params"])}
            return page([body])

        return send

    spark.dataSource.register(api.api_source(factory, "canned_parents"))
    df = (
        spark.read.format("canned_parents")
        .option("edge", "insights")
        .option("accounts", "7")
        .option("parents", "me,900")
        .option("param.breakdowns", "hourly_stats_aggregated_by_advertiser_time_zone")
        .option("param.level", "ad")
        .load()
    )
    rows = {r["account_id"]: json.loads(r["item"]) for r in df.collect()}
    assert set(rows) == {"7", "me", "900"}
    assert rows["7"]["id"] == "act_7/insights" and rows["me"]["id"] == "me/insights"
    assert all(v["params"] == ["breakdowns", "level", "limit"] for v in rows.values())
