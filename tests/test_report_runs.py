"""Submitting planned reports and fetching completed ones, on canned API replies (no network)."""

from __future__ import annotations

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from adlake.plans.loading import load_insight_batch
from adlake.plans.report_runs import fetch_completed_reports
from adlake.sources.pager import Reply

JSON = "application/json"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="report-runs-")


def test_completed_reports_are_fetched_once_and_loaded(spark, folder):
    matched = spark.createDataFrame(
        [("r1", "act_1", False), ("r1", "act_1", False), ("r2", "act_2", False), ("r3", "act_3", True), ("r4", "act_4", False)],
        "report_id string, account_id string, already_written boolean",
    )

    def doc(ad, day):
        return {"ad_id": ad, "ad_name": "x", "adset_id": "s", "campaign_id": "c", "account_id": "1",
                "date_start": day, "date_stop": day, "spend": "1.50", "impressions": "10"}

    def factory():
        # Replies are made up for the test: r1 has two pages, r2 always fails, r3 must not be asked
        # for, r4 fails on the first attempt and then returns one row.
        tries = {"r4": 0}

        def send(request):
            path = request["path"]
            if path.startswith("r4/"):
                tries["r4"] += 1
                if tries["r4"] == 1:
                    return Reply(400, JSON, json.dumps({"error": {"message": "Report is not ready yet"}}))
                return Reply(200, JSON, json.dumps({"data": [doc("a9", "2024-01-03")]}))
            if path.startswith("r1/"):
                if "after" not in request["params"]:
                    return Reply(200, JSON, json.dumps({"data": [doc("a1", "2024-01-01"), doc("a2", "2024-01-01")],
                                                        "paging": {"cursors": {"after": "p2"}}}))
                return Reply(200, JSON, json.dumps({"data": [doc("a1", "2024-01-02")]}))
            return Reply(400, JSON, json.dumps({"error": {"message": "Unsupported get request"}}))

        return send

    landing = os.path.join(folder, "landing")
    spark.createDataFrame([(41, "r0", "1", "x")], "seq bigint, report_id string, account_id string, json string").select(
        "seq", "report_id", "account_id", F.current_timestamp().alias("fetched_at"), "json"
    ).write.parquet(landing)
    fetches = os.path.join(folder, "fetches")
    landed = fetch_completed_reports(spark, matched, factory, landing, fetches, waits=(0.0, 0.0)).collect()
    # The stored fetch results show each report fetched once: r1's three rows, r2's last error, and
    # r4's row after its retried attempt.
    stored = sorted(
        ((r["report_id"], r["call"], r["pos"], r["error"]) for r in spark.read.parquet(os.path.join(fetches, "fetched")).collect()),
        key=repr,
    )
    assert stored == [("r1", 0, 0, None), ("r1", 0, 1, None), ("r1", 1, 0, None),
                      ("r2", None, None, "Unsupported get request"), ("r4", 0, 0, None)]
    assert len(landed) == 4 and {r["report_id"] for r in landed} == {"r1", "r4"}
    seqs = [r["seq"] for r in landed]
    assert len(set(seqs)) == 4 and min(seqs) > 41
    assert {r["account_id"] for r in landed} == {"1", "4"}

    table, letters, events = (os.path.join(folder, n) for n in ("insights", "dead", "events"))
    batch = spark.read.parquet(landing).where(F.col("report_id") == "r1")
    assert load_insight_batch(spark, batch, table, letters, events, os.path.join(folder, "staging")) == 2
    written = spark.read.parquet(events).where(F.col("event") == "written").collect()
    assert [r["report_id"] for r in written] == ["r1"]
