"""The monitoring jobs agree with their reference SQL on real and odd tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest

from adlake.operators import latest
from adlake.plans import monitoring, monitoring_sql
from tests.compare import assert_same
from tests.conftest import data_dir, duck_for
from tests.test_cases import entity_frame

CASES = [
    (monitoring.pause_candidates, monitoring_sql.PAUSE_CANDIDATES_SQL),
    (monitoring.launch_cohorts, monitoring_sql.LAUNCH_COHORTS_SQL),
    (monitoring.budget_pacing, monitoring_sql.BUDGET_PACING_SQL),
    (monitoring.document_fields, monitoring_sql.DOCUMENT_FIELDS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    root = data_dir(folder)
    assert_same(job(spark, root), duck_for(root), sql)


def test_fields_of_large_tables_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 20, raising=False)
    fields = monitoring.document_fields(spark, data_dir("odd"))
    assert_same(fields, duck_for(data_dir("odd")), monitoring_sql.DOCUMENT_FIELDS_SQL)
    assert "REPARTITION_BY_NUM" in fields._jdf.queryExecution().toString()


def hour(ad, day, hour=10, spend="20.00", **more):
    """An hourly document, made up for the test."""
    label = f"{hour:02d}:00:00 - {hour:02d}:59:59"
    return {"ad_id": ad, "account_id": "7", "date_start": day, "hourly_stats_aggregated_by_advertiser_time_zone": label, "spend": spend, **more}


def test_pause_candidates_of_odd_documents(spark, tmp_path):
    install = [{"action_type": "mobile_app_install", "value": "1"}]
    hours = [
        hour("1", "2024-07-02"), hour("1", "2024-07-01"), hour("1", "2024-06-30"),
        hour("2", "2024-07-01"), hour("2", "2024-07-01", actions=install),
        hour("3", "2024-06-30"), hour("4", "2024-07-02"), hour("5", "2024-07-02", spend=None),
        # None of these is a valid hour, so the last day is still July 2.
        hour(None, "2024-07-03"), hour(6, "2024-07-03"), hour("6", "2024-07-03", 25), hour("6", "2024-7-3"), hour("", "2024-07-03"), hour("6", None),
    ]
    texts = [*map(json.dumps, hours), json.dumps(hour("8", "2024-07-02")).replace("-07-", "\\u002d07-"), json.dumps(hours[0]) + "{}", "[]", ""]
    rows = [(seq, "7", dt.datetime(2024, 7, 3), text) for seq, text in enumerate(texts)]
    root = str(tmp_path)
    spark.createDataFrame(rows, "seq bigint, account_id string, fetched_at timestamp, json string").coalesce(1).write.parquet(f"{root}/hourly")
    ads = [(1, "ad", 1, {"id": "4", "effective_status": "PAUSED"}), (2, "ad", 1, {"id": "1", "effective_status": None}), (3, "ad", 1, {"effective_status": "PAUSED"})]
    entity_frame(spark, ads).coalesce(1).write.parquet(f"{root}/entities")
    for folder, table in (("hourly", "hourly_docs"), ("entities", "entity_docs")):
        (file,) = (tmp_path / folder).glob("part-*")
        os.link(file, f"{root}/{table}.parquet")
    found = monitoring.pause_candidates(spark, root)
    assert sorted((r.ad_id, r.hours) for r in found.collect()) == [("1", 2), ("8", 1)]
    assert sorted(r.ad_id for r in monitoring.pause_candidates(spark, root, "2024-07-01").collect()) == ["1", "3"]


def test_pause_candidates_parse_no_document_again_for_each_condition(spark):
    plan = monitoring.pause_candidates(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    # A parse that is written once names from_json three times.
    assert max(line.count("from_json") for line in plan.splitlines()) == 3
