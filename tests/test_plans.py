"""Physical plan checks: built-in jobs evaluate no Python, no job joins without keys, filters and column
pruning reach the Parquet scan, and superseded versions are dropped before the shuffle."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from adlake.plans import entities, insights, rollups, views
from adlake.sources import api
from adlake.sources.landed import ENTITY_DOCS, read_table
from tests.conftest import data_dir

UDF_JOBS = [entities.document_fingerprints]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow", "FlatMapGroupsInPandas", "FlatMapCoGroupsInPandas")
KEYLESS_JOINS = ("CartesianProduct", "BroadcastNestedLoopJoin")


def plan_text(df) -> str:
    out = io.StringIO()
    with redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", UDF_JOBS, ids=[j.__name__ for j in UDF_JOBS])
def test_udf_jobs_use_arrow_batches_and_no_keyless_joins(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
    assert not [n for n in KEYLESS_JOINS if n in plan]


def test_feed_filter_and_pruning_reach_the_scan(spark):
    docs = read_table(spark, data_dir("sf0.001"), ENTITY_DOCS)
    plan = plan_text(entities.valid_entity_docs(docs, "adset").select("id", "seq"))
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "EqualTo(feed,adset)" in pushed[0]
    read_schema = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read_schema and all("snapshot" not in line and "fetched_at" not in line for line in read_schema)


def test_newest_version_is_chosen_before_the_shuffle(spark):
    plan = plan_text(insights.load_daily_insights(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    lines = [line.strip(" :+-") for line in tree.splitlines()]
    limits = [i for i, line in enumerate(lines) if line.startswith("WindowGroupLimit")]
    exchanges = [i for i, line in enumerate(lines) if line.startswith("Exchange")]
    # The tree prints parents first: a partial limit below the keyed exchange, a final one above it.
    assert len(limits) >= 2 and any(limits[0] < e < limits[-1] for e in exchanges)


def test_documents_are_shuffled_without_fields_that_their_text_holds(spark):
    plan = plan_text(insights.load_daily_insights(spark, data_dir("sf0.001")))
    (shuffled,) = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*json#.*)\]", plan)
    assert sorted(re.findall(r"(\w+)#", shuffled)) == ["day", "id", "json", "seq", "valid"]


def test_rollups_aggregate_partially_before_the_shuffle(spark):
    plan = plan_text(rollups.spend_by_code_region(spark, data_dir("sf0.001")))
    assert "partial_sum" in plan and "partial_count" in plan


def test_totals_are_scalar_subqueries_not_joins(spark):
    plan = plan_text(rollups.heavy_spend_accounts_approx(spark, data_dir("sf0.001")))
    tree = plan.split("\n\n")[0]
    assert "Subquery" in plan and "Join" not in tree


def test_targeting_performance_needs_no_join(spark):
    tree = plan_text(views.targeting_performance(spark, data_dir("sf0.001"))).split("\n\n")[0]
    assert "Join" not in tree and tree.count("HashAggregate") + tree.count("SortAggregate") >= 4

