"""The nightly refresh: stored tables equal the jobs over landed documents, and a second refresh writes nothing."""

from __future__ import annotations

import os
import tempfile

from adlake.plans import entities, stored
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, INSIGHT_DOCS, read_table
from tests.conftest import data_dir


def rows_of(df, columns):
    return sorted(map(repr, map(tuple, df.select(*columns).collect())))


def test_refresh_without_documents(spark):
    root = data_dir("odd")
    landed = [read_table(spark, root, name).limit(0) for name in (ENTITY_DOCS, INSIGHT_DOCS, BUSINESS_ACCOUNTS)]
    report = stored.refresh(spark, *landed, tempfile.mkdtemp(prefix="stored-")).collect()
    assert len(report) == 10 and {r.rows for r in report} == {0}


def test_targeting_is_parsed_once(spark):
    # Ad sets made up for the test: two with the same targeting, one without any.
    texts = ['{"id":"%s","targeting":{"moms":[{"id":"1","name":"m"}]}}' % i for i in "ab"] + ['{"id":"c"}']
    docs = spark.range(3).selectExpr(
        "id seq", "'adset' feed", "'1' account_id", "1 snapshot", "timestamp'2024-01-01' fetched_at", f"array({', '.join(map(repr, texts))})[int(id)] json"
    )
    assert [r.ad_sets for r in entities.spec_dictionary_from(docs).collect()] == [2] and stored.spec_uses(docs).count() == 2
    for specs in (stored.spec_uses(docs), entities.spec_dictionary_from(docs)):
        plan = specs._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("from_json(StructField(targeting,") == 1
