"""The pipeline and the jobs over a folder of tables."""

from __future__ import annotations

import corpus_pipeline
from adlake.llm import jobs
from tests.conftest import data_dir


def test_pipeline_runs_over_odd_tables(spark):
    folder = data_dir("odd")
    docs = jobs.table(spark, folder, "documents")
    kept = corpus_pipeline.deduplicate(spark, corpus_pipeline.classify(spark, docs, folder), folder)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert corpus_pipeline.run(spark, folder).count() > 0


def test_search_and_verdicts_over_odd_tables(spark):
    folder = data_dir("odd")
    assert jobs.nearest_vectors(spark, folder).count() > 0
    assert jobs.url_verdicts(spark, folder).count() == jobs.table(spark, folder, "pages").count()
    assert jobs.archived_pages(spark, folder).count() == jobs.table(spark, folder, "pages").count()
