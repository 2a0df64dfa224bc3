"""Streaming jobs equal their batch counterparts, across micro-batches and a restart."""

from __future__ import annotations

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import GroupedData

from adlake.plans import entities, hourly, insights
from adlake.streaming import changes, report_state, restatements
from adlake.streaming import hourly as hourly_stream
from adlake.streaming.common import job_folder
from tests.compare import spark_rows
from tests.conftest import data_dir
from tests.test_cases import entity_frame


def split_table(src_root: str, dst_root: str, name: str, order: str, parts: int) -> list[str]:
    """Copy a landed table into ``parts`` files ordered by ``order``, with increasing modification times."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    table = table.take(pc.sort_indices(table, [(order, "ascending")]))
    folder = os.path.join(dst_root, f"{name}.parquet")
    os.makedirs(folder, exist_ok=True)
    step = (table.num_rows + parts - 1) // parts
    files = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return files


def staged_run(spark, name, order, run, parts=4):
    """Run a stream over the first half of the files, then again (restart) after the rest arrive."""
    src = data_dir("odd")
    stage_all = tempfile.mkdtemp(prefix="stream-src-")
    files = split_table(src, stage_all, name, order, parts)
    live = tempfile.mkdtemp(prefix="stream-live-")
    folder = os.path.join(live, f"{name}.parquet")
    os.makedirs(folder)
    base = tempfile.mkdtemp(prefix="stream-out-")
    half = parts // 2
    for i, f in enumerate(files[:half]):
        dst = os.path.join(folder, os.path.basename(f))
        os.link(f, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    run(spark, live, base, 1)
    for i, f in enumerate(files[half:], start=half):
        dst = os.path.join(folder, os.path.basename(f))
        os.link(f, dst)
        os.utime(dst, (1_000_000 + i, 1_000_000 + i))
    result = run(spark, live, base, 1)
    # Running again with nothing new must not change the result.
    again = run(spark, live, base, 1)
    return result, again


def same(a, b):
    ca, ra = spark_rows(a)
    cb, rb = spark_rows(b.select(*ca))
    key = lambda r: repr(r)
    assert sorted(ra, key=key) == sorted(rb, key=key)


def test_stream_restatements_equals_batch(spark):
    result, again = staged_run(spark, "insight_docs", "seq", restatements.stream_restatements_into)
    expected = insights.current_insights(spark.read.parquet(os.path.join(data_dir("odd"), "insight_docs.parquet")))
    expected = expected.select("id", "date_start", "spend", "clicks", "installs", "seq")
    same(result, expected)
    same(again, expected)


def test_stream_hourly_equals_batch(spark):
    result, again = staged_run(spark, "hourly_docs", "seq", hourly_stream.stream_hourly_spend_into)
    expected = hourly.collect_hourly_spend(spark, data_dir("odd")).select("ad_id", "time", "spend", "install", "click")
    same(result, expected)
    same(again, expected)


def test_stream_changes_equals_batch(spark):
    result, again = staged_run(spark, "entity_docs", "seq", changes.stream_changes_into)
    expected = entities.changed_rows(spark, data_dir("odd")).select("seq", "feed", "id", "change")
    same(result, expected)
    same(again, expected)


def test_changes_are_found_across_batches_without_python_state(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("documents were compared in Python")

    monkeypatch.setattr(GroupedData, "applyInPandasWithState", fail)
    # Documents made up for the test: each list is one batch, a row comes twice, and a feed is missing.
    a, b, other = {"id": "1", "name": "a"}, {"id": "1", "name": "b"}, {"id": "2"}
    batches = [[(1, "ad", 1, a), (2, None, 1, other)], [(3, "ad", 2, a), (4, None, 2, other)], [(5, "ad", 3, b), (5, "ad", 3, b)], [(6, "ad", 4, a)]]
    live, base = tempfile.mkdtemp(prefix="stream-live-"), tempfile.mkdtemp(prefix="stream-out-")
    for batch in batches:
        entity_frame(spark, batch).coalesce(1).write.mode("append").parquet(os.path.join(live, "entity_docs.parquet"))
        result = changes.stream_changes_into(spark, live, base)
    expected = [(1, "ad", "1", "insert"), (2, None, "2", "insert"), (5, "ad", "1", "update"), (6, "ad", "1", "update")]
    assert sorted(tuple(row) for row in result.collect()) == expected


def test_a_second_call_resumes(spark):
    live = tempfile.mkdtemp(prefix="stream-resume-")
    first, second = split_table(data_dir("odd"), tempfile.mkdtemp(prefix="stream-src-"), "report_events", "ts", 2)
    folder = os.path.join(live, "report_events.parquet")
    os.makedirs(folder)
    os.link(first, os.path.join(folder, "first.parquet"))
    report_state.stream_report_state(spark, live)
    os.link(second, os.path.join(folder, "second.parquet"))
    result = report_state.stream_report_state(spark, live)
    same(result, report_state.stream_report_state_into(spark, live, tempfile.mkdtemp(prefix="stream-out-")))
    stored = spark.read.parquet(os.path.join(job_folder(spark, "stream_report_state", live), "updates"))
    assert stored.select("batch_id").distinct().count() >= 2


def test_stream_of_only_invalid_documents_gives_an_empty_table(spark):
    import datetime as dt

    # Deliberately broken hourly documents, made up for the test: truncated JSON and a missing ad id.
    rows = [(1, "1", dt.datetime(2024, 7, 1), '{"ad_id": "5", "spend": "1.0"'), (2, "1", dt.datetime(2024, 7, 1), '{"spend": "2"}')]
    live = tempfile.mkdtemp(prefix="stream-invalid-")
    spark.createDataFrame(rows, "seq bigint, account_id string, fetched_at timestamp, json string").coalesce(1).write.parquet(
        os.path.join(live, "hourly_docs.parquet")
    )
    base = tempfile.mkdtemp(prefix="stream-invalid-out-")
    result = hourly_stream.stream_hourly_spend_into(spark, live, base, 1)
    assert result.count() == 0
    assert [f.simpleString() for f in result.schema.fields] == [
        "ad_id:string", "time:timestamp_ntz", "spend:decimal(18,2)", "install:bigint", "click:bigint"
    ]
    assert spark.read.parquet(os.path.join(base, "dead_letters")).count() == 2


def test_restatements_are_loaded_without_keeping_a_batch(spark, monkeypatch):
    def fail(*_):
        raise AssertionError("a whole batch was kept")

    monkeypatch.setattr(type(spark.range(0)), "persist", fail)
    got = restatements.stream_restatements_into(spark, data_dir("odd"), tempfile.mkdtemp(prefix="stream-unkept-"))
    assert got.count() == insights.load_daily_insights(spark, data_dir("odd")).count() > 0
