"""Incremental loads: batch splits, replays and empty batches leave the same tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from adlake.plans import entities, insights
from adlake.plans.loading import intern_specs, load_insight_batch, read_insight_table
from tests.compare import spark_rows
from tests.conftest import data_dir


def rows_of(df):
    cols, rows = spark_rows(df)
    return sorted(rows, key=repr)


def test_insight_batches_equal_one_shot_load(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "insight_docs.parquet"))
    base = tempfile.mkdtemp(prefix="load-")
    table, letters, events, staging = (os.path.join(base, n) for n in ("insights", "dead", "events", "staging"))
    bounds = docs.agg(F.min("seq"), F.max("seq")).first()
    lo, hi = bounds[0], bounds[1]
    cut1, cut2 = lo + (hi - lo) // 3, lo + 2 * (hi - lo) // 3
    batches = [
        docs.where(F.col("seq") <= cut1),
        docs.where((F.col("seq") > cut1) & (F.col("seq") <= cut2)),
        docs.where(F.col("seq") > cut2),
    ]
    for b in batches:
        load_insight_batch(spark, b, table, letters, events, staging)
    expected = rows_of(insights.load_daily_insights_from(docs))
    assert rows_of(read_insight_table(spark, table)) == expected

    # Replaying an old batch and loading an empty one change nothing.
    load_insight_batch(spark, batches[0], table, letters, events, staging)
    assert load_insight_batch(spark, docs.limit(0), table, letters, events, staging) == 0
    assert rows_of(read_insight_table(spark, table)) == expected

    # Each report of the loaded documents is recorded as written.
    reports = {r[0] for r in docs.select("report_id").distinct().collect()}
    logged = {r[0] for r in spark.read.parquet(events).where(F.col("event") == "written").select("report_id").collect()}
    assert reports == logged


def test_spec_dictionary_ids_are_stable_across_batches(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))
    base = tempfile.mkdtemp(prefix="specs-")
    path = os.path.join(base, "dictionary")
    first = intern_specs(spark, docs.where(F.col("snapshot") == 1), path, os.path.join(base, "staging"))
    before = {r["spec_key"]: r["spec_id"] for r in first.collect()}
    after_df = intern_specs(spark, docs, path, os.path.join(base, "staging"))
    after = {r["spec_key"]: r["spec_id"] for r in after_df.collect()}
    assert all(after[k] == v for k, v in before.items())
    assert after_df.count() == len(after)
    # Interning the same documents again adds nothing.
    assert intern_specs(spark, docs, path, os.path.join(base, "staging")).count() == len(after)
    whole = entities.spec_dictionary_from(docs)
    assert whole.count() == len(after)


def test_entity_polls_upserted_one_by_one_equal_current_state(spark):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))
    base = tempfile.mkdtemp(prefix="entities-")
    from adlake.plans.loading import sync_entity_batch

    table = os.path.join(base, "entities")
    for snap in sorted(r[0] for r in docs.select("snapshot").distinct().collect()):
        sync_entity_batch(spark, docs.where(F.col("snapshot") == snap), table, os.path.join(base, "dead"), os.path.join(base, "staging"))
    # Replaying the first poll changes nothing: newer rows keep winning.
    sync_entity_batch(spark, docs.where(F.col("snapshot") == 1), table, os.path.join(base, "dead"), os.path.join(base, "staging"))
    cols = ["feed", "id", "seq", "account_id", "snapshot", "fetched_at", "json"]
    got = rows_of(spark.read.parquet(table).select(*cols))
    expected = rows_of(entities.current_entities(spark, data_dir("odd")).select(*cols))
    assert got == expected


def test_backfill_equals_one_shot_load(spark):
    from adlake.plans.loading import backfill_insights

    docs = spark.read.parquet(os.path.join(data_dir("odd"), "insight_docs.parquet"))
    base = tempfile.mkdtemp(prefix="backfill-")
    report = backfill_insights(spark, docs, base).first()
    expected = rows_of(insights.load_daily_insights_from(docs))
    assert rows_of(read_insight_table(spark, os.path.join(base, "insights"))) == expected
    assert report["table_rows"] == len(expected) and report["touched_days"] > 0


def test_entity_poll_counts_bruteforce(spark):
    import json

    import pandas as pd

    from adlake.functions.fingerprint import fingerprint_text
    from adlake.plans.loading import backfill_entity_polls

    frame = pd.read_parquet(os.path.join(data_dir("odd"), "entity_docs.parquet"))

    def doc_id(text):
        try:
            d = json.loads(text)
        except ValueError:
            return None
        i = d.get("id") if isinstance(d, dict) else None
        return None if i is None or i == "" else str(i)

    frame["id"] = frame["json"].map(doc_id)
    frame = frame[frame["id"].notna()]
    stored: dict = {}
    expected = {}
    for snap in sorted(frame["snapshot"].unique()):
        poll = frame[frame["snapshot"] == snap]
        newest = poll.sort_values("seq").groupby(["feed", "id"]).tail(1)
        for feed, grp in newest.groupby("feed"):
            counts = [poll[poll["feed"] == feed]["seq"].nunique(), 0, 0, 0]
            for r in grp.itertuples():
                fp = fingerprint_text(r.json)
                old = stored.get((feed, r.id))
                if old is None:
                    counts[1] += 1
                elif r.seq > old[0] and fp != old[1]:
                    counts[2] += 1
                else:
                    counts[3] += 1
                if old is None or r.seq > old[0]:
                    stored[(feed, r.id)] = (r.seq, fp)
            expected[(int(snap), feed)] = counts
    base = tempfile.mkdtemp(prefix="entity-polls-")
    got = {(r["snapshot"], r["feed"]): [r["docs"], r["inserted"], r["replaced"], r["unchanged"]]
           for r in backfill_entity_polls(spark, spark.read.parquet(os.path.join(data_dir("odd"), "entity_docs.parquet")), base).collect()}
    assert got == expected
    cols = ["feed", "id", "seq", "json"]
    final = rows_of(spark.read.parquet(os.path.join(base, "entities")).select(*cols))
    assert final == rows_of(entities.current_entities(spark, data_dir("odd")).select(*cols))


def test_staged_upserts_write_few_files(spark):
    import datetime as dt

    from adlake.operators.upsert import upsert_partitioned

    # Rows are made up for the test: 40 ads on each of 30 days, spread over many input tasks.
    rows = [(f"ad{a}", dt.date(2024, 1, 1) + dt.timedelta(d), a * 100 + d) for a in range(40) for d in range(30)]
    batch = spark.createDataFrame(rows, "id string, day date, seq bigint").repartition(24)
    base = tempfile.mkdtemp(prefix="upsert-files-")
    staging = os.path.join(base, "staging")
    # Keep every shuffle task, as on a cluster with large inputs, instead of letting small data coalesce.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        assert upsert_partitioned(spark, batch, os.path.join(base, "t"), ["id", "day"], "seq", "day", staging) == 30
    finally:
        spark.conf.set(key, before)
    written = sum(len([f for f in fs if f.endswith(".parquet")]) for _, _, fs in os.walk(os.path.join(base, "t")))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Without spreading, every task would write a file for every day it holds (up to tasks x days).
    assert written <= max(tasks, 30) + 30
    assert not [d for d in os.listdir(staging) if d.startswith("upsert-stage")]


def test_interrupted_upsert_is_finished_and_damage_is_not_an_empty_table(spark, monkeypatch):
    from adlake.operators import upsert

    base = tempfile.mkdtemp(prefix="upsert-stop-")
    table, staging = os.path.join(base, "t"), os.path.join(base, "staging")

    def load(*rows):
        batch = spark.createDataFrame(list(rows), "id string, day string, seq long")
        return upsert.upsert_partitioned(spark, batch, table, ["id", "day"], "seq", "day", staging)

    def stop(*_):
        raise InterruptedError

    load(("a", "1", 1), ("b", "2", 1))
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(upsert, "_apply_staged", stop)
        load(("c", "1", 2))
    load(("d", "2", 3))
    assert sorted(r.id for r in spark.read.parquet(table).collect()) == ["a", "b", "c", "d"]
    # A deliberately damaged file must stop the load, not make it start from an empty table.
    damaged = os.path.join(base, "damaged")
    os.makedirs(damaged)
    with open(os.path.join(damaged, "part-0.parquet"), "w") as file:
        file.write("not parquet")
    with pytest.raises(Exception, match="(?i)parquet|footer"):
        upsert.table_exists(spark, damaged)


def test_landed_batches_are_loaded_without_keeping_them(spark, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir("odd"), "insight_docs.parquet"))
    base = tempfile.mkdtemp(prefix="load-unkept-")
    table, letters, events, staging = (os.path.join(base, n) for n in ("insights", "dead", "events", "staging"))
    monkeypatch.setattr(type(docs), "persist", lambda *_: pytest.fail("a whole batch was kept"))
    assert load_insight_batch(spark, docs, table, letters, events, staging) > 0
    assert rows_of(read_insight_table(spark, table)) == rows_of(insights.load_daily_insights_from(docs))


def test_first_batch_is_written_once(spark, monkeypatch):
    from adlake.operators import upsert

    base = tempfile.mkdtemp(prefix="upsert-first-")
    table, staging = os.path.join(base, "new", "t"), os.path.join(base, "staging")
    batch = spark.createDataFrame([("a", "1", 1), ("a", "1", 2), ("b", "2", 1)], "id string, day string, seq long")
    monkeypatch.setattr(upsert, "_apply_staged", lambda *_: pytest.fail("a new table was written twice"))
    assert upsert.upsert_partitioned(spark, batch, table, ["id", "day"], "seq", "day", staging) == 2
    assert sorted((r.id, r.seq) for r in spark.read.parquet(table).collect()) == [("a", 2), ("b", 1)]
    assert not os.listdir(staging)
