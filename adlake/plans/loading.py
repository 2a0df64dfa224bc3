"""Incremental loads into stored tables.

These are the write paths behind the batch jobs: a batch of landed documents is dead-lettered,
upserted into its keyed table, and the side tables (report job log, targeting dictionary) are updated.
Every step is idempotent, so a retried or replayed batch leaves the tables as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.jsondoc import content_digest
from adlake.operators.latest import latest_per_key
from adlake.operators.tables import new_run_id
from adlake.operators.upsert import table_exists, upsert_partitioned
from adlake.plans.entities import entity_dead_letters, parse_entity_docs, valid_entity_docs, with_targeting
from adlake.plans.insights import LOAD_COLUMNS, current_insights, insight_dead_letters
from adlake.plans.report_runs import job_events
from adlake.session import checkpoint_root
from adlake.sources.landed import ENTITY_DOCS, INSIGHT_DOCS, read_table


def load_insight_batch(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    dead_letter_path: str,
    job_events_path: str,
    staging_root: str,
) -> int:
    """Load one batch of landed insight documents; returns the number of day partitions rewritten.

    Invalid documents are appended to the dead letters; the newest row per (ad, day) is upserted into the
    day-partitioned insight table, rewriting only the days the batch touches; then every report whose
    rows were in the batch is recorded as 'written' in the job log, after its rows are stored. An
    empty batch changes nothing. The batch is read once for each of these steps and never kept as a whole,
    so it may be as large as the landed table.
    """
    if batch.isEmpty():
        return 0
    insight_dead_letters(batch).write.mode("append").parquet(dead_letter_path)
    rows = current_insights(batch).select(*LOAD_COLUMNS, "adset_id", "campaign_id", "seq", "day")
    touched = upsert_partitioned(spark, rows, table_path, ["id", "day"], "seq", "day", staging_root)
    written = job_events(batch.select("report_id", "account_id").distinct(), F.lit("written"))
    written.write.mode("append").parquet(job_events_path)
    return touched


LOAD_SCHEMA = "seq_from bigint, seq_to bigint, touched_days int, table_rows bigint"


def backfill_insights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Load the whole history of ``docs`` into the stored insight table under ``base`` in one pass, so that
    every day is written once and a report is recorded as written when all its rows are stored. Returns one
    row: the range of ``seq`` loaded, the days written and the number of rows stored."""
    table, letters, events, staging = (f"{base}/{n}" for n in ("insights", "dead_letters", "job_events", "staging"))
    touched = load_insight_batch(spark, docs, table, letters, events, staging)
    first, last = docs.agg(F.min("seq"), F.max("seq")).first()
    rows = spark.read.parquet(table).count() if touched else 0
    return spark.createDataFrame([(first, last, touched, rows)], LOAD_SCHEMA)


def insight_upsert_batches(spark: SparkSession, root: str) -> DataFrame:
    """Backfill the landed insight documents into a stored insight table under the checkpoint folder."""
    base = f"{checkpoint_root(spark)}/insight_upsert_batches/{new_run_id()}"
    return backfill_insights(spark, read_table(spark, root, INSIGHT_DOCS), base)


def read_insight_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored insight table in the load job's column order."""
    return spark.read.parquet(table_path).select(*LOAD_COLUMNS)


class SpecCollision(RuntimeError):
    """Two different targeting specs hashed to the same id."""


def intern_specs(spark: SparkSession, adset_docs: DataFrame, dictionary_path: str, staging_root: str) -> DataFrame:
    """Append targeting specs not yet in the stored dictionary; existing ids are never renumbered.

    Ids come from the spec content, so the dictionary only needs an anti join on the spec key. A new spec
    whose id is already taken by a different spec raises ``SpecCollision`` before anything is written.
    Returns the dictionary after the append.
    """
    specs = (
        with_targeting(valid_entity_docs(adset_docs, "adset").select("id", "seq", "json"))
        .groupBy("spec_key")
        .agg(
            F.first("targeting_spec_id").alias("spec_id"),
            F.first("clauses").cast("int").alias("clauses"),
            F.min("seq").alias("first_seq"),
        )
        .where(F.col("clauses") > 0)
    )
    stored = spark.read.parquet(dictionary_path) if table_exists(spark, dictionary_path) else None
    new = specs if stored is None else specs.join(stored.select("spec_key"), "spec_key", "left_anti")
    stage = f"{staging_root.rstrip('/')}/specs-{new_run_id()}"
    new.write.parquet(stage)
    staged = spark.read.parquet(stage)
    clashes = staged.groupBy("spec_id").count().where(F.col("count") > 1).select("spec_id")
    if stored is not None:
        clashes = clashes.unionByName(staged.join(stored.select("spec_id"), "spec_id", "left_semi").select("spec_id"))
    if not clashes.isEmpty():
        raise SpecCollision("two different targeting specs share an id")
    staged.write.mode("append").parquet(dictionary_path)
    return spark.read.parquet(dictionary_path)


def sync_entity_batch(spark: SparkSession, batch: DataFrame, table_path: str, dead_letter_path: str, staging_root: str) -> list:
    """Upsert one batch of polled entity documents into the stored entity table, keyed by (feed, id) and
    partitioned by feed, so a batch rewrites only the feeds it holds.

    The newest valid document per key replaces the stored one, and its content fingerprint is stored with
    it, so a later poll can be compared without re-reading old documents. Entities missing from the batch
    keep their row; nothing is deleted. Unparseable documents and documents without an id are appended to
    the dead letters.

    Returns, per feed, (feed, docs, inserted, replaced, unchanged): the batch's valid documents, and of its
    keys those new to the table, those whose newer document changes the stored content, and the rest.
    """
    batch = batch.persist()
    try:
        entity_dead_letters(batch).write.mode("append").parquet(dead_letter_path)
        parsed = parse_entity_docs(batch)
        latest = latest_per_key(parsed, ["feed", "id"], ["seq"]).where(F.col("valid"))
        rows = latest.select(
            "feed",
            "id",
            "seq",
            F.col("table_account_id").alias("account_id"),
            "snapshot",
            "fetched_at",
            "json",
            content_digest(F.col("json")).alias("fingerprint"),
        )
        stats = _change_stats(spark, parsed.where(F.col("valid")), rows, table_path)
        upsert_partitioned(spark, rows, table_path, ["feed", "id"], "seq", "feed", staging_root)
        return stats
    finally:
        batch.unpersist()


def _change_stats(spark: SparkSession, valid: DataFrame, rows: DataFrame, table_path: str) -> list:
    """Per feed of a batch, before it is upserted: valid documents, and keys inserted, replaced, unchanged."""
    if table_exists(spark, table_path):
        stored = spark.read.parquet(table_path).select(
            "feed", "id", F.col("fingerprint").alias("stored_fp"), F.col("seq").alias("stored_seq")
        )
        compared = rows.join(stored, ["feed", "id"], "left")
    else:
        compared = rows.withColumn("stored_fp", F.lit(None).cast("string")).withColumn(
            "stored_seq", F.lit(None).cast("bigint")
        )
    new = F.col("stored_seq").isNull()
    changed = ~new & (F.col("seq") > F.col("stored_seq")) & ~F.col("fingerprint").eqNullSafe(F.col("stored_fp"))
    keys = compared.groupBy("feed").agg(
        F.count_if(new).alias("inserted"),
        F.count_if(changed).alias("replaced"),
        F.count_if(~new & ~changed).alias("unchanged"),
    )
    docs = valid.groupBy("feed").agg(F.count_distinct("seq").alias("docs"))
    joined = docs.join(keys, "feed").orderBy("feed").collect()
    return [(r["feed"], r["docs"], r["inserted"], r["replaced"], r["unchanged"]) for r in joined]


POLL_SCHEMA = "snapshot int, feed string, docs bigint, inserted bigint, replaced bigint, unchanged bigint"


def backfill_entity_polls(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Upsert every poll of ``docs`` in snapshot order into the stored entity table under ``base``.

    Each poll is one batch, as when polls arrive one by one; the poll numbers (few) are listed on the
    driver. Returns one row per poll and feed with the counts ``sync_entity_batch`` reports.
    """
    table, letters, staging = (f"{base}/{n}" for n in ("entities", "dead_letters", "staging"))
    polls = sorted(r[0] for r in docs.select("snapshot").distinct().collect())
    out = []
    for snap in polls:
        for stats in sync_entity_batch(spark, docs.where(F.col("snapshot") == snap), table, letters, staging):
            out.append((snap, *stats))
    return spark.createDataFrame(out, POLL_SCHEMA)


def entity_upsert_batches(spark: SparkSession, root: str) -> DataFrame:
    """Upsert each poll of the landed entity documents into a stored entity table under the checkpoint
    folder; rows inserted, replaced and unchanged per poll and feed."""
    base = f"{checkpoint_root(spark)}/entity_upsert_batches/{new_run_id()}"
    return backfill_entity_polls(spark, read_table(spark, root, ENTITY_DOCS), base)
