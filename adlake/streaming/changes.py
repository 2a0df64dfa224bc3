"""Streaming change detection over polled entity documents.

A document is emitted as 'insert' when its (feed, id) is new and as 'update' when its content differs from
the previous document; A, B, A emits all three and A, A emits one. A plain ``dropDuplicates`` would not do:
it forgets order and would drop the return to A.

Emitted changes are stored with their fingerprint. A document that isn't emitted equals the one before, so an
entity's last stored change always has the content of its last document: the stored changes are all that a
micro-batch, or a restart, needs to know of earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.jsondoc import content_digest
from adlake.operators.upsert import table_exists
from adlake.plans.entities import valid_entity_docs
from adlake.sources.landed import ENTITY_DOCS
from adlake.streaming.common import job_folder, landed_stream, run_available_now


def fingerprinted(docs: DataFrame) -> DataFrame:
    """Valid entity documents with the fingerprint of their content."""
    return valid_entity_docs(docs).select(
        "seq", "feed", "id", "snapshot", content_digest(F.col("json")).alias("fingerprint")
    )


def changes_of_batch(rows: DataFrame, batch_id: int) -> DataFrame:
    """Changes among the documents of one batch; ``rows`` are these documents and the changes of earlier batches."""
    in_order = Window.partitionBy("feed", "id").orderBy("batch_id", "snapshot", "seq")
    before = F.lag("fingerprint").over(in_order)
    change = F.when(before.isNull(), "insert").when(before != F.col("fingerprint"), "update")
    compared = rows.select("batch_id", "seq", "feed", "id", "snapshot", change.alias("change"), "fingerprint")
    return compared.where((F.col("batch_id") == batch_id) & F.col("change").isNotNull()).drop("batch_id")


def stream_changes_into(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    # Not "changes" and "checkpoint": these belong to an earlier version, whose checkpoints can't be resumed.
    out = f"{base}/change_log"

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("batch_id", F.lit(batch_id))
        if table_exists(spark, out):
            rows = rows.unionByName(spark.read.parquet(out).where(F.col("batch_id") < batch_id).select(*rows.columns))
        # One folder per micro-batch, replaced if the batch is replayed after a failure.
        changes_of_batch(rows, batch_id).write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    stream = fingerprinted(landed_stream(spark, root, ENTITY_DOCS, max_files_per_trigger))
    run_available_now(stream, f"{base}/change_log_checkpoint", write)
    return spark.read.parquet(out).select("seq", "feed", "id", "change")


def stream_changes(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: emit only inserts and real content changes of polled entities."""
    return stream_changes_into(spark, root, job_folder(spark, "stream_changes", root))
