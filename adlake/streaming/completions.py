"""Streaming completion webhooks: validated payloads become distinct completed report ids.

Rejected payloads go to dead letters. Payloads arrive in ``received_at`` order, so a report id's first
delivery is its earliest: each micro-batch keeps the earliest delivery per id in the batch, drops ids that
earlier batches stored, and writes the rest into its own folder of the result table. A report id appears
there once however many deliveries repeat it, each batch writes only its new ids, and the checkpoint
makes a restart resume after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.upsert import table_exists
from adlake.plans.reports import announced_completions, validate_notifications_from
from adlake.sources.landed import NOTIFICATIONS
from adlake.streaming.common import job_folder, landed_stream, run_available_now


def stream_completions_into(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table = f"{base}/completed"
    letters = f"{base}/dead_letters"
    raw = landed_stream(spark, root, NOTIFICATIONS, max_files_per_trigger)
    validated = validate_notifications_from(raw)

    def reject(batch: DataFrame, batch_id: int) -> None:
        bad = batch.where(~F.col("accepted")).select(
            F.lit(NOTIFICATIONS).alias("source"), F.col("delivery_id").alias("seq"), "reason", F.col("received_at").alias("fetched_at")
        )
        bad.write.mode("overwrite").parquet(f"{letters}/batch_id={batch_id}")

    run_available_now(validated, f"{base}/checkpoint_rejects", reject)

    announced = announced_completions(validated)

    def append_new(batch: DataFrame, batch_id: int) -> None:
        # Each report's earliest delivery in this batch, minus ids stored by earlier batches. Only the
        # stored id column is read and only this batch's new ids are written, into the batch's own
        # folder, so a replayed batch replaces its folder instead of adding rows twice.
        firsts = batch.groupBy("report_id").agg(F.min("received_at").alias("first_received_at"))
        if table_exists(spark, table):
            seen = spark.read.parquet(table).where(F.col("batch_id") != batch_id).select("report_id")
            firsts = firsts.join(seen, "report_id", "left_anti")
        firsts.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    run_available_now(announced, f"{base}/checkpoint", append_new)
    return spark.read.parquet(table).select("report_id", "first_received_at")


def stream_completions(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: distinct completed report ids from arriving webhook payloads, once each."""
    return stream_completions_into(spark, root, job_folder(spark, "stream_completions", root))
