"""Streaming live state of report jobs from their event log.

A streaming aggregation keeps, per report, the earliest time of each event kind (repeats and
out-of-order events do not change it). Each micro-batch stores only the reports that it changed; the live
table is the newest state of every report, without written ones and with failed ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.latest import latest_per_key
from adlake.plans.reports import report_states
from adlake.sources.landed import REPORT_EVENTS
from adlake.streaming.common import job_folder, landed_stream, read_result, run_available_now

LIVE_COLUMNS = ["report_id", "account_id", "status", "submitted_at", "ready_at", "failed_at", "error"]
UPDATE_COLUMNS = (
    "report_id string, account_id string, status string, submitted_at timestamp, ready_at timestamp, "
    "failed_at timestamp, error string, written_at timestamp, batch_id int"
)


def with_status(states: DataFrame) -> DataFrame:
    status = (
        F.when(F.col("failed_at").isNotNull(), F.lit("failed"))
        .when(F.col("ready_at").isNotNull(), F.lit("fetching"))
        .otherwise(F.lit("submitted"))
    )
    return states.withColumn("status", status)


def stream_report_state_into(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    updates = f"{base}/updates"
    states = report_states(landed_stream(spark, root, REPORT_EVENTS, max_files_per_trigger))

    def store(batch: DataFrame, batch_id: int) -> None:
        # One folder per micro-batch, replaced if the batch is replayed after a failure.
        with_status(batch).select(*LIVE_COLUMNS, "written_at").write.mode("overwrite").parquet(f"{updates}/batch_id={batch_id}")

    run_available_now(states, f"{base}/checkpoint", store, output_mode="update")
    newest = latest_per_key(read_result(spark, updates, UPDATE_COLUMNS), ["report_id"], ["batch_id"])
    return newest.where(F.col("written_at").isNull()).select(*LIVE_COLUMNS)


def stream_report_state(spark: SparkSession, root: str) -> DataFrame:
    """Streaming: live state of every unfinished report job."""
    return stream_report_state_into(spark, root, job_folder(spark, "stream_report_state", root))
