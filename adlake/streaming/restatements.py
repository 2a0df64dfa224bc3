"""Streaming load of insight documents: late and restated rows replace older figures of the same
(ad, day). No watermark is set on the insight day, since that would drop late corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.upsert import upsert_partitioned
from adlake.plans.insights import LOAD_COLUMNS, current_insights, insight_dead_letters
from adlake.sources.landed import INSIGHT_DOCS
from adlake.streaming.common import job_folder, landed_stream, read_result, run_available_now

RESTATED_COLUMNS = "id string, date_start timestamp_ntz, spend decimal(18,2), clicks bigint, installs bigint, seq bigint"


def load_insight_stream(spark: SparkSession, docs_stream: DataFrame, base: str) -> str:
    """Run the streaming insight load into ``base``; returns the insight table path.

    Each micro-batch dead-letters invalid documents and upserts its newest rows per (ad, day) into the
    day-partitioned insight table. It is read once for each step and never kept as a whole, as the first one
    holds all that has landed so far.
    """
    table = f"{base}/insights"
    letters = f"{base}/dead_letters"

    def apply(batch: DataFrame, batch_id: int) -> None:
        insight_dead_letters(batch).withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(
            f"{letters}/batch_id={batch_id}"
        )
        rows = current_insights(batch).select(*LOAD_COLUMNS, "seq", "day")
        upsert_partitioned(spark, rows, table, ["id", "day"], "seq", "day", f"{base}/staging")

    run_available_now(docs_stream, f"{base}/checkpoint", apply)
    return table


def stream_restatements_into(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table = load_insight_stream(spark, landed_stream(spark, root, INSIGHT_DOCS, max_files_per_trigger), base)
    return read_result(spark, table, RESTATED_COLUMNS)


def stream_restatements(spark: SparkSession, root: str) -> DataFrame:
    """Streaming load of the insight table where restated rows replace older figures."""
    return stream_restatements_into(spark, root, job_folder(spark, "stream_restatements", root))
