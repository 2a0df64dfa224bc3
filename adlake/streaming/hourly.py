"""Streaming hourly spend: the latest poll of each (ad, hour) replaces earlier ones, however late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.upsert import upsert_partitioned
from adlake.plans.hourly import collect_hourly_spend_from, hourly_dead_letters
from adlake.sources.landed import HOURLY_DOCS
from adlake.streaming.common import job_folder, landed_stream, read_result, run_available_now

HOURLY_COLUMNS = "ad_id string, time timestamp_ntz, spend decimal(18,2), install bigint, click bigint"


def stream_hourly_spend_into(spark: SparkSession, root: str, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    table = f"{base}/hourly"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        hourly_dead_letters(batch).write.mode("overwrite").parquet(f"{base}/dead_letters/batch_id={batch_id}")
        latest = collect_hourly_spend_from(batch, keep_seq=True).withColumn("day", F.to_date("time"))
        upsert_partitioned(spark, latest, table, ["ad_id", "time"], "seq", "day", f"{base}/staging")
        batch.unpersist()

    run_available_now(landed_stream(spark, root, HOURLY_DOCS, max_files_per_trigger), f"{base}/checkpoint", apply)
    return read_result(spark, table, HOURLY_COLUMNS)


def stream_hourly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Streaming table of the latest hourly spend figures per ad and hour."""
    return stream_hourly_spend_into(spark, root, job_folder(spark, "stream_hourly_spend", root))
