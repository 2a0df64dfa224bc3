"""Stream sources and run helpers."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

from adlake.operators.upsert import table_exists
from adlake.session import checkpoint_root
from adlake.sources.landed import table_path


def job_folder(spark: SparkSession, job: str, root: str) -> str:
    """The folder of ``job`` over the landed tables in ``root``: the same at every call, so that the job
    resumes where it stopped. Landed tables only grow by new files."""
    return f"{checkpoint_root(spark)}/{job}/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def landed_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream over a landed table: a folder of Parquet files, or a single Parquet file.

    A single file is matched through a glob that can only match its own name, since the file source
    expects a folder or a pattern.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    if os.path.isfile(path):
        folder, base = os.path.split(path)
        path = f"{folder}/[{base[0]}]{base[1:]}"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def run_available_now(stream: DataFrame, checkpoint: str, foreach_batch, output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop; progress is kept in ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(foreach_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def read_result(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stream's output table at ``path`` with columns ``schema``; empty when no batch wrote rows
    (for example when every landed document was invalid)."""
    empty = spark.createDataFrame([], schema)
    if table_exists(spark, path):
        return spark.read.parquet(path).select(*empty.columns)
    return empty
