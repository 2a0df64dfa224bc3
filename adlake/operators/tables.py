"""Writing derived tables: full replacement into versioned folders and a published pointer."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]


def write_version(df: DataFrame, base: str, name: str, run_id: str) -> str:
    """Write ``df`` in full to a new version folder of table ``name`` and return its path.

    Readers of earlier versions are never disturbed, so a failed write leaves no partial table behind.
    """
    path = f"{base.rstrip('/')}/{name}/run={run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def publish(spark: SparkSession, base: str, name: str, path: str) -> None:
    """Point table ``name`` at ``path``: one small pointer dataset per table, replaced in full."""
    pointer = f"{base.rstrip('/')}/_published/{name}"
    spark.createDataFrame([(name, path)], "view string, path string").coalesce(1).write.mode(
        "overwrite"
    ).parquet(pointer)


def published_path(spark: SparkSession, base: str, name: str) -> str | None:
    """Path table ``name`` currently points at, or None if never published."""
    pointer = f"{base.rstrip('/')}/_published/{name}"
    try:
        row = spark.read.parquet(pointer).select("path").first()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    return row["path"] if row else None


def read_published(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = published_path(spark, base, name)
    if path is None:
        raise FileNotFoundError(f"table {name} has not been published under {base}")
    return spark.read.parquet(path)


def row_count(spark: SparkSession, path: str) -> int:
    return spark.read.parquet(path).select(F.lit(1)).count()
