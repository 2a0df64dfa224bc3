"""Shared storage for intermediate tables and binary files.

Everything an executor writes goes under ``spark.checkpoint.dir``, the folder that the driver and all
executors share. Binary files are opened by URI, so the folder may be a mounted path or an object store.
A task attempt writes files under names of its own and reports them in its output rows; only files named
in the stored rows belong to a data set, so a lost executor or a repeated attempt leaves no half-written
member behind.
"""

from __future__ import annotations

import uuid

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.session import checkpoint_root


def new_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder for one run of the operator ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def bound_batches(spark: SparkSession) -> None:
    """Limit what is handed to a Python worker at once by size, as rows that hold whole texts differ so much."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the written table: cuts the lineage, survives lost executors."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, path: str, rows: int = 1_000_000) -> DataFrame:
    """``table``, of narrow rows, written to ``path`` for a join with far wider rows: broadcast if it turns out
    to have at most ``rows`` rows, so that the wide rows stay where they are, and joined by a shuffle if not."""
    written = stored(table, path)
    return F.broadcast(written) if written.count() <= rows else written


def attempt_file(folder: str, suffix: str) -> str:
    """A file name under ``folder`` that no other task attempt uses."""
    return f"{folder}/{uuid.uuid4().hex}{suffix}"


def open_output(uri: str):
    """A binary stream that writes the file at ``uri``."""
    files, path = fs.FileSystem.from_uri(uri)
    if isinstance(files, fs.LocalFileSystem):
        files.create_dir(path.rpartition("/")[0], recursive=True)
    return files.open_output_stream(path, compression=None)


def open_input(uri: str):
    """A seekable binary file for reading ``uri``."""
    files, path = fs.FileSystem.from_uri(uri)
    return files.open_input_file(path)


ship_by_value(__name__)
