"""Insert-or-replace upserts into partitioned Parquet tables.

The newest rows of a batch are staged in the shared checkpoint folder and merged with the existing rows of
the partitions they touch (days of the insight table, feeds of the entity table); the newest version per key
wins. The merged rows are written over exactly the touched partitions (dynamic partition overwrite), so
untouched partitions are never rewritten. A pointer names the staged copy while the table is overwritten:
if that is interrupted, the next upsert of the table finishes it first. A table's first batch isn't written
twice: where the store can rename a folder in one step, the staged copy becomes the table. Re-applying a batch,
or applying batches in any split, gives the same table because the highest ``order_col`` always wins. An empty
batch changes nothing.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.latest import latest_per_key
from adlake.operators.tables import new_run_id


# Stores that rename a folder in one step; object stores copy its files one by one.
RENAMED_AT_ONCE = {"file", "hdfs"}


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a table at ``path``; only a missing path means no, any other failure is raised."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return False
        raise


def _delete(spark: SparkSession, folder: str) -> None:
    """Delete a folder of this run, in whatever store Spark can write to."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def _become_table(spark: SparkSession, stage: str, table_path: str) -> bool:
    """Make a staged copy the whole table by renaming it, where that is one step that happens or doesn't."""
    source, target = (spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path) for path in (stage, table_path))
    store = source.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if store.getUri().getScheme() not in RENAMED_AT_ONCE:
        return False
    store.mkdirs(target.getParent())
    return store.rename(source, target)


def _apply_staged(spark: SparkSession, stage: str, table_path: str, part_col: str) -> None:
    (
        spark.read.parquet(stage)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(part_col)
        .parquet(table_path)
    )


def _stage(rows: DataFrame, keys: Sequence[str], order_col: str, part_col: str, staging_root: str) -> str:
    """Write the newest of ``rows`` per key to a new folder and return its path.

    A task writes a file for every partition value it holds. Rebalancing by that column gives each value few
    tasks, and lets Spark split a large one and join small ones by their measured sizes."""
    stage = f"{staging_root.rstrip('/')}/upsert-stage-{new_run_id()}"
    latest_per_key(rows, keys, [order_col]).hint("rebalance", part_col).write.partitionBy(part_col).parquet(stage)
    return stage


def _point(spark: SparkSession, pointer: str, stage: str | None) -> None:
    """Name the staged copy that is being applied. Losing the pointer while it is replaced does no harm: the
    table is complete both before an overwrite starts and after it ends."""
    spark.createDataFrame([(stage,)], "stage string").coalesce(1).write.mode("overwrite").parquet(pointer)


def finish_interrupted(spark: SparkSession, pointer: str, table_path: str, part_col: str) -> None:
    """Apply the staged copy of an upsert that stopped while it overwrote the table."""
    stage = spark.read.parquet(pointer).first() if table_exists(spark, pointer) else None
    if stage and stage["stage"]:
        _apply_staged(spark, stage["stage"], table_path, part_col)
        _point(spark, pointer, None)


def upsert_partitioned(
    spark: SparkSession,
    batch: DataFrame,
    table_path: str,
    keys: Sequence[str],
    order_col: str,
    part_col: str,
    staging_root: str,
) -> int:
    """Merge ``batch`` into the table at ``table_path`` partitioned by ``part_col``; return the number of
    partitions rewritten. The partition column must be part of the key (or a function of it), so a key's
    versions always share a partition; its distinct values (days, feeds) are few and listed on the driver."""
    pointer = f"{staging_root.rstrip('/')}/applying-{hashlib.sha256(table_path.encode()).hexdigest()[:16]}"
    finish_interrupted(spark, pointer, table_path, part_col)
    # Staging derives the batch once, whatever its size; the touched partitions are then known from the files.
    stages = [_stage(batch, keys, order_col, part_col, staging_root)]
    staged = spark.read.schema(batch.schema).parquet(stages[0])
    touched = [r[0] for r in staged.select(part_col).distinct().collect()]
    stored = bool(touched) and table_exists(spark, table_path)
    if stored:
        existing = spark.read.parquet(table_path).where(F.col(part_col).isin(touched))
        if not existing.isEmpty():
            merged = existing.unionByName(staged.select(*existing.columns))
            stages.append(_stage(merged, keys, order_col, part_col, staging_root))
    if touched and (stored or not _become_table(spark, stages[-1], table_path)):
        _point(spark, pointer, stages[-1])
        _apply_staged(spark, stages[-1], table_path, part_col)
        _point(spark, pointer, None)
    for stage in stages:
        _delete(spark, stage)
    return len(touched)
