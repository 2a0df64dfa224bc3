"""Relational tables that hold a JSON document column, through Spark's JDBC source.

JSON documents travel as text. A json/jsonb column reads as a string; writing text into such a column
on PostgreSQL needs ``stringtype=unspecified`` on the connection, so the server casts the bound text
instead of rejecting it. Large tables are read in parallel by splitting a numeric, date or timestamp
column into ``Split.partitions`` ranges, and filters on the result are pushed into the remote query.

``replicate_tables`` copies tables from several source databases into one target, incrementally: each
run reads only rows changed after the last copy time recorded for that source and table, appends them
to the target, and records the new copy time in a copy log. A run that fails before the log is written
is repeated in full by the next run, so rows may be appended twice but none are skipped; readers keep
the newest row per key (``latest_per_key``).
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.tables import new_run_id
from adlake.operators.upsert import table_exists
from adlake.session import checkpoint_root


@dataclass
class Database:
    """Where a database is and how to log in; ``options`` are passed to the JDBC source as they are."""

    name: str
    url: str
    options: dict = field(default_factory=dict)


@dataclass
class Split:
    """Parallel read of a table: ``column`` split into ``partitions`` ranges between the bounds."""

    column: str
    lower: str
    upper: str
    partitions: int


def read_options(db: Database, table: str, split: Split | None = None, fetch_size: int = 10000) -> dict:
    """Options of a JDBC read of ``table`` (a table name or a parenthesised query)."""
    opts = {"url": db.url, "dbtable": table, "fetchsize": str(fetch_size), **db.options}
    if split is not None:
        opts.update(
            partitionColumn=split.column,
            lowerBound=split.lower,
            upperBound=split.upper,
            numPartitions=str(split.partitions),
        )
    return opts


def write_options(db: Database, table: str, batch_size: int = 1000) -> dict:
    """Options of a JDBC write to ``table``; JSON text binds to json/jsonb columns on PostgreSQL."""
    opts = {"url": db.url, "dbtable": table, "batchsize": str(batch_size), **db.options}
    if db.url.startswith("jdbc:postgresql:"):
        opts.setdefault("stringtype", "unspecified")
    return opts


def read_json_table(
    spark: SparkSession, db: Database, table: str, json_columns: Sequence[str] = (), split: Split | None = None
) -> DataFrame:
    """Read ``table``; the columns in ``json_columns`` are returned as JSON text."""
    df = spark.read.format("jdbc").options(**read_options(db, table, split)).load()
    return df.select(*[F.col(c).cast("string").alias(c) if c in json_columns else F.col(c) for c in df.columns])


def write_json_table(df: DataFrame, db: Database, table: str, mode: str = "append", partitions: int | None = None) -> None:
    """Write ``df`` to ``table``; ``partitions`` caps the number of concurrent connections."""
    if partitions is not None:
        df = df.coalesce(partitions)
    df.write.format("jdbc").options(**write_options(db, table)).mode(mode).save()


COPY_LOG_SCHEMA = "source string, table string, run_id string, rows bigint, copied_until timestamp"


def last_copy_times(spark: SparkSession, copy_log_path: str) -> dict:
    """(source, table) -> latest copy time recorded in the copy log."""
    if not table_exists(spark, copy_log_path):
        return {}
    log = spark.read.parquet(copy_log_path).groupBy("source", "table").agg(F.max("copied_until").alias("t"))
    return {(r["source"], r["table"]): r["t"] for r in log.collect()}


def replicate_tables(
    spark: SparkSession,
    sources: Sequence[Database],
    target: Database,
    tables: Sequence[str],
    time_column: str,
    copy_log_path: str,
    json_columns: Sequence[str] = (),
    read: Callable[[SparkSession, Database, str], DataFrame] | None = None,
    write: Callable[[DataFrame, Database, str], None] | None = None,
) -> DataFrame:
    """Copy each table of every source into ``target``, only rows with ``time_column`` after the last copy.

    ``read`` and ``write`` default to the JDBC functions above. For each (source, table) the time filter is
    pushed into the source query, the changed rows are staged once under the checkpoint folder (so the
    source is read once), appended to the target, and then one copy-log row records how many rows were
    copied and the newest ``time_column`` value seen (the previous copy time when nothing changed).
    Returns the copy-log rows of this run.
    """
    read = read or (lambda s, db, t: read_json_table(s, db, t, json_columns))
    write = write or (lambda df, db, t: write_json_table(df, db, t))
    since = last_copy_times(spark, copy_log_path)
    run_id = new_run_id()
    logged = []
    for db in sources:
        for table in tables:
            rows = read(spark, db, table)
            last = since.get((db.name, table))
            if last is not None:
                rows = rows.where(F.col(time_column) > F.lit(last))
            stage = f"{checkpoint_root(spark)}/replicate/run={run_id}/source={db.name}/table={table}"
            rows.write.parquet(stage)
            staged = spark.read.parquet(stage)
            stats = staged.agg(F.count(F.lit(1)).alias("n"), F.max(F.col(time_column).cast("timestamp")).alias("t")).first()
            if stats["n"]:
                write(staged, target, table)
            logged.append((db.name, table, run_id, int(stats["n"]), stats["t"] if stats["t"] is not None else last))
    log = spark.createDataFrame(logged, COPY_LOG_SCHEMA)
    log.write.mode("append").parquet(copy_log_path)
    return spark.read.parquet(copy_log_path).where(F.col("run_id") == run_id)
