"""Running daily-insight reports: submit the planned reports, then fetch each completed report once.

The steps around a report's life, each with a stored result so a retried step never repeats remote work:

* ``submit_planned_reports`` starts one remote report per planned (account, chunk), stores every row's
  outcome (report id or error) in the submissions table, and appends a 'submitted' event per started
  report to the job log. A failed submission is one 'failed' row in the submissions table and loses no
  other report id.
* ``fetch_completed_reports`` takes completions matched to known jobs (``match_completions``), drops the
  reports already written, and pages through each remaining report's rows once. The fetched rows are
  stored in the landing table in the shape of ``insight_docs``, ready for ``load_insight_batch``, which
  records the report as written after its rows are stored.

The API is reached through an injected transport factory, as in ``adlake.sources.api``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.shipping import ship_by_value
from adlake.operators.tables import new_run_id
from adlake.operators.upsert import table_exists
from adlake.plans.entities import bare_account
from adlake.sources.api import DEFAULT_PAGE_LIMIT, submit_reports
from adlake.sources.pager import page_through

ship_by_value(__name__)


def job_events(
    df: DataFrame,
    event: Column,
    range_from: Column | None = None,
    range_to: Column | None = None,
    chunk_from: Column | None = None,
    chunk_to: Column | None = None,
    error: Column | None = None,
) -> DataFrame:
    """Rows of the job log (the ``report_events`` layout) from ``df``'s report_id and account_id."""
    null_date = F.lit(None).cast("date")
    return df.select(
        F.col("report_id").cast("string").alias("report_id"),
        bare_account(F.col("account_id")).alias("account_id"),
        (range_from if range_from is not None else null_date).alias("range_from"),
        (range_to if range_to is not None else null_date).alias("range_to"),
        (chunk_from if chunk_from is not None else null_date).alias("chunk_from"),
        (chunk_to if chunk_to is not None else null_date).alias("chunk_to"),
        event.alias("event"),
        F.current_timestamp().alias("ts"),
        (error if error is not None else F.lit(None).cast("string")).alias("error"),
    )


def submit_planned_reports(
    spark: SparkSession, plan: DataFrame, transport_factory, submissions_path: str, job_events_path: str
) -> DataFrame:
    """Submit one report per row of ``plan`` (``plan_insight_reports`` output) and record the outcomes.

    The submission results are written once to a new folder of the submissions table before anything
    reads them again, so no later action starts a report a second time. Returns the stored submissions
    (one row per plan row with status 'submitted' or 'failed').
    """
    path = f"{submissions_path.rstrip('/')}/run={new_run_id()}"
    submit_reports(plan, transport_factory).write.mode("errorifexists").parquet(path)
    stored = spark.read.parquet(path)
    ranges = plan.select("account_id", "chunk_from", "range_from", "range_to")
    started = stored.where(F.col("status") == "submitted").join(ranges, ["account_id", "chunk_from"], "left")
    job_events(
        started, F.lit("submitted"), F.col("range_from"), F.col("range_to"), F.col("chunk_from"), F.col("chunk_to")
    ).write.mode("append").parquet(job_events_path)
    return stored


FETCH_SCHEMA = "report_id string, account_id string, call int, pos int, json string, error string"


# A completed report's rows are read in up to six attempts, waiting 5 s after the first failure and
# 30 s after each later one.
REPORT_FETCH_ATTEMPTS = 6
REPORT_FETCH_WAITS = (5.0, 30.0)


def fetch_report_rows(
    reports: DataFrame,
    transport_factory,
    page_limit: int = DEFAULT_PAGE_LIMIT,
    attempts: int = REPORT_FETCH_ATTEMPTS,
    waits: tuple[float, float] = REPORT_FETCH_WAITS,
) -> DataFrame:
    """Page through the rows of each report in ``reports`` (report_id, account_id).

    A report whose paging fails is read again from its first page, up to ``attempts`` times, waiting
    ``waits[0]`` seconds after the first failure and ``waits[1]`` after each later one. One row per
    fetched element; a report that still fails gives one row with its last error and no elements, so
    it can be fetched again later.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import time

        transport = transport_factory()
        for pdf in batches:
            out = []
            for report_id, account_id in zip(pdf["report_id"], pdf["account_id"]):
                for attempt in range(attempts):
                    result = page_through(transport, f"{report_id}/insights", {}, page_limit)
                    if result.error is None:
                        break
                    if attempt + 1 < attempts:
                        time.sleep(waits[0] if attempt == 0 else waits[1])
                if result.error is not None:
                    out.append((report_id, account_id, None, None, None, result.error))
                    continue
                for call, _limit, pos, item in result.rows:
                    out.append((report_id, account_id, call, pos, item, None))
            yield pd.DataFrame(out, columns=["report_id", "account_id", "call", "pos", "json", "error"])

    return reports.select("report_id", "account_id").mapInPandas(fetch, FETCH_SCHEMA)


def fetch_completed_reports(
    spark: SparkSession,
    matched: DataFrame,
    transport_factory,
    landing_path: str,
    fetches_path: str,
    attempts: int = REPORT_FETCH_ATTEMPTS,
    waits: tuple[float, float] = REPORT_FETCH_WAITS,
) -> DataFrame:
    """Fetch the rows of every matched, not yet written report once and land them as insight documents.

    ``matched`` has ``match_completions`` columns. Each report id is fetched at most once per call; the
    raw fetch result is stored in a new folder under ``fetches_path``/fetched before use, so reading it again
    repeats no request. Landed rows get ``seq`` values above every ``seq`` already in the landing table
    (unique, in no particular order within the batch) and are appended there. Returns the landed rows.
    """
    todo = matched.where(~F.col("already_written")).select("report_id", "account_id").dropDuplicates(["report_id"])
    run_id = new_run_id()
    path = f"{fetches_path.rstrip('/')}/fetched/run={run_id}"
    fetch_report_rows(todo, transport_factory, attempts=attempts, waits=waits).write.mode("errorifexists").parquet(path)
    fetched = spark.read.parquet(path).where(F.col("error").isNull() & F.col("json").isNotNull())
    start = 0
    if table_exists(spark, landing_path):
        start = spark.read.parquet(landing_path).agg(F.max("seq")).first()[0] or 0
    landed = fetched.select(
        (F.lit(start + 1) + F.monotonically_increasing_id()).alias("seq"),
        "report_id",
        bare_account(F.col("account_id")).alias("account_id"),
        F.current_timestamp().alias("fetched_at"),
        "json",
    )
    run = f"{fetches_path.rstrip('/')}/landed/run={run_id}"
    landed.write.mode("errorifexists").parquet(run)
    rows = spark.read.parquet(run)
    rows.write.mode("append").parquet(landing_path)
    return rows
