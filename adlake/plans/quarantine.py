"""A quarantine of everything that couldn't be loaded, judged again when the rules change.

Letters are rejected documents, rejected completion notices, and accounts whose requests failed. They are stored with all
that is needed to load them later. After a change of the rules only stored letters are judged again, never what was loaded
before. Those that pass are upserted into their tables and marked, so that no later retry takes them up; the others keep
their newest reason. Tables are written before the marks, and upserts can be repeated, so a retry may stop at any point.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.dates import rolled_day, strict_day
from adlake.operators.tables import new_run_id, publish, read_published, write_version
from adlake.operators.upsert import table_exists, upsert_partitioned
from adlake.plans.entities import judged_entity_docs
from adlake.plans.hourly import collect_hourly_spend_from, parse_hourly_docs
from adlake.plans.insights import LOAD_COLUMNS, current_insights, parse_insight_docs
from adlake.plans.reports import DEFAULT_ALLOWED_APPS, announced_completions, validate_notifications_from
from adlake.session import checkpoint_root
from adlake.sources.landed import API_REPLIES, ENTITY_DOCS, HOURLY_DOCS, INSIGHT_DOCS, NOTIFICATIONS, read_table
from adlake.sources.replies import complete_batches_from


@dataclass(frozen=True)
class Rules:
    """What may differ from one judgement to the next."""

    allowed_apps: tuple[str, ...] = DEFAULT_ALLOWED_APPS
    to_day: Callable[[Column], Column] = strict_day


# A third app, and days that run on into the next month.
RELAXED = Rules((*DEFAULT_ALLOWED_APPS, "770000000000009"), rolled_day)

# What a letter needs to be judged and loaded again; null where its source has no such column.
KEPT = {
    "seq": "bigint",
    "account_id": "string",
    "report_id": "string",
    "feed": "string",
    "snapshot": "int",
    "fetched_at": "timestamp",
    "json": "string",
}
LETTER_COLUMNS = ["source", "key", "reason", "new_reason", "day", "current"]


def _letters(source: str, key: Column, rows: DataFrame, **columns: Column) -> DataFrame:
    """``rows`` with a reason in the columns of the quarantine."""
    have = {name: F.col(name) for name in (*KEPT, "day") if name in rows.columns} | columns
    kept = (have.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in (KEPT | {"day": "date", "id": "string"}).items())
    return rows.select(F.lit(source).alias("source"), key.cast("string").alias("key"), "reason", *kept)


def judge(tables: Mapping[str, DataFrame], rules: Rules) -> DataFrame:
    """All documents and notices of the landed ``tables``, with the reason why one can't be loaded, null if it can."""
    insight = parse_insight_docs(tables[INSIGHT_DOCS], rules.to_day)
    notices = validate_notifications_from(tables[NOTIFICATIONS], rules.allowed_apps)
    landing_account = F.col("table_account_id")
    judged = [
        _letters(INSIGHT_DOCS, F.col("seq"), insight, account_id=landing_account, id=F.col("id")),
        _letters(ENTITY_DOCS, F.col("seq"), judged_entity_docs(tables[ENTITY_DOCS]), account_id=landing_account),
        _letters(HOURLY_DOCS, F.col("seq"), parse_hourly_docs(tables[HOURLY_DOCS], rules.to_day)),
        _letters(
            NOTIFICATIONS, F.col("delivery_id"), notices, seq=F.col("delivery_id"), fetched_at=F.col("received_at"), json=F.col("body")
        ),
    ]
    return reduce(DataFrame.unionAll, judged)


def collect_letters(spark: SparkSession, tables: Mapping[str, DataFrame], base: str, rules: Rules = Rules()) -> None:
    """Store whatever of the landed ``tables`` can't be loaded in the quarantine under ``base``, once each."""
    rejected = judge(tables, rules).where(F.col("reason").isNotNull())
    _, failed = complete_batches_from(tables[API_REPLIES])
    batches = _letters(API_REPLIES, F.concat_ws("/", "account_id", "feed"), failed)
    letters = rejected.unionAll(batches).dropDuplicates(["source", "key"]).withColumn("new_reason", F.col("reason"))
    publish(spark, base, "quarantine", write_version(letters, base, "quarantine", new_run_id()))


def landed_again(letters: DataFrame) -> dict[str, DataFrame]:
    """Stored letters as the landed tables that they came from."""
    tables = {name: letters.where(F.col("source") == name).select(*KEPT) for name in (INSIGHT_DOCS, ENTITY_DOCS, HOURLY_DOCS, NOTIFICATIONS)}
    notice = {"seq": "delivery_id", "fetched_at": "received_at", "json": "body"}
    return tables | {NOTIFICATIONS: tables[NOTIFICATIONS].withColumnsRenamed(notice)}


def load_tables(spark: SparkSession, tables: Mapping[str, DataFrame], base: str, rules: Rules) -> None:
    """Upsert what passes ``rules`` into the daily and hourly figures and the announced reports under ``base``."""
    daily = current_insights(tables[INSIGHT_DOCS], rules.to_day).select(*LOAD_COLUMNS, "seq", "day")
    hourly = collect_hourly_spend_from(tables[HOURLY_DOCS], True, rules.to_day).withColumn("day", F.to_date("time"))
    announced = announced_completions(validate_notifications_from(tables[NOTIFICATIONS], rules.allowed_apps))
    announced = announced.withColumn("day", F.to_date("received_at"))
    for name, rows, keys, order in (
        ("daily", daily, ["id", "day"], "seq"),
        ("hourly", hourly, ["ad_id", "time"], "seq"),
        ("announced", announced, ["delivery_id", "report_id"], "received_at"),
    ):
        upsert_partitioned(spark, rows, f"{base}/{name}", keys, order, "day", f"{base}/staging")


def retry(spark: SparkSession, base: str, rules: Rules) -> None:
    """Judge the letters under ``base`` that haven't passed yet by ``rules``, and load those that do."""
    letters = read_published(spark, base, "quarantine")
    waiting = letters.where(F.col("new_reason").isNotNull())
    again = landed_again(waiting)
    load_tables(spark, again, base, rules)
    verdicts = judge(again, rules).select("source", "key", F.col("reason").alias("new_reason"), "day", "id")
    judged = waiting.where(F.col("source") != API_REPLIES).drop("new_reason", "day", "id").join(verdicts, ["source", "key"])
    # Failed requests have nothing to judge: they wait for another poll.
    kept = letters.where(F.col("new_reason").isNull() | (F.col("source") == API_REPLIES))
    publish(spark, base, "quarantine", write_version(kept.unionByName(judged), base, "quarantine", new_run_id()))


def letter_states(spark: SparkSession, base: str) -> DataFrame:
    """All letters with their first and newest reason; for loaded ones the day, and for daily figures whether they are current."""
    letters = read_published(spark, base, "quarantine")
    passed = F.col("new_reason").isNull()
    if table_exists(spark, f"{base}/daily"):
        newest = spark.read.parquet(f"{base}/daily").select("id", F.col("day").cast("date").alias("day"), F.col("seq").alias("newest"))
        letters = letters.join(newest, ["id", "day"], "left")
    else:
        letters = letters.withColumn("newest", F.lit(None).cast("bigint"))
    current = F.when(passed & (F.col("source") == INSIGHT_DOCS), F.col("newest").eqNullSafe(F.col("seq")))
    return letters.withColumns({"day": F.when(passed, F.col("day")), "current": current}).select(*LETTER_COLUMNS)


def retry_dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """Load the landed tables, quarantine the rest, and retry it after a third app and days that run on are allowed."""
    tables = {name: read_table(spark, root, name) for name in (INSIGHT_DOCS, ENTITY_DOCS, HOURLY_DOCS, NOTIFICATIONS, API_REPLIES)}
    base = f"{checkpoint_root(spark)}/quarantine/{new_run_id()}"
    load_tables(spark, tables, base, Rules())
    collect_letters(spark, tables, base)
    retry(spark, base, RELAXED)
    return letter_states(spark, base)
