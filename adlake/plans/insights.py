"""Daily ad metrics ("insights").

Each landed document in ``insight_docs`` holds one ad's figures for one day as returned by one report.
The same (ad, day) comes back in later reports with newer figures, so the current metrics table keeps
the valid document with the highest ``seq`` per (ad, day): the result of applying the documents as
insert-or-replace upserts in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.actions import (
    ACTIONS_SCHEMA,
    LINK_CLICK,
    MOBILE_APP_INSTALL,
    action_map,
    first_action_value,
    map_count,
)
from adlake.functions.adnames import AD_NAME_FIELDS, ad_name_parts
from adlake.functions.dates import day_timestamp, lookback_start, strict_day, utc_date
from adlake.functions.jsondoc import is_json_object, key_text, non_empty, parse_doc
from adlake.operators.latest import latest_per_key, spread_by_key
from adlake.sources.landed import INSIGHT_DOCS, read_table

KEY_SCHEMA = "ad_id variant, date_start string"
NAMES_SCHEMA = "ad_name string, adset_id string, campaign_id string, account_id string"
FIGURES_SCHEMA = f"spend string, impressions string, actions {ACTIONS_SCHEMA}"
INSIGHT_SCHEMA = f"ad_id variant, {NAMES_SCHEMA}, date_start string, {FIGURES_SCHEMA}"


def insight_names(doc: Column) -> list[Column]:
    return [doc[name].alias(name) for name in ("ad_name", "adset_id", "campaign_id", "account_id")]


def insight_figures(doc: Column) -> list[Column]:
    return [doc["spend"].alias("spend_text"), doc["impressions"].alias("impressions_text"), doc["actions"].alias("actions")]


def parse_insight_docs(
    docs: DataFrame, to_day: Callable[[Column], Column] = strict_day, keys_only: bool = False
) -> DataFrame:
    """Typed view of landed insight documents, one row per input row. ``to_day`` reads the day of a date text;
    ``keys_only`` leaves out names and figures.

    ``table_account_id`` is the landing column, ``account_id`` the document's own value. ``valid`` is true
    for a loadable document; it depends only on the (id, day) key, so invalid rows never share a key with
    valid ones. ``reason`` is null for a valid document, else why it cannot be loaded: 'unparseable',
    'no_key' (missing or empty ad id) or 'bad_date' (date_start is not a real yyyy-MM-dd date).

    The document is parsed once into a struct column and the fields are read from that column, so each
    document is tokenized once. Jobs filter on ``valid`` after their dedup or aggregation rather than
    right here: a filter next to the parse would be pushed below it and parse the text a second time.
    """
    parsed = docs.select(
        "seq",
        "report_id",
        F.col("account_id").alias("table_account_id"),
        "fetched_at",
        "json",
        parse_doc(F.col("json"), KEY_SCHEMA if keys_only else INSIGHT_SCHEMA).alias("_d"),
    )
    d = F.col("_d")
    fields = parsed.select(
        "seq",
        "report_id",
        "table_account_id",
        "fetched_at",
        "json",
        key_text(d["ad_id"]).alias("id"),
        d.isNotNull().alias("is_object"),
        *([] if keys_only else insight_names(d)),
        d["date_start"].alias("date_text"),
        to_day(d["date_start"]).alias("day"),
        *([] if keys_only else insight_figures(d)),
    )
    valid = non_empty(F.col("id")) & F.col("day").isNotNull()
    reason = (
        F.when(valid, F.lit(None).cast("string"))
        .when(~F.col("is_object"), F.lit("unparseable"))
        .when(~non_empty(F.col("id")), F.lit("no_key"))
        .otherwise(F.lit("bad_date"))
    )
    return fields.withColumn("valid", valid).withColumn("reason", reason).drop("is_object")


def valid_insight_docs(docs: DataFrame) -> DataFrame:
    """Loadable insight documents, one row per distinct seq (rows with equal seq are copies)."""
    return parse_insight_docs(docs).dropDuplicates(["seq"]).where(F.col("valid"))


def latest_valid_insights(
    docs: DataFrame, to_day: Callable[[Column], Column] = strict_day, with_text: bool = False
) -> DataFrame:
    """Newest valid document per (ad id, day), still undecoded beyond the parsed fields.

    ``with_text`` is for jobs that return the document's text too. The text holds all names and figures,
    so these are parsed from the chosen documents afterwards instead of being shuffled beside it.
    """
    parsed = parse_insight_docs(docs, to_day, keys_only=with_text)
    # Documents that are dropped below get a key of their own, so that they don't all meet in one task.
    id_or_seq = F.when(F.col("valid"), F.col("id")).otherwise(F.col("seq").cast("string"))
    keyed = parsed.withColumns({"id": id_or_seq, "day": F.when(F.col("valid"), F.col("day"))})
    latest = latest_per_key(spread_by_key(keyed, docs.count(), ["id", "day"]), ["id", "day"], ["seq"]).where(F.col("valid"))
    if with_text:
        d = F.col("_d")
        rest = parse_doc(F.col("json"), f"{NAMES_SCHEMA}, {FIGURES_SCHEMA}")
        latest = latest.withColumn("_d", rest).select("*", *insight_names(d), *insight_figures(d)).drop("_d")
    return latest


def with_metrics(rows: DataFrame) -> DataFrame:
    """Add name parts, action map, spend, impressions, clicks and installs to parsed insight rows."""
    parts = ad_name_parts(F.col("ad_name"))
    action = action_map(F.col("actions"))
    return (
        rows.withColumn("_parts", parts)
        .withColumn("action", action)
        .select(
            "*",
            *[F.col("_parts")[f].alias(f) for f in AD_NAME_FIELDS],
            F.col("spend_text").try_cast("decimal(18,2)").alias("spend"),
            F.col("impressions_text").try_cast("bigint").alias("impressions"),
            map_count(F.col("action"), LINK_CLICK).alias("clicks"),
            map_count(F.col("action"), MOBILE_APP_INSTALL).alias("installs"),
        )
        .drop("_parts")
    )


def current_insights(
    docs: DataFrame, to_day: Callable[[Column], Column] = strict_day, with_text: bool = False
) -> DataFrame:
    """Current insight rows, one per (ad, day), with every derived column downstream jobs use.

    The newest valid document per (ad id, day) is chosen before the action map and name parts are
    computed, so superseded versions are never fully decoded. For ``with_text`` see ``latest_valid_insights``.
    """
    return with_metrics(latest_valid_insights(docs, to_day, with_text)).withColumn("date_start", day_timestamp(F.col("day")))


LOAD_COLUMNS = [
    "id",
    "date_start",
    "account_id",
    *AD_NAME_FIELDS,
    "action",
    "spend",
    "impressions",
    "clicks",
    "installs",
    "json",
]


def load_daily_insights_from(docs: DataFrame) -> DataFrame:
    """The ad-by-day metrics table that upserting ``docs`` in ``seq`` order leaves."""
    return current_insights(docs, with_text=True).select(*LOAD_COLUMNS)


def load_daily_insights(spark: SparkSession, root: str) -> DataFrame:
    """Normalize landed daily insight documents into the current ad-by-day metrics table."""
    return load_daily_insights_from(read_table(spark, root, INSIGHT_DOCS))


def insight_action_maps(spark: SparkSession, root: str) -> DataFrame:
    """Per parseable insight document: action type -> count (last occurrence wins), plus the first
    link-click and first install values."""
    d = parse_doc(F.col("json"), f"actions {ACTIONS_SCHEMA}")
    docs = read_table(spark, root, INSIGHT_DOCS).select("seq", "json")
    objects = docs.where(is_json_object(F.col("json"))).select("seq", d["actions"].alias("actions"))
    return objects.dropDuplicates(["seq"]).select(
        "seq",
        action_map(F.col("actions")).alias("actions"),
        first_action_value(F.col("actions"), LINK_CLICK).alias("click"),
        first_action_value(F.col("actions"), MOBILE_APP_INSTALL).alias("install"),
    )


def ad_name_parts_table(spark: SparkSession, root: str) -> DataFrame:
    """Name parts of every distinct ad name seen in parseable insight documents."""
    d = parse_doc(F.col("json"), "ad_name string")
    names = (
        read_table(spark, root, INSIGHT_DOCS)
        .select(d["ad_name"].alias("ad_name"))
        .where(F.col("ad_name").isNotNull())
        .distinct()
    )
    parts = ad_name_parts(F.col("ad_name"))
    return names.select("ad_name", *[parts[f].alias(f) for f in AD_NAME_FIELDS])


def insight_dead_letters(docs: DataFrame) -> DataFrame:
    """Insight documents that cannot be loaded: (source, seq, reason, fetched_at), one per seq."""
    bad = parse_insight_docs(docs).where(F.col("reason").isNotNull())
    return bad.select(F.lit(INSIGHT_DOCS).alias("source"), "seq", "reason", "fetched_at").dropDuplicates(
        ["seq"]
    )


def insight_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Data quality counts of landed insight documents per landing account."""
    raw = read_table(spark, root, INSIGHT_DOCS)
    parsed = parse_insight_docs(raw)
    # Rows with equal seq are copies: count once per seq, and keep how many copies there were.
    per_seq = parsed.groupBy("seq").agg(
        F.first("table_account_id").alias("account_id"),
        F.first("reason", ignorenulls=False).alias("reason"),
        F.first("id").alias("id"),
        F.first("day").alias("day"),
        F.first("ad_name").alias("ad_name"),
        F.first("spend_text").alias("spend_text"),
        F.count(F.lit(1)).alias("copies"),
    )
    valid = F.col("reason").isNull()
    code = ad_name_parts(F.col("ad_name"))["code"]
    counts = per_seq.groupBy("account_id").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("reason") == "unparseable").alias("unparseable"),
        F.count_if(F.col("reason") == "no_key").alias("no_ad_id"),
        F.count_if(F.col("reason") == "bad_date").alias("bad_date"),
        F.count_if(valid).alias("valid"),
        F.count_if(valid & code.isNull()).alias("unparsed_name"),
        F.count_if(valid & F.col("spend_text").try_cast("decimal(18,2)").isNull()).alias("no_spend"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_rows"),
    )
    # Every valid (ad, day) has one current row, owned by the account of its highest seq; the other
    # valid rows are superseded. Per-key aggregates combine map-side, so a key restated many times
    # never gathers its rows in one task.
    current = current_owners(per_seq.where(valid), "account_id").groupBy("account_id").agg(
        F.count(F.lit(1)).alias("current")
    )
    return counts.join(current, "account_id", "left").select(
        "account_id",
        "total",
        "unparseable",
        "no_ad_id",
        "bad_date",
        "valid",
        "unparsed_name",
        "no_spend",
        (F.col("valid") - F.coalesce(F.col("current"), F.lit(0))).alias("superseded"),
        "repeated_rows",
    )


def current_owners(valid_rows: DataFrame, owner: str) -> DataFrame:
    """For each (id, day) of valid per-seq rows, the ``owner`` value of its highest-seq row."""
    return valid_rows.groupBy("id", "day").agg(F.max_by(owner, "seq").alias(owner))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per landing account: valid documents, how many landed more than seven days after their day,
    the worst delay in days and the late share."""
    valid = valid_insight_docs(read_table(spark, root, INSIGHT_DOCS))
    delay = F.datediff(utc_date(F.col("fetched_at")), F.col("day"))
    rows = valid.select(F.col("table_account_id").alias("account_id"), delay.alias("delay_days"))
    return (
        rows.groupBy("account_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("delay_days") > 7).alias("late_rows"),
            F.max("delay_days").cast("int").alias("max_delay_days"),
        )
        .withColumn("late_share", F.col("late_rows") / F.col("rows"))
    )


def restatement_deltas(spark: SparkSession, root: str) -> DataFrame:
    """For each (ad, day) delivered more than once: versions, first and last spend and installs."""
    valid = valid_insight_docs(read_table(spark, root, INSIGHT_DOCS))
    rows = valid.select(
        "id",
        "day",
        "seq",
        F.col("spend_text").try_cast("decimal(18,2)").alias("spend"),
        map_count(action_map(F.col("actions")), MOBILE_APP_INSTALL).alias("installs"),
    )
    agg = rows.groupBy("id", "day").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min_by(F.struct("spend", "installs"), "seq").alias("first"),
        F.max_by(F.struct("spend", "installs"), "seq").alias("last"),
    )
    return agg.where(F.col("versions") >= 2).select(
        "id",
        "day",
        "versions",
        F.col("first.spend").alias("first_spend"),
        F.col("last.spend").alias("last_spend"),
        (F.col("last.spend") - F.col("first.spend")).cast("decimal(19,2)").alias("spend_change"),
        F.col("first.installs").alias("first_installs"),
        F.col("last.installs").alias("last_installs"),
    )


def report_load_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per report: documents received, valid ones, distinct ad days and how many are current."""
    parsed = parse_insight_docs(read_table(spark, root, INSIGHT_DOCS))
    per_seq = parsed.dropDuplicates(["seq"])
    is_valid = F.col("reason").isNull()
    counts = per_seq.groupBy("report_id").agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(is_valid).alias("valid"),
        F.count_distinct(F.when(is_valid, F.struct("id", "day"))).alias("ad_days"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    # An ad day is current for the report of its highest-seq valid document.
    current = current_owners(per_seq.where(is_valid), "report_id").groupBy("report_id").agg(
        F.count(F.lit(1)).alias("current")
    )
    return counts.join(current, "report_id", "left").select(
        "report_id",
        "received",
        "valid",
        "ad_days",
        F.coalesce(F.col("current"), F.lit(0).cast("bigint")).alias("current"),
        "first_fetched_at",
        "last_fetched_at",
    )


def lookback_days_from(docs: DataFrame, as_of: str, mode: str) -> DataFrame:
    """Current insight rows whose day lies in the reload window ending at ``as_of`` (inclusive)."""
    end = F.to_date(F.lit(as_of))
    start = lookback_start(end, mode)
    cur = current_insights(docs)
    return cur.where(F.col("day").between(start, end)).select("id", "day", "account_id", "spend")


def lookback_days(spark: SparkSession, root: str, as_of: str = "2024-03-31", mode: str = "monthly") -> DataFrame:
    """Days a daily or monthly reload covers as of a date, with their current insight rows."""
    return lookback_days_from(read_table(spark, root, INSIGHT_DOCS), as_of, mode)
