"""Hourly spend per ad, polled during the day.

Each poll returns the day so far by advertiser-local hour; a later poll of the same (ad, hour) carries
grown figures and replaces the earlier one.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.actions import ACTIONS_SCHEMA, LINK_CLICK, MOBILE_APP_INSTALL, first_action_value
from adlake.functions.dates import hour_of_label, hour_timestamp, strict_day
from adlake.functions.jsondoc import is_json_object, key_text, non_empty, parse_doc
from adlake.operators.latest import latest_per_key
from adlake.plans.insights import current_insights
from adlake.sources.landed import HOURLY_DOCS, INSIGHT_DOCS, read_table

HOUR_FIELD = "hourly_stats_aggregated_by_advertiser_time_zone"

HOURLY_SCHEMA = (
    f"ad_id variant, ad_name string, account_id string, spend string, date_start string, "
    f"{HOUR_FIELD} string, actions {ACTIONS_SCHEMA}"
)

# Top-level fields an hourly request asks for, plus the breakdown fields every reply carries.
REQUESTED_HOURLY_FIELDS = [
    "account_id",
    "account_name",
    "actions",
    "ad_id",
    "ad_name",
    "adset_id",
    "campaign_id",
    "spend",
    "date_start",
    "date_stop",
    HOUR_FIELD,
]


def parse_hourly_docs(docs: DataFrame, to_day: Callable[[Column], Column] = strict_day) -> DataFrame:
    """Typed hourly rows with ``reason`` null when valid, else 'unparseable', 'no_key', 'bad_date' or
    'bad_hour'."""
    parsed = docs.select("seq", "fetched_at", "json", parse_doc(F.col("json"), HOURLY_SCHEMA).alias("_d"))
    d = F.col("_d")
    day = to_day(d["date_start"])
    rows = parsed.select(
        "seq",
        "fetched_at",
        "json",
        key_text(d["ad_id"]).alias("ad_id"),
        d.isNotNull().alias("_is_object"),
        d["ad_name"].alias("ad_name"),
        d["account_id"].alias("account_id"),
        d["spend"].try_cast("decimal(18,2)").alias("spend"),
        d["actions"].alias("actions"),
        day.alias("day"),
        hour_of_label(d[HOUR_FIELD]).alias("_secs"),
        hour_timestamp(day, d[HOUR_FIELD]).alias("time"),
    )
    reason = (
        F.when(non_empty(F.col("ad_id")) & F.col("day").isNotNull() & F.col("_secs").isNotNull(), F.lit(None).cast("string"))
        .when(~F.col("_is_object"), F.lit("unparseable"))
        .when(~non_empty(F.col("ad_id")), F.lit("no_key"))
        .when(F.col("day").isNull(), F.lit("bad_date"))
        .otherwise(F.lit("bad_hour"))
    )
    # Valid exactly when the (ad_id, time) key is complete, so validity can be checked after a dedup.
    valid = non_empty(F.col("ad_id")) & F.col("time").isNotNull()
    return rows.withColumn("reason", reason).withColumn("valid", valid).drop("_secs", "_is_object")


def hourly_dead_letters(docs: DataFrame) -> DataFrame:
    bad = parse_hourly_docs(docs).where(F.col("reason").isNotNull())
    return bad.select(F.lit(HOURLY_DOCS).alias("source"), "seq", "reason", "fetched_at")


def collect_hourly_spend_from(
    docs: DataFrame, keep_seq: bool = False, to_day: Callable[[Column], Column] = strict_day
) -> DataFrame:
    """Latest valid figures per (ad, hour); ``keep_seq`` adds the winning document's seq."""
    latest = latest_per_key(parse_hourly_docs(docs, to_day), ["ad_id", "time"], ["seq"]).where(F.col("valid"))
    return latest.select(
        *(["seq"] if keep_seq else []),
        "ad_id",
        "time",
        "account_id",
        "ad_name",
        "spend",
        first_action_value(F.col("actions"), MOBILE_APP_INSTALL).alias("install"),
        first_action_value(F.col("actions"), LINK_CLICK).alias("click"),
    )


def collect_hourly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Typed hourly spend, install and click figures per ad and advertiser-local hour (last poll wins)."""
    return collect_hourly_spend_from(read_table(spark, root, HOURLY_DOCS))


def hourly_spend_profile(spark: SparkSession, root: str) -> DataFrame:
    """Spend, installs and clicks by account and hour of day from the latest hourly figures."""
    rows = collect_hourly_spend(spark, root)
    return rows.groupBy("account_id", F.hour("time").alias("hour")).agg(
        F.sum(F.coalesce("spend", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("spend"),
        F.sum(F.coalesce("install", F.lit(0))).alias("installs"),
        F.sum(F.coalesce("click", F.lit(0))).alias("clicks"),
        F.count_distinct("ad_id").alias("ads"),
        F.count_distinct(F.to_date("time")).alias("days"),
    )


def project_hourly_fields(spark: SparkSession, root: str) -> DataFrame:
    """Keep only the requested top-level fields of each hourly document."""
    docs = read_table(spark, root, HOURLY_DOCS).where(is_json_object(F.col("json")))
    # Variant values keep their JSON type and nesting.
    fields = F.from_json("json", "map<string, variant>")
    kept = docs.select("seq", F.map_filter(fields, lambda k, _: k.isin(REQUESTED_HOURLY_FIELDS)).alias("kept"))
    return kept.select(
        "seq", F.array_sort(F.array_distinct(F.map_keys("kept"))).alias("kept_keys"), F.to_json("kept").alias("json")
    )


def hourly_daily_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Summed hourly spend per ad and day against the daily insight spend (full outer match)."""
    hourly = collect_hourly_spend(spark, root).groupBy("ad_id", F.to_date("time").alias("day")).agg(
        F.sum(F.coalesce("spend", F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)").alias("hourly_spend"),
        F.count(F.lit(1)).alias("hours"),
    )
    daily = current_insights(read_table(spark, root, INSIGHT_DOCS)).select(
        F.col("id").alias("ad_id"), "day", F.col("spend").alias("daily_spend")
    )
    j = hourly.join(daily, ["ad_id", "day"], "full_outer")
    return j.select(
        "ad_id",
        "day",
        F.coalesce("hours", F.lit(0)).alias("hours"),
        "hourly_spend",
        "daily_spend",
        (F.col("hourly_spend") - F.col("daily_spend")).cast("decimal(29,2)").alias("difference"),
    )
