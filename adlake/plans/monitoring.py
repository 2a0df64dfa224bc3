"""Checks that a team runs on live ads and on what the API sends.

Which ads spend without installs, how ad sets keep to the budget that was in force on each day, how ads wear
out after their launch, and which fields the landed documents have.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.jsondoc import key_text, non_empty, parse_doc
from adlake.operators.latest import spread_by_key
from adlake.plans.entities import current_feed
from adlake.plans.hourly import collect_hourly_spend_from, parse_hourly_docs
from adlake.plans.insights import current_insights
from adlake.plans.rollups import cost_per_install, spend_sum
from adlake.sources.landed import ENTITY_DOCS, HOURLY_DOCS, INSIGHT_DOCS, read_table

MICROS_PER_DAY = 86_400_000_000


def _total(column: str) -> Column:
    return F.sum(F.coalesce(F.col(column), F.lit(0)))


def pause_candidates(
    spark: SparkSession, root: str, as_of: str | None = None, min_spend: Decimal = Decimal("10.00")
) -> DataFrame:
    """Running ads that spent ``min_spend`` or more on ``as_of`` and the day before without an install.

    ``as_of`` is by default the latest day with hourly figures. Ads whose current document says that they
    aren't active are left out; ads without a document or status stay.
    """
    docs = read_table(spark, root, HOURLY_DOCS)
    if as_of is None:
        last = parse_hourly_docs(docs).agg(F.max(F.when(F.col("valid"), F.to_date("time")))).scalar()
    else:
        last = F.lit(as_of).cast("date")
    # Older documents are dropped here, by the one field that tells: a filter on the hourly rows would be moved into
    # the scan and parse each document anew for every field of its condition.
    both_days = last.cast("string"), F.date_sub(last, 1).cast("string")
    recent = docs.where(parse_doc(F.col("json"), "date_start string")["date_start"].isin(*both_days))
    totals = (
        collect_hourly_spend_from(recent)
        .groupBy("ad_id")
        .agg(
            F.max_by("account_id", "time").alias("account_id"),
            spend_sum().alias("spend"),
            _total("click").alias("clicks"),
            _total("install").alias("installs"),
            F.count("*").alias("hours"),
            F.max("time").alias("last_time"),
        )
        .where((F.col("spend") >= F.lit(min_spend)) & (F.col("installs") == 0))
    )
    status = parse_doc(F.col("json"), "effective_status string")["effective_status"]
    stopped = current_feed(read_table(spark, root, ENTITY_DOCS), "ad").where(status != "ACTIVE")
    # Neither id is ever null. A plain comparison would check that again in the scan, with parses of its own.
    return totals.join(stopped, F.col("ad_id").eqNullSafe(F.col("id")), "left_anti").drop("installs")


def launch_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Spend, installs and cost per install by the month that ads were launched in and the week since then.

    Rows are shuffled by ad once: first day, weeks and sums per ad all come from that partitioning.
    """
    launch = F.min("day").over(Window.partitionBy("id"))
    rows = current_insights(read_table(spark, root, INSIGHT_DOCS)).withColumn("launch", launch)
    per_ad = rows.groupBy(
        "id",
        F.trunc("launch", "month").alias("launch_month"),
        F.floor(F.date_diff("day", "launch") / 7).cast("int").alias("week"),
    ).agg(spend_sum().alias("spend"), _total("clicks").alias("clicks"), _total("installs").alias("installs"))
    weeks = per_ad.groupBy("launch_month", "week").agg(
        F.count("*").alias("active_ads"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )
    # Every ad is active in its week 0.
    launched = F.max(F.when(F.col("week") == 0, F.col("active_ads"))).over(Window.partitionBy("launch_month"))
    return weeks.select(
        "launch_month", "week", launched.alias("launched"), "active_ads", "spend", "clicks", "installs", cost_per_install().alias("cpi")
    )


def budget_pacing(spark: SparkSession, root: str) -> DataFrame:
    """Spend of every ad set and day against the status and daily budget in force at the end of that day.

    Days and document versions of an ad set are put in one order of time, and each day looks back at the
    newest version before it; no version is paired with more than the days it is read by.
    """
    spent = (
        current_insights(read_table(spark, root, INSIGHT_DOCS))
        .where(non_empty(F.col("adset_id")))
        .groupBy("adset_id", "day")
        .agg(spend_sum().alias("spend"))
    )
    ad_sets = read_table(spark, root, ENTITY_DOCS).where("feed = 'adset'")
    parsed = ad_sets.select("seq", "fetched_at", parse_doc(F.col("json"), "id variant, status string, daily_budget string").alias("doc"))
    hundredths = F.when(F.col("doc.daily_budget").rlike(r"\A[0-9]+\z"), F.col("doc.daily_budget").try_cast("decimal(16,0)"))
    versions = parsed.where(non_empty(key_text(F.col("doc.id")))).select(
        key_text(F.col("doc.id")).alias("adset_id"),
        F.unix_micros("fetched_at").alias("at"),
        F.struct("seq", "doc.status", (hundredths / 100).cast("decimal(18,2)").alias("budget")).alias("version"),
    )
    ends = spent.withColumn("at", (F.unix_date("day").cast("long") + 1) * MICROS_PER_DAY)
    # A version fetched at the very end of a day isn't before it: days, without a version, come first.
    so_far = Window.partitionBy("adset_id").orderBy("at", F.col("version").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    in_force = ends.unionByName(versions, allowMissingColumns=True).withColumn("in_force", F.max("version").over(so_far))
    budget = F.col("in_force.budget")
    return in_force.where(F.col("day").isNotNull()).select(
        "adset_id",
        "day",
        "spend",
        "in_force.status",
        "in_force.budget",
        F.when(budget != 0, F.col("spend").cast("double") / budget.cast("double")).alias("used"),
    )


def document_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level fields of all landed documents by source: how many documents have each, its JSON types, and
    when it was first and last seen.

    A document is reduced to its shape, the names and types of its fields. Documents share few shapes, so
    they are counted by shape before any field becomes a row of its own.
    """
    sources = {ENTITY_DOCS: F.col("feed"), INSIGHT_DOCS: F.lit("insight"), HOURLY_DOCS: F.lit("hourly")}
    shapes = None
    for table, source in sources.items():
        docs = read_table(spark, root, table)
        shaped = docs.select(source.alias("source"), "seq", "fetched_at", _shape(F.col("json")).alias("shape"))
        counted = (
            spread_by_key(shaped, docs.count(), ["seq"])
            .dropDuplicates(["seq"])
            .where("shape is not null")
            .groupBy("source", "shape")
            .agg(F.count("*").alias("n"), F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last"))
        )
        shapes = counted if shapes is None else shapes.unionAll(counted)
    in_source = F.sum("n").over(Window.partitionBy("source"))
    fields = shapes.withColumn("in_source", in_source).select("source", "n", "first", "last", "in_source", F.inline("shape"))
    return fields.groupBy("source", "field").agg(
        F.sum("n").alias("documents"),
        (F.max("in_source") - F.sum("n")).alias("missing"),
        F.array_sort(F.collect_set("type")).alias("types"),
        F.min("first").alias("first_seen"),
        F.max("last").alias("last_seen"),
    )


def _shape(text: Column) -> Column:
    """Sorted (field, type) pairs of a JSON object; null for anything else."""
    fields = F.map_entries(F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>"))

    def described(field: Column) -> Column:
        kind = F.regexp_extract(F.schema_of_variant(field["value"]), "^[A-Z]+", 0)
        named = F.when(kind == "VOID", "null").when(kind.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(kind))
        return F.struct(field["key"].alias("field"), named.otherwise("number").alias("type"))

    return F.array_sort(F.transform(fields, described))
