"""Spend, click and install reports over the current daily insight table.

All of these start from ``current_insights`` (one row per ad and day, newest figures) and aggregate with
hash aggregation, which combines map-side before the shuffle, so an account or code holding a large share
of the rows does not concentrate raw rows in one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.plans.insights import current_insights
from adlake.sources.landed import INSIGHT_DOCS, read_table


def spend_sum() -> Column:
    """Sum of spend with null spend as 0, as decimal(28,2)."""
    return F.sum(F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)"))).cast("decimal(28,2)")


def cost_per_install(spend: str = "spend", installs: str = "installs") -> Column:
    """Spend divided by installs as a double; null when there are no installs."""
    return F.when(F.col(installs) != 0, F.col(spend).cast("double") / F.col(installs))


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_insights(read_table(spark, root, INSIGHT_DOCS))


def spend_by_code_region_from(current: DataFrame) -> DataFrame:
    """Rows, spend, clicks, installs and cost per install by game code and region."""
    return (
        current.groupBy("code", "region")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            spend_sum().alias("spend"),
            F.sum("clicks").alias("clicks"),
            F.sum("installs").alias("installs"),
        )
        .withColumn("cpi", cost_per_install())
    )


def spend_by_code_region(spark: SparkSession, root: str) -> DataFrame:
    """Spend, clicks, installs and cost per install by game code and region of the current insights."""
    return spend_by_code_region_from(_current(spark, root))


def campaign_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Spend, impressions, clicks, installs and active ads per campaign and day."""
    return _current(spark, root).groupBy("campaign_id", "day").agg(
        F.count_distinct("id").alias("ads"),
        spend_sum().alias("spend"),
        F.sum(F.coalesce(F.col("impressions"), F.lit(0))).alias("impressions"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )


def cpi_by_demographic(spark: SparkSession, root: str) -> DataFrame:
    """Cost per install by gender and age band parsed from ad names."""
    return (
        _current(spark, root)
        .groupBy("gender", "age_min", "age_max")
        .agg(
            F.count_distinct("id").alias("ads"),
            spend_sum().alias("spend"),
            F.sum("installs").alias("installs"),
        )
        .withColumn("cpi", cost_per_install())
    )


def distinct_ads_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct ads with a current row per day (HyperLogLog++, 1% error)."""
    return _current(spark, root).groupBy("day").agg(
        F.approx_count_distinct("id", rsd=0.01).alias("ads_estimate")
    )


def per_ad_totals(current: DataFrame) -> DataFrame:
    """Spend (null as 0), installs and region per ad."""
    return current.groupBy("account_id", "id").agg(
        spend_sum().alias("spend"),
        F.sum("installs").alias("installs"),
    )


def cpi_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of per-ad cost per install, by region.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so no group is collected whole;
    an accuracy of 10000 bounds the rank error at 1/10000 of the group size.
    """
    cur = _current(spark, root)
    per_ad = cur.groupBy("id", "region").agg(
        spend_sum().alias("spend"),
        F.sum("installs").alias("installs"),
    )
    with_cpi = per_ad.where(F.col("installs") > 0).withColumn("cpi", cost_per_install())
    return with_cpi.groupBy("region").agg(
        F.count(F.lit(1)).alias("ads"),
        F.percentile_approx("cpi", 0.5, accuracy).alias("p50"),
        F.percentile_approx("cpi", 0.9, accuracy).alias("p90"),
    )


def heavy_spend_accounts_approx(spark: SparkSession, root: str, min_share: float = 0.05) -> DataFrame:
    """Accounts whose share of total spend is at least ``min_share``.

    Per-account spend is an exact distributed aggregate; the total is a scalar subquery over that
    result, so each row is divided by one value without any join.
    """
    cur = _current(spark, root)
    per_account = cur.groupBy("account_id").agg(spend_sum().cast("double").alias("spend_estimate"))
    total = per_account.agg(F.sum("spend_estimate")).scalar()
    return (
        per_account.withColumn("share", F.when(total > 0, F.col("spend_estimate") / total))
        .where(F.col("share") >= min_share)
        .select("account_id", "spend_estimate", "share")
    )


def top_ads_by_installs(spark: SparkSession, root: str, top: int = 10) -> DataFrame:
    """The ``top`` ads with the most installs in each account (ties: more spend, then lower id).

    The per-account ranking is a window with a rank filter, which Spark runs as a partial per-account
    limit before the shuffle, so only ``top`` rows per account and map task are exchanged.
    """
    totals = per_ad_totals(_current(spark, root))
    w = Window.partitionBy("account_id").orderBy(
        F.col("installs").desc(), F.col("spend").desc(), F.col("id").asc()
    )
    ranked = totals.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    return ranked.select("account_id", F.col("rank").cast("int").alias("rank"), "id", "installs", "spend")


def daily_account_spend(current: DataFrame) -> DataFrame:
    """Spend per (account_id, day), null spend as 0."""
    return current.groupBy("account_id", "day").agg(spend_sum().alias("spend"))


def spend_spikes(spark: SparkSession, root: str, factor: float = 3.0) -> DataFrame:
    """Account days whose spend exceeds ``factor`` times the average of the seven days before.

    The baseline is a range window over day numbers (seven calendar days before, missing days as 0),
    partitioned by account over the already aggregated account-day rows.
    """
    daily = daily_account_spend(_current(spark, root)).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("account_id").orderBy("dn").rangeBetween(-7, -1)
    week = F.coalesce(F.sum("spend").over(w), F.lit(0))
    with_base = daily.withColumns({"week": week, "baseline": week.cast("double") / F.lit(7.0)})
    # Compared as decimals: seven times the day against the week, so equal values are never a spike.
    return with_base.where(
        (F.col("week") > 0) & (F.col("spend") * F.lit(7) > F.lit(Decimal(str(factor))) * F.col("week"))
    ).select("account_id", "day", "spend", "baseline", (F.col("spend").cast("double") / F.col("baseline")).alias("ratio"))


def rolling_ad_spend(spark: SparkSession, root: str) -> DataFrame:
    """Seven-day trailing spend, installs and row count for each ad on each day it has figures."""
    cur = _current(spark, root).withColumn("dn", F.unix_date("day"))
    w = Window.partitionBy("id").orderBy("dn").rangeBetween(-6, 0)
    spend = F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)"))
    return cur.select(
        "id",
        "day",
        F.count(F.lit(1)).over(w).cast("int").alias("days_7d"),
        F.sum(spend).over(w).cast("decimal(28,2)").alias("spend_7d"),
        F.sum("installs").over(w).alias("installs_7d"),
    )
