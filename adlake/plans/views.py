"""Derived report tables that join the current insights to the current entities.

The insight table is the large side. Entity tables (ad sets, ads, creatives, campaigns, accounts) are
joined with plain equi-joins: adaptive execution broadcasts a side when its measured runtime size is
below the broadcast threshold and otherwise runs a sort-merge join, splitting skewed partitions (for
example one account holding a large share of the insights).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.operators.tables import new_run_id, publish, published_path, read_published, row_count, write_version
from adlake.plans import entities
from adlake.plans.insights import current_insights
from adlake.plans.rollups import cost_per_install, spend_sum
from adlake.session import checkpoint_root
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, INSIGHT_DOCS, read_table


class Inputs:
    """The landed tables a derived table reads, loaded lazily from one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    @property
    def insight_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, INSIGHT_DOCS)

    @property
    def entity_docs(self) -> DataFrame:
        return read_table(self.spark, self.root, ENTITY_DOCS)

    @property
    def business(self) -> DataFrame:
        return read_table(self.spark, self.root, BUSINESS_ACCOUNTS)


def performance_rows(
    current: DataFrame, campaigns: DataFrame, ad_sets: DataFrame, ads: DataFrame, creatives: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Current insight rows widened with campaign, ad set, ad, creative and account attributes.

    Ads and their creatives are joined on the entity side, so the insight rows meet one ad table keyed by ad id instead
    of being joined again through each row's creative id.
    """
    campaign_names = campaigns.select(F.col("id").alias("c_id"), F.col("name").alias("campaign_name"))
    links = creatives.select(F.col("id").alias("cr_id"), F.col("code").alias("link_code"), "channel")
    ad_dim = ads.select(F.col("id").alias("a_id"), "creative_id").join(links, F.col("creative_id") == F.col("cr_id"), "left")
    owners = accounts.select(F.col("id").alias("acc_id"), F.col("name").alias("account_name"), "corp")
    return (
        current.join(campaign_names, F.col("campaign_id") == F.col("c_id"), "left")
        .join(ad_sets.select(F.col("id").alias("s_id"), "package"), F.col("adset_id") == F.col("s_id"), "left")
        .join(ad_dim, F.col("id") == F.col("a_id"), "left")
        .join(owners, F.concat(F.lit("act_"), F.col("account_id")) == F.col("acc_id"), "left")
    )


AD_PERFORMANCE_COLUMNS = [
    "id",
    "day",
    "account_id",
    "account_name",
    "corp",
    "campaign_id",
    "campaign_name",
    "adset_id",
    "package",
    "creative_id",
    "channel",
    "code",
    "region",
    "spend",
    "clicks",
    "installs",
]


def ad_performance_from(inp: Inputs) -> DataFrame:
    docs = inp.entity_docs
    rows = performance_rows(
        current_insights(inp.insight_docs),
        entities.sync_campaigns_from(docs),
        entities.current_ad_sets(docs),
        entities.sync_ads_from(docs),
        entities.sync_creatives_from(docs),
        entities.sync_accounts_from(docs, inp.business),
    )
    return rows.select(*AD_PERFORMANCE_COLUMNS)


def ad_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily insight rows widened with ad set, campaign, creative and account attributes."""
    return ad_performance_from(Inputs(spark, root))


def creative_channel_performance(spark: SparkSession, root: str) -> DataFrame:
    """Spend, installs and cost per install by tracking-link game code and channel of the ad's creative.

    Insight rows are summed per ad before the ad and creative lookups, so the joins see one row per ad
    instead of one per ad and day, and each ad is counted once without a distinct.
    """
    inp = Inputs(spark, root)
    docs = inp.entity_docs
    per_ad = current_insights(inp.insight_docs).groupBy("id").agg(
        spend_sum().alias("spend"),
        F.sum("installs").alias("installs"),
    )
    ads = entities.sync_ads_from(docs).select(F.col("id").alias("a_id"), "creative_id")
    creatives = entities.sync_creatives_from(docs).select(
        F.col("id").alias("cr_id"), F.col("code").alias("link_code"), "channel"
    )
    rows = per_ad.join(ads, F.col("id") == F.col("a_id"), "left").join(
        creatives, F.col("creative_id") == F.col("cr_id"), "left"
    )
    return (
        rows.groupBy("link_code", "channel")
        .agg(
            F.count(F.lit(1)).alias("ads"),
            F.sum("spend").cast("decimal(28,2)").alias("spend"),
            F.sum("installs").alias("installs"),
        )
        .withColumn("cpi", cost_per_install())
    )


def spec_performance(current: DataFrame, ad_sets: DataFrame) -> DataFrame:
    """Insight metrics per targeting spec of the insight's ad set, as two aggregations and no join.

    Current ad sets contribute (adset_id, spec_id) rows and insight rows their metrics under their own
    adset_id; grouping the union by adset_id attaches each ad set's spec to its summed metrics, with
    partial aggregation before the shuffle, so neither a busy ad set nor the large group of rows without
    a spec gathers raw rows in one task. A second aggregation by spec gives the report. Each ad set row
    is distinct after the first step, so counting ad sets needs no distinct.
    """
    cur = current.select(
        "adset_id",
        F.lit(None).cast("bigint").alias("spec_id"),
        F.lit(False).alias("is_adset"),
        F.lit(1).alias("rows"),
        F.coalesce(F.col("spend"), F.lit(0).cast("decimal(18,2)")).alias("spend"),
        "clicks",
        "installs",
    )
    adsets = ad_sets.select(
        F.col("id").alias("adset_id"),
        F.col("targeting_spec_id").alias("spec_id"),
        F.lit(True).alias("is_adset"),
        F.lit(0).alias("rows"),
        F.lit(None).cast("decimal(18,2)").alias("spend"),
        F.lit(None).cast("bigint").alias("clicks"),
        F.lit(None).cast("bigint").alias("installs"),
    )
    per_adset = cur.unionByName(adsets).groupBy("adset_id").agg(
        F.max("spec_id").alias("spec_id"),
        F.max("is_adset").alias("is_adset"),
        F.sum("rows").alias("rows"),
        F.sum("spend").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )
    has_rows = F.col("rows") > 0
    per_spec = per_adset.groupBy("spec_id").agg(
        F.min(F.when(F.col("is_adset"), F.col("adset_id"))).alias("first_adset_id"),
        F.count(F.when(has_rows, F.col("adset_id"))).alias("ad_sets"),
        F.sum("rows").alias("rows"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )
    return (
        per_spec.where(F.col("rows") > 0)
        .withColumn("first_adset_id", F.when(F.col("spec_id").isNotNull(), F.col("first_adset_id")))
        .withColumn("cpi", cost_per_install())
        .select("first_adset_id", "spec_id", "ad_sets", "spend", "clicks", "installs", "cpi")
    )


def targeting_performance_from(inp: Inputs) -> DataFrame:
    return spec_performance(current_insights(inp.insight_docs), entities.current_ad_sets(inp.entity_docs))


def targeting_performance(spark: SparkSession, root: str) -> DataFrame:
    """Spend, clicks, installs and cost per install for each distinct targeting spec."""
    return targeting_performance_from(Inputs(spark, root))


def applications_from(inp: Inputs) -> DataFrame:
    cur = entities.current_ad_sets(inp.entity_docs)
    return (
        cur.where(F.col("application_id").isNotNull() | F.col("package").isNotNull())
        .groupBy("application_id", "package")
        .agg(F.count(F.lit(1)).alias("ad_sets"))
    )


def platform_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend, clicks and installs by platform (mobile when the ad set promotes a store package),
    game code and region.

    Insight rows are first summed per (ad set, day, code, region), with partial aggregation before the
    shuffle, so the ad-set lookup joins those sums rather than every insight row.
    """
    inp = Inputs(spark, root)
    sums = current_insights(inp.insight_docs).groupBy("adset_id", "day", "code", "region").agg(
        F.count(F.lit(1)).alias("rows"),
        spend_sum().alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )
    adsets = entities.current_ad_sets(inp.entity_docs).select(F.col("id").alias("s_id"), "package")
    rows = sums.join(adsets, F.col("adset_id") == F.col("s_id"), "left").withColumn(
        "platform", F.when(F.col("package").isNotNull(), F.lit("mobile")).otherwise(F.lit("web"))
    )
    return rows.groupBy("day", "platform", "code", "region").agg(
        F.sum("rows").alias("rows"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )


def valid_ads(spark: SparkSession, root: str) -> DataFrame:
    """Current ads whose name parses and that have current insight rows, with their day span."""
    inp = Inputs(spark, root)
    per_ad = current_insights(inp.insight_docs).groupBy("id").agg(
        F.count(F.lit(1)).alias("insight_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    ads = entities.sync_ads_from(inp.entity_docs).where(F.col("code").isNotNull()).select("id", "code", "region")
    return ads.join(per_ad, "id").select("id", "code", "region", "insight_days", "first_day", "last_day")


def account_monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly spend, installs and cost per install per ad account, with the owning business's corp."""
    inp = Inputs(spark, root)
    cur = current_insights(inp.insight_docs).withColumn("month", F.trunc("day", "month"))
    agg = cur.groupBy("account_id", "month").agg(
        F.count_distinct("id").alias("active_ads"),
        spend_sum().alias("spend"),
        F.sum("installs").alias("installs"),
    )
    owned = entities.with_owner(agg, F.col("account_id"), inp.business)
    return owned.withColumn("cpi", cost_per_install()).select(
        "account_id", "month", "corp", "active_ads", "spend", "installs", "cpi"
    )


def business_daily_spend(spark: SparkSession, root: str) -> DataFrame:
    """Daily spend and installs by owning business, corp and department."""
    inp = Inputs(spark, root)
    # Aggregate to account-day first so the owner lookup joins far fewer rows than the insight table.
    per_account = current_insights(inp.insight_docs).groupBy("account_id", "day").agg(
        spend_sum().alias("spend"), F.sum("installs").alias("installs")
    )
    owned = entities.with_owner(per_account, F.col("account_id"), inp.business)
    return owned.groupBy("business_id", "day").agg(
        F.first("corp").alias("corp"),
        F.first("dept").alias("dept"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("spend").cast("decimal(28,2)").alias("spend"),
        F.sum("installs").alias("installs"),
    )


def insight_to_entity_drift(spark: SparkSession, root: str) -> DataFrame:
    """Current insight rows whose ad name, ad set or campaign disagree with the current ad entity."""
    inp = Inputs(spark, root)
    cur = current_insights(inp.insight_docs).select("id", "day", "ad_name", "adset_id", "campaign_id")
    ads = entities.sync_ads_from(inp.entity_docs).select(
        F.col("id"),
        F.col("name").alias("e_name"),
        F.col("adset_id").alias("e_adset_id"),
        F.col("campaign_id").alias("e_campaign_id"),
    )
    j = cur.join(ads, "id")
    flags = j.select(
        "id",
        "day",
        (~F.col("ad_name").eqNullSafe(F.col("e_name"))).alias("name_differs"),
        (~F.col("adset_id").eqNullSafe(F.col("e_adset_id"))).alias("adset_differs"),
        (~F.col("campaign_id").eqNullSafe(F.col("e_campaign_id"))).alias("campaign_differs"),
    )
    return flags.where(F.col("name_differs") | F.col("adset_differs") | F.col("campaign_differs"))


# ------------------------------------------------------------------------------------- hot and cold


def account_day_totals(current: DataFrame) -> DataFrame:
    """Rows, spend, clicks and installs per (account_id, day) of current insight rows."""
    return current.groupBy("account_id", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        spend_sum().alias("spend"),
        F.sum("clicks").alias("clicks"),
        F.sum("installs").alias("installs"),
    )


def day_checks(current: DataFrame) -> DataFrame:
    """Number and checksum of the figures of each day, to tell whether any has changed."""
    figures = F.xxhash64("account_id", F.coalesce("spend", F.lit(-1)), "clicks", "installs").cast("decimal(20,0)")
    return current.groupBy("day").agg(F.count("*").alias("n"), F.sum(figures).alias("checksum"))


def refresh_hot_cold(spark: SparkSession, current: DataFrame, base: str, cutoff: str) -> DataFrame:
    """Publish daily account totals as a stored cold part (days before ``cutoff``) plus a fresh hot part.

    The cold part is stored once per cutoff. Later refreshes only sum up those of its days whose figures have changed
    since, such as by a late restatement, then rewrite the hot part and the combined table. If the refresh fails, the
    cold, hot and combined parts are rebuilt in that order. Returns the published combined table.
    """
    cut, cold_name = F.to_date(F.lit(cutoff)), f"cold_{cutoff}"
    cold_rows, hot_rows = current.where(F.col("day") < cut), current.where(F.col("day") >= cut)

    def refresh_cold(run_id: str, anew: bool) -> None:
        checks = write_version(day_checks(cold_rows), base, f"{cold_name}_checks", run_id)
        totals = account_day_totals(cold_rows)
        if not anew and published_path(spark, base, f"{cold_name}_checks"):
            before, now = read_published(spark, base, f"{cold_name}_checks"), spark.read.parquet(checks)
            same = now.join(before, ["day", "n", "checksum"], "left_semi").select("day")
            if same.count() == now.count() == before.count():
                return
            kept = read_published(spark, base, cold_name).join(same, "day", "left_semi")
            totals = kept.unionByName(account_day_totals(cold_rows.join(same, "day", "left_anti")))
        publish(spark, base, cold_name, write_version(totals, base, cold_name, run_id))
        publish(spark, base, f"{cold_name}_checks", checks)

    def refresh_all(anew: bool) -> None:
        run_id = new_run_id()
        refresh_cold(run_id, anew)
        hot_path = write_version(account_day_totals(hot_rows), base, "hot", run_id)
        publish(spark, base, "hot", hot_path)
        combined = read_published(spark, base, cold_name).unionByName(spark.read.parquet(hot_path))
        publish(spark, base, "combined", write_version(combined, base, "combined", run_id))

    try:
        refresh_all(anew=False)
    except Exception:
        refresh_all(anew=True)
    return read_published(spark, base, "combined")


def hot_cold_daily(spark: SparkSession, root: str, cutoff: str = "2024-06-01") -> DataFrame:
    """Daily account totals published as a stored cold part plus a refreshed hot part."""
    base = f"{checkpoint_root(spark)}/hot_cold_daily/{new_run_id()}"
    return refresh_hot_cold(spark, current_insights(read_table(spark, root, INSIGHT_DOCS)), base, cutoff)


# ------------------------------------------------------------------------------------- view refresh

AUTO_AD_VIEWS = ("applications", "ad_performance", "targeting_performance")


def refresh_auto_ad_views_into(spark: SparkSession, root: str, base: str) -> DataFrame:
    """Recompute and replace applications, ad_performance and targeting_performance, in that order.

    Each table is written in full to a new version folder and then published, so readers see either the
    old or the new table. A failure stops the sequence: earlier tables stay replaced, later untouched.
    Returns (view, rows) for each table written.
    """
    inp = Inputs(spark, root)
    builders = {
        "applications": applications_from,
        "ad_performance": ad_performance_from,
        "targeting_performance": targeting_performance_from,
    }
    run_id = new_run_id()
    written = []
    for name in AUTO_AD_VIEWS:
        path = write_version(builders[name](inp), base, name, run_id)
        publish(spark, base, name, path)
        written.append((name, row_count(spark, path)))
    return spark.createDataFrame(written, "view string, rows bigint")


def refresh_auto_ad_views(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the application, ad performance and targeting performance tables; report rows written."""
    base = f"{checkpoint_root(spark)}/auto_ad_views/{new_run_id()}"
    return refresh_auto_ad_views_into(spark, root, base)
