"""Polled entity documents: accounts, campaigns, ad sets, ads, creatives and audiences.

``entity_docs`` holds every document of every poll (``snapshot``), in arrival order (``seq``). The
current table of a feed keeps, per id, the valid document with the highest ``seq``: the state that
insert-or-replace upserts in arrival order leave. Entities missing from later polls keep their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.adnames import AD_NAME_FIELDS, ad_name_parts
from adlake.functions.fingerprint import json_fingerprint
from adlake.functions.jsondoc import content_digest, key_text, non_empty, parse_doc
from adlake.functions.links import link_channel, store_kind, store_package
from adlake.functions.targeting import TARGETING_SCHEMA, spec_id, spec_key, targeting_clauses
from adlake.operators.latest import latest_per_key
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, read_table

ENTITY_SCHEMA = (
    "id variant, account_id string, name string, objective string, campaign_id string, adset_id string, "
    "subtype string, approximate_count string, creative struct<id: string>, "
    "promoted_object struct<application_id: string, object_store_url: string>, "
    "object_story_spec struct<link_data: struct<link: string>, "
    "video_data: struct<call_to_action: struct<value: struct<link: string>>>>"
)


def parse_entity_docs(docs: DataFrame) -> DataFrame:
    """Entity documents with their common fields; ``valid`` marks a JSON object with a non-empty text id.

    ``table_account_id`` is the landing column; ``doc`` holds the parsed fields.
    """
    parsed = docs.select(
        "seq",
        "feed",
        F.col("account_id").alias("table_account_id"),
        "snapshot",
        "fetched_at",
        "json",
        parse_doc(F.col("json"), ENTITY_SCHEMA).alias("doc"),
    )
    return parsed.withColumn("id", key_text(F.col("doc.id"))).withColumn("valid", non_empty(F.col("id")))


def valid_entity_docs(docs: DataFrame, feed: str | None = None) -> DataFrame:
    """Valid documents, optionally of one feed (the feed filter reaches the Parquet scan)."""
    if feed is not None:
        docs = docs.where(F.col("feed") == feed)
    return parse_entity_docs(docs).where(F.col("valid"))


def current_from(valid: DataFrame) -> DataFrame:
    """Newest valid document per (feed, id)."""
    return latest_per_key(valid, ["feed", "id"], ["seq"])


def current_feed(docs: DataFrame, feed: str) -> DataFrame:
    """Current rows of one feed.

    Validity depends only on the id, so it is checked after the per-key dedup; that keeps the filter
    from being pushed below the parse, which would parse every document twice.
    """
    docs = docs.where(F.col("feed") == feed)
    return latest_per_key(parse_entity_docs(docs), ["feed", "id"], ["seq"]).where(F.col("valid"))


def _docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ENTITY_DOCS)


# ---------------------------------------------------------------------------------------------- state


def current_entities(spark: SparkSession, root: str) -> DataFrame:
    """Latest valid document of every entity across all feeds."""
    cur = latest_per_key(parse_entity_docs(_docs(spark, root)), ["feed", "id"], ["seq"]).where(F.col("valid"))
    return cur.select(
        "feed",
        "id",
        "seq",
        F.col("table_account_id").alias("account_id"),
        "snapshot",
        "fetched_at",
        "json",
    )


def judged_entity_docs(docs: DataFrame) -> DataFrame:
    """Parsed entity documents with ``reason``: why one cannot be loaded, null if it can."""
    reason = F.when(F.col("doc").isNull(), F.lit("unparseable")).when(~F.col("valid"), F.lit("no_key"))
    return parse_entity_docs(docs).withColumn("reason", reason)


def entity_dead_letters(docs: DataFrame) -> DataFrame:
    """Entity documents that cannot be loaded: unparseable, or no id."""
    bad = judged_entity_docs(docs).where(F.col("reason").isNotNull())
    return bad.select(F.lit(ENTITY_DOCS).alias("source"), "seq", "reason", "fetched_at")


# ---------------------------------------------------------------------------------------------- roster


def business_account_pairs_from(business: DataFrame) -> DataFrame:
    """One row per (priority, listed account) of the business roster."""
    pairs = business.select(
        "priority", F.explode("accounts").alias("account_id"), "business_id", "corp", "dept"
    ).where(F.col("account_id").isNotNull())
    return pairs.dropDuplicates(["priority", "account_id"]).select(
        "priority", "account_id", "business_id", "corp", "dept"
    )


def business_account_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Flatten the business roster into one row per business and listed account."""
    return business_account_pairs_from(read_table(spark, root, BUSINESS_ACCOUNTS))


def account_owners(business: DataFrame) -> DataFrame:
    """Owning business per bare account number: the listing business with the lowest priority, and how
    many distinct businesses list the account."""
    pairs = business_account_pairs_from(business)
    return pairs.groupBy("account_id").agg(
        F.min_by(F.struct("business_id", "corp", "dept"), "priority").alias("owner"),
        F.count_distinct("business_id").cast("int").alias("claims"),
    )


def bare_account(account_id: Column) -> Column:
    """Account number with a leading 'act_' removed."""
    return F.regexp_replace(account_id, r"\Aact_", "")


def with_owner(df: DataFrame, bare_col: Column, business: DataFrame) -> DataFrame:
    """Left join of ``df`` to the owning business of ``bare_col``; adds business_id, corp, dept, claims."""
    owners = account_owners(business)
    joined = df.withColumn("_bare", bare_col).join(
        owners.withColumnRenamed("account_id", "_bare"), "_bare", "left"
    )
    return joined.select(
        *[c for c in df.columns],
        F.col("owner.business_id").alias("business_id"),
        F.col("owner.corp").alias("corp"),
        F.col("owner.dept").alias("dept"),
        F.coalesce(F.col("claims"), F.lit(0)).alias("claims"),
    )


def account_business(spark: SparkSession, root: str) -> DataFrame:
    """Owning business of every account seen in any poll: the first business in roster order listing it."""
    ids = valid_entity_docs(_docs(spark, root), "account").select("id").distinct()
    owned = with_owner(ids, bare_account(F.col("id")), read_table(spark, root, BUSINESS_ACCOUNTS))
    return owned.select("id", "business_id", "corp", "dept", "claims")


def list_accounts_from(docs: DataFrame) -> DataFrame:
    """Distinct (snapshot, id, name) of valid account documents."""
    v = valid_entity_docs(docs, "account")
    return v.select("snapshot", "id", F.col("doc.name").alias("name")).distinct()


def list_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Visible ad accounts of each poll as (id, name) pairs."""
    return list_accounts_from(_docs(spark, root))


def account_roster_diff_from(docs: DataFrame) -> DataFrame:
    """Accounts added and removed between each poll and the previous poll present."""
    pairs = list_accounts_from(docs)
    # One row per poll number: tiny, so a global window over it is cheap.
    snaps = pairs.select("snapshot").distinct()
    links = snaps.withColumn("prev", F.lag("snapshot").over(Window.orderBy("snapshot"))).where(
        F.col("prev").isNotNull()
    )
    cur = pairs.join(links, "snapshot")
    prev_pairs = pairs.select(
        F.col("snapshot").alias("p_snap"), F.col("id").alias("p_id"), F.col("name").alias("p_name")
    )
    same = (
        (F.col("p_id") == F.col("id"))
        & F.col("p_name").eqNullSafe(F.col("name"))
    )
    added = cur.join(prev_pairs, same & (F.col("p_snap") == F.col("prev")), "left_anti").select(
        "snapshot", "id", "name", F.lit("added").alias("change")
    )
    olds = pairs.withColumnRenamed("snapshot", "prev").join(links, "prev")
    removed = olds.join(prev_pairs, same & (F.col("p_snap") == F.col("snapshot")), "left_anti").select(
        "snapshot", "id", "name", F.lit("removed").alias("change")
    )
    return added.unionByName(removed)


def account_roster_diff(spark: SparkSession, root: str) -> DataFrame:
    """Accounts added and removed between consecutive polls; a rename is one removal and one addition."""
    return account_roster_diff_from(_docs(spark, root))


def roster_counts(spark: SparkSession, root: str) -> DataFrame:
    """New, removed and total accounts at each poll."""
    docs = _docs(spark, root)
    totals = list_accounts_from(docs).groupBy("snapshot").agg(F.count(F.lit(1)).alias("total"))
    diff = account_roster_diff_from(docs).groupBy("snapshot").agg(
        F.count_if(F.col("change") == "added").alias("added"),
        F.count_if(F.col("change") == "removed").alias("removed"),
    )
    return totals.join(diff, "snapshot", "left").select(
        "snapshot",
        F.coalesce("added", F.lit(0)).alias("added"),
        F.coalesce("removed", F.lit(0)).alias("removed"),
        "total",
    )


# ---------------------------------------------------------------------------------------------- feeds


def sync_accounts_from(docs: DataFrame, business: DataFrame) -> DataFrame:
    cur = current_feed(docs, "account").select("id", F.col("doc.name").alias("name"), "json")
    owned = with_owner(cur, bare_account(F.col("id")), business)
    return owned.select("id", "name", "business_id", "corp", "dept", "json")


def sync_accounts(spark: SparkSession, root: str) -> DataFrame:
    """Current ad-account table enriched with the owning business."""
    return sync_accounts_from(_docs(spark, root), read_table(spark, root, BUSINESS_ACCOUNTS))


def sync_campaigns_from(docs: DataFrame) -> DataFrame:
    cur = current_feed(docs, "campaign")
    return cur.select(
        "id",
        F.col("doc.account_id").alias("account_id"),
        F.col("doc.name").alias("name"),
        F.col("doc.objective").alias("objective"),
        "json",
    )


def sync_campaigns(spark: SparkSession, root: str) -> DataFrame:
    """Current campaign table."""
    return sync_campaigns_from(_docs(spark, root))


def sync_audiences_from(docs: DataFrame) -> DataFrame:
    cur = current_feed(docs, "audience")
    return cur.select(
        "id",
        F.col("doc.account_id").alias("account_id"),
        F.col("doc.name").alias("name"),
        F.col("doc.subtype").alias("subtype"),
        F.col("doc.approximate_count").try_cast("bigint").alias("approximate_count"),
        "json",
    )


def sync_audiences(spark: SparkSession, root: str) -> DataFrame:
    """Current custom-audience table."""
    return sync_audiences_from(_docs(spark, root))


def sync_ads_from(docs: DataFrame) -> DataFrame:
    cur = current_feed(docs, "ad")
    parts = ad_name_parts(F.col("doc.name"))
    return cur.select(
        "id",
        F.col("doc.account_id").alias("account_id"),
        F.col("doc.campaign_id").alias("campaign_id"),
        F.col("doc.adset_id").alias("adset_id"),
        F.col("doc.creative.id").alias("creative_id"),
        *[parts[f].alias(f) for f in AD_NAME_FIELDS],
        F.col("doc.name").alias("name"),
        "json",
    )


SYNC_ADS_COLUMNS = ["id", "account_id", "campaign_id", "adset_id", "creative_id", *AD_NAME_FIELDS, "json"]


def sync_ads(spark: SparkSession, root: str) -> DataFrame:
    """Current ad table with the seven name parts and the creative id."""
    return sync_ads_from(_docs(spark, root)).select(*SYNC_ADS_COLUMNS)


def creative_link(doc: Column) -> Column:
    """Tracking link of a creative: link_data.link, else the video call-to-action link."""
    spec = doc["object_story_spec"]
    return F.coalesce(spec["link_data"]["link"], spec["video_data"]["call_to_action"]["value"]["link"])


def sync_creatives_from(docs: DataFrame) -> DataFrame:
    cur = current_feed(docs, "creative").withColumn("link", creative_link(F.col("doc")))
    ch = link_channel(F.col("link"))
    return cur.select(
        "id",
        F.col("doc.account_id").alias("account_id"),
        "link",
        ch["code"].alias("code"),
        ch["channel"].alias("channel"),
        "json",
    )


def sync_creatives(spark: SparkSession, root: str) -> DataFrame:
    """Current creative table with game code and channel from its tracking link."""
    return sync_creatives_from(_docs(spark, root))


def creative_channels(spark: SparkSession, root: str) -> DataFrame:
    """Game code and channel of every distinct creative tracking link."""
    v = valid_entity_docs(_docs(spark, root), "creative")
    links = v.select(creative_link(F.col("doc")).alias("link")).where(F.col("link").isNotNull()).distinct()
    ch = link_channel(F.col("link"))
    return links.select("link", ch["code"].alias("code"), ch["channel"].alias("channel"))


def ad_set_packages(spark: SparkSession, root: str) -> DataFrame:
    """App package or store id of every distinct ad-set store URL."""
    v = valid_entity_docs(_docs(spark, root), "adset")
    urls = (
        v.select(F.col("doc.promoted_object.object_store_url").alias("url"))
        .where(F.col("url").isNotNull())
        .distinct()
    )
    return urls.select("url", store_kind(F.col("url")).alias("store"), store_package(F.col("url")).alias("package"))


def with_targeting(adsets: DataFrame) -> DataFrame:
    """Add ``clauses`` (count), ``spec_key`` and ``targeting_spec_id`` to ad-set rows holding ``json``.

    Drop ad sets without clauses after an aggregation, not right here: a filter next to the parse would be pushed below it
    and parse each document again for every clause field.
    """
    # The clause functions name the parsed value many times; as a column of its own it is parsed once.
    t = F.col("_targeting")
    return (
        adsets.withColumn("_targeting", F.from_json(F.col("json"), f"targeting {TARGETING_SCHEMA}")["targeting"])
        .withColumn("_clauses", F.when(t.isNotNull(), targeting_clauses(t)).otherwise(F.array().cast("array<string>")))
        .withColumn("clauses", F.size("_clauses"))
        .withColumn("spec_key", spec_key(F.col("_clauses")))
        .withColumn("targeting_spec_id", spec_id(F.col("spec_key")))
        .drop("_clauses", "_targeting")
    )


def current_ad_sets(docs: DataFrame) -> DataFrame:
    """Current ad sets with application id, store package and targeting spec."""
    cur = current_feed(docs, "adset")
    base = cur.select(
        "id",
        F.col("doc.account_id").alias("account_id"),
        F.col("doc.campaign_id").alias("campaign_id"),
        F.col("doc.promoted_object.application_id").alias("application_id"),
        store_package(F.col("doc.promoted_object.object_store_url")).alias("package"),
        "seq",
        "json",
    )
    return with_targeting(base)


def sync_ad_sets(spark: SparkSession, root: str) -> DataFrame:
    """Current ad-set table with app id, store package and deduplicated targeting spec id."""
    return current_ad_sets(_docs(spark, root)).select(
        "id", "account_id", "campaign_id", "application_id", "package", "targeting_spec_id", "json"
    )


def canonical_targeting(spark: SparkSession, root: str) -> DataFrame:
    """Order-free clause set of each current ad set's targeting."""
    return current_ad_sets(_docs(spark, root)).select("id", F.col("clauses").cast("int"), "spec_key")


def spec_dictionary_from(docs: DataFrame) -> DataFrame:
    """Every distinct non-empty spec over all ad-set document versions."""
    v = valid_entity_docs(docs, "adset").select("id", "seq", "json")
    specs = with_targeting(v).groupBy("spec_key").agg(
        F.first("targeting_spec_id").alias("spec_id"),
        F.first("clauses").cast("int").alias("clauses"),
        F.min("seq").alias("first_seq"),
        F.count_distinct("id").alias("ad_sets"),
    )
    return specs.where(F.col("clauses") > 0)


def spec_id_collisions_from(specs: DataFrame) -> DataFrame:
    """Spec ids shared by more than one distinct spec key, from rows with spec_key, targeting_spec_id
    and seq. Two aggregations, both combined map-side; normally empty."""
    per_key = specs.groupBy("targeting_spec_id", "spec_key").agg(F.min("seq").alias("first_seq"))
    return (
        per_key.groupBy(F.col("targeting_spec_id").alias("spec_id"))
        .agg(F.count(F.lit(1)).alias("spec_keys"), F.min("first_seq").alias("first_seq"))
        .where(F.col("spec_keys") > 1)
    )


def spec_id_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Audit of content-derived spec ids: ids that two different targeting specs, over every ad-set
    document version, would share."""
    v = valid_entity_docs(_docs(spark, root), "adset").select("id", "seq", "json")
    return spec_id_collisions_from(with_targeting(v).where(F.col("spec_key").isNotNull()))


def targeting_spec_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary of every distinct non-empty targeting spec ever seen, with a content-derived id."""
    return spec_dictionary_from(_docs(spark, root)).select("spec_id", "clauses", "first_seq", "ad_sets")


def applications(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (application id, store package) pairs of current ad sets, with how many ad sets use them."""
    cur = current_ad_sets(_docs(spark, root))
    return (
        cur.where(F.col("application_id").isNotNull() | F.col("package").isNotNull())
        .groupBy("application_id", "package")
        .agg(F.count(F.lit(1)).alias("ad_sets"))
    )


def entity_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    """Each current ad resolved to its ad set, campaign and account, with broken links flagged."""
    docs = _docs(spark, root)
    ads = sync_ads_from(docs).select(
        F.col("id").alias("ad_id"), "adset_id", "campaign_id", "account_id"
    )
    adsets = current_feed(docs, "adset").select(
        F.col("id").alias("k_adset"), F.col("doc.campaign_id").alias("k_adset_campaign")
    )
    campaigns = current_feed(docs, "campaign").select(F.col("id").alias("k_campaign"))
    accounts = current_feed(docs, "account").select(F.col("id").alias("k_account"))
    j = (
        ads.join(adsets, F.col("adset_id") == F.col("k_adset"), "left")
        .join(campaigns, F.col("campaign_id") == F.col("k_campaign"), "left")
        .join(accounts, F.concat(F.lit("act_"), F.col("account_id")) == F.col("k_account"), "left")
    )
    adset_known = F.col("k_adset").isNotNull()
    return j.select(
        "ad_id",
        "adset_id",
        "campaign_id",
        "account_id",
        adset_known.alias("adset_known"),
        F.col("k_campaign").isNotNull().alias("campaign_known"),
        F.col("k_account").isNotNull().alias("account_known"),
        F.when(adset_known, F.col("k_adset_campaign").eqNullSafe(F.col("campaign_id"))).alias("consistent"),
    )


# ---------------------------------------------------------------------------------------------- changes


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Content fingerprint of every landed entity document (null when it does not parse)."""
    fp = json_fingerprint(F.col("json"))
    return (
        _docs(spark, root)
        .select("seq", fp.alias("fingerprint"))
        .select("seq", F.col("fingerprint").isNotNull().alias("parsed"), "fingerprint")
    )


def classified_changes(docs: DataFrame) -> DataFrame:
    """Valid documents with ``content``, its digest, and ``change``: 'insert' for the first document of a
    (feed, id), 'update' when the content differs from the previous document (polls in snapshot order,
    then seq), null when unchanged."""
    v = valid_entity_docs(docs).select(
        "seq", "feed", "id", "snapshot", "table_account_id", "fetched_at", content_digest(F.col("json")).alias("content")
    )
    w = Window.partitionBy("feed", "id").orderBy("snapshot", "seq")
    prev = F.lag("content").over(w)
    first = F.row_number().over(w) == 1
    return v.withColumn(
        "change",
        F.when(first, F.lit("insert")).when(~prev.eqNullSafe(F.col("content")), F.lit("update")),
    )


def changed_rows_from(docs: DataFrame) -> DataFrame:
    return classified_changes(docs).where(F.col("change").isNotNull()).select(
        "seq", "feed", "id", "snapshot", "change"
    )


def changed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per poll, documents that are new or differ in content from the entity's previous version."""
    return changed_rows_from(_docs(spark, root))


def change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents fetched, inserted and updated per landing account, feed and poll."""
    c = classified_changes(_docs(spark, root))
    return c.groupBy(F.col("table_account_id").alias("account_id"), "feed", "snapshot").agg(
        F.count(F.lit(1)).alias("fetched"),
        F.count_if(F.col("change") == "insert").alias("inserted"),
        F.count_if(F.col("change") == "update").alias("updated"),
    )


def entity_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Version history of each entity: each content change in seq order, numbered from 1."""
    v = valid_entity_docs(_docs(spark, root)).select(
        "seq", "feed", "id", "fetched_at", content_digest(F.col("json")).alias("content")
    )
    w = Window.partitionBy("feed", "id").orderBy("seq")
    starts = v.withColumn(
        "_new", F.when(~F.lag("content").over(w).eqNullSafe(F.col("content")) | (F.row_number().over(w) == 1), 1).otherwise(0)
    )
    versioned = starts.withColumn(
        "version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return versioned.groupBy("feed", "id", "version").agg(
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("fetched_at", "seq").alias("first_fetched_at"),
    )
