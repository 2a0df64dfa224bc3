"""The nightly refresh of stored tables, and reports built from them.

Entity tables keep typed columns, one table per feed, split into buckets by a hash of the id. Polls are applied in
order. Of each poll, only documents that differ from the entity's stored one are kept, in a table of changes; only
buckets that hold such an entity are written again. The daily metrics table is split by day and takes the insight
documents that landed since the last refresh. Reports then read the stored tables, never the landed documents, so a
refresh costs what has changed, not what has ever landed.

Every step can be repeated. A poll's changes are published before they are applied, and a poll is marked once all
tables have it, so a refresh that stopped goes on with the same changes, and one without news writes nothing.
"""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adlake.functions.jsondoc import content_digest
from adlake.operators.tables import new_run_id, publish, published_path, read_published, write_version
from adlake.operators.upsert import table_exists, upsert_partitioned
from adlake.plans import entities
from adlake.plans.insights import current_insights
from adlake.plans.loading import load_insight_batch
from adlake.plans.views import AD_PERFORMANCE_COLUMNS, performance_rows, spec_performance
from adlake.session import checkpoint_root
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, INSIGHT_DOCS, read_table

# Folders that a poll's changes are spread over; raise it with the number of entities.
BUCKETS = 8

TABLES = {"account": "account", "campaign": "campaign", "adset": "ad_set", "ad": "ad", "creative": "creative", "audience": "audience"}
CHANGE_COLUMNS = ["seq", "feed", "account_id", "snapshot", "fetched_at", "json"]
REPORT_SCHEMA = "table string, rows bigint, written bigint, skipped bigint, spend decimal(28,2), installs bigint"


def bucket(key: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def stored_versions(spark: SparkSession, base: str) -> DataFrame | None:
    """Feed, id and content digest of every stored entity."""
    found = None
    for feed, name in TABLES.items():
        if table_exists(spark, f"{base}/{name}"):
            rows = spark.read.parquet(f"{base}/{name}").select(F.lit(feed).alias("feed"), "id", F.col("content").alias("stored"))
            found = rows if found is None else found.unionAll(rows)
    return found


def poll_changes(poll: DataFrame, stored: DataFrame | None) -> DataFrame:
    """Documents of one poll that are new or differ from the version before them, stored or earlier in the poll.
    Accounts are kept always, since their owner may have changed."""
    docs = entities.valid_entity_docs(poll).select(
        "seq",
        "feed",
        "id",
        F.col("table_account_id").alias("account_id"),
        "snapshot",
        "fetched_at",
        "json",
        content_digest(F.col("json")).alias("content"),
    )
    in_order = Window.partitionBy("feed", "id").orderBy("seq")
    docs = docs.withColumn("before", F.lag("content").over(in_order))
    if stored is not None:
        docs = docs.join(stored, ["feed", "id"], "left").withColumn("before", F.coalesce("before", "stored"))
    return docs.where((F.col("feed") == "account") | ~F.col("before").eqNullSafe(F.col("content"))).select(*CHANGE_COLUMNS)


def typed_tables(changes: DataFrame, business: DataFrame) -> dict[str, DataFrame]:
    """Typed rows of changed entities by feed, each entity's newest."""
    return {
        "account": entities.sync_accounts_from(changes, business),
        "campaign": entities.sync_campaigns_from(changes),
        "adset": entities.current_ad_sets(changes).drop("seq", "clauses", "spec_key"),
        "ad": entities.sync_ads_from(changes),
        "creative": entities.sync_creatives_from(changes),
        "audience": entities.sync_audiences_from(changes),
    }


def spec_uses(changes: DataFrame) -> DataFrame:
    """Each targeting spec with each ad set that has it, and when it was first seen there."""
    specs = entities.with_targeting(entities.valid_entity_docs(changes, "adset").select("id", "seq", "json"))
    uses = specs.groupBy(F.col("targeting_spec_id").alias("spec_id"), F.col("id").alias("adset_id"))
    return uses.agg(F.first("clauses").cast("int").alias("clauses"), F.min("seq").alias("first_seq")).where(F.col("clauses") > 0)


def apply_changes(
    spark: SparkSession, changes: DataFrame, looked_up: Column, number: int, business: DataFrame, base: str, buckets: int = BUCKETS
) -> None:
    """Upsert changed documents into the typed tables: those of poll ``number``, or those looked up after it at a given time,
    which replace the poll's and are replaced by the next one's."""

    def upsert(name: str, rows: DataFrame, keys: list[str], order: Column) -> None:
        placed = rows.withColumns({"newest": order, "bucket": bucket(F.col(keys[-1]), buckets)})
        upsert_partitioned(spark, placed, f"{base}/{name}", keys, "newest", "bucket", f"{base}/staging")

    tables = {TABLES[feed]: rows for feed, rows in typed_tables(changes, business).items()}
    newest = F.struct(F.lit(number).alias("poll"), looked_up.alias("looked_up"))
    steps = [(name, rows.withColumn("content", content_digest(F.col("json"))), ["id"], newest) for name, rows in tables.items()]
    steps.append(("targeting_spec", spec_uses(changes), ["spec_id", "adset_id"], -F.col("first_seq")))
    # The tables don't depend on each other, and a batch of changes is often too small to keep a cluster busy.
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(upsert, *step) for step in steps]:
            done.result()


def apply_poll(spark: SparkSession, poll: DataFrame, number: int, business: DataFrame, base: str, buckets: int = BUCKETS) -> bool:
    """Bring the stored tables under ``base`` up to date with one poll; does nothing and returns False if they have it."""
    if published_path(spark, base, f"applied_{number}"):
        return False
    if not published_path(spark, base, f"changes_{number}"):
        # A poll's documents landed together, so few tasks read them all; dealt out, every core parses its share.
        poll = poll.repartition(spark.sparkContext.defaultParallelism)
        found = {"dead_letters": entities.entity_dead_letters(poll), "changes": poll_changes(poll, stored_versions(spark, base))}
        for name, rows in found.items():
            publish(spark, base, f"{name}_{number}", write_version(rows, base, f"{name}_{number}", new_run_id()))
    apply_changes(spark, read_published(spark, base, f"changes_{number}"), F.lit(None).cast("timestamp"), number, business, base, buckets)
    publish(spark, base, f"applied_{number}", base)
    return True


def load_new_insights(spark: SparkSession, docs: DataFrame, base: str) -> int:
    """Upsert the insight documents that landed since the last load; returns the number of days written."""
    table = f"{base}/ad_insight"
    if table_exists(spark, table):
        newest = spark.read.parquet(table).agg(F.max("seq")).first()[0]
        docs = docs.where(F.col("seq") > newest)
    return load_insight_batch(spark, docs, table, f"{base}/insight_dead_letters", f"{base}/job_events", f"{base}/staging")


def read_stored(spark: SparkSession, base: str, name: str, like: DataFrame) -> DataFrame:
    """A stored table; an empty one with the columns of ``like`` if nothing was ever stored."""
    return spark.read.parquet(f"{base}/{name}") if table_exists(spark, f"{base}/{name}") else like.limit(0)


def spec_dictionary(uses: DataFrame) -> DataFrame:
    """The stored targeting specs: clauses, when first seen, and how many ad sets have used them."""
    return uses.groupBy("spec_id").agg(
        F.first("clauses").alias("clauses"), F.min("first_seq").alias("first_seq"), F.count("*").alias("ad_sets")
    )


def stored_tables(spark: SparkSession, docs: DataFrame, insight_docs: DataFrame, business: DataFrame, base: str) -> dict[str, DataFrame]:
    """The stored tables under ``base`` by name; the landed tables only lend their columns to missing ones."""
    found = {TABLES[feed]: read_stored(spark, base, TABLES[feed], rows) for feed, rows in typed_tables(docs, business).items()}
    found["targeting_spec"] = spec_dictionary(read_stored(spark, base, "targeting_spec", spec_uses(docs)))
    return found | {"ad_insight": read_stored(spark, base, "ad_insight", current_insights(insight_docs))}


def build_reports(spark: SparkSession, stored: dict[str, DataFrame], base: str) -> None:
    """Replace both reports by new ones from the stored tables."""
    current = stored["ad_insight"]
    rows = performance_rows(current, *(stored[name] for name in ("campaign", "ad_set", "ad", "creative", "account")))
    reports = {"ad_performance": rows.select(*AD_PERFORMANCE_COLUMNS), "targeting_performance": spec_performance(current, stored["ad_set"])}
    for name, report in reports.items():
        publish(spark, base, name, write_version(report, base, name, new_run_id()))


def refresh(spark: SparkSession, docs: DataFrame, insight_docs: DataFrame, business: DataFrame, base: str) -> DataFrame:
    """Apply what is new to the stored tables under ``base`` and rebuild the reports if anything was.

    Returns one row per table: its number of rows; for entities, how many valid documents were ``written`` and how many
    ``skipped`` as unchanged, over all polls; for the metrics and the reports, total spend and installs."""
    polls = sorted(row[0] for row in docs.select("snapshot").distinct().collect())
    news = [apply_poll(spark, docs.where(F.col("snapshot") == number), number, business, base) for number in polls]
    news.append(load_new_insights(spark, insight_docs, base) > 0)
    stored = stored_tables(spark, docs, insight_docs, business, base)
    if any(news) or not published_path(spark, base, "targeting_performance"):
        build_reports(spark, stored, base)
    reports = {name: read_published(spark, base, name) for name in ("ad_performance", "targeting_performance")}
    valid = dict(entities.valid_entity_docs(docs).groupBy("feed").count().collect())
    written: Counter[str] = Counter()
    for number in polls:
        written.update(dict(read_published(spark, base, f"changes_{number}").groupBy("feed").count().collect()))
    counts = {TABLES[feed]: (written[feed], valid.get(feed, 0) - written[feed]) for feed in TABLES}
    summed = {"ad_insight", *reports}
    rows = []
    for name, table in (stored | reports).items():
        totals = [F.coalesce(F.sum(c), F.lit(0)) for c in ("spend", "installs")] if name in summed else [F.lit(None)] * 2
        values = [F.lit(name), F.count("*"), *map(F.lit, counts.get(name, (None, None))), *totals]
        kinds = [column.split() for column in REPORT_SCHEMA.split(", ")]
        rows.append(table.agg(*(value.cast(kind).alias(column) for value, (column, kind) in zip(values, kinds, strict=True))))
    return reduce(DataFrame.unionAll, rows)


def refresh_stored_tables(spark: SparkSession, root: str) -> DataFrame:
    """Refresh new stored tables from all polls and insight documents, and the reports from these tables."""
    landed = [read_table(spark, root, name) for name in (ENTITY_DOCS, INSIGHT_DOCS, BUSINESS_ACCOUNTS)]
    return refresh(spark, *landed, f"{checkpoint_root(spark)}/stored_tables/{new_run_id()}")
