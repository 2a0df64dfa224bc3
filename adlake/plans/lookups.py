"""Bringing entities up to date from lookups by id.

Between polls, single entities are fetched by id: some because an ad or a daily figure refers to them although no poll
has delivered them, others to see them before the next poll. Each (feed, id) that was asked for gets a state:

``new``        answered, and never polled
``changed``    answered with other content than the polled document
``unchanged``  answered with the same content
``stale``      answered before the polled document was fetched
``kept``       not answered, but polled: a failed lookup deletes nothing
``missing``    neither answered nor polled

Ids that something refers to, but that were neither polled nor asked for, are ``missing`` too: they are to be looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.functions.jsondoc import content_digest, key_text, non_empty, parse_doc
from adlake.operators.latest import latest_per_key
from adlake.operators.tables import new_run_id, publish, read_published, write_version
from adlake.plans import stored
from adlake.plans.entities import parse_entity_docs
from adlake.plans.insights import latest_valid_insights
from adlake.session import checkpoint_root
from adlake.sources.landed import BUSINESS_ACCOUNTS, ENTITY_DOCS, INSIGHT_DOCS, LOOKUP_REPLIES, read_table
from adlake.sources.replies import error_message, reply_items, reply_kind

LOOKUP_COLUMNS = ["feed", "id", "state", "json", "error"]


def lookup_answers(replies: DataFrame) -> DataFrame:
    """Per reply, the (feed, id) asked for, ``last`` (reply_id, error) and ``answer`` (reply_id, received_at, json); the
    answer is null unless the reply's first item has that id."""
    kind = reply_kind(F.col("body"), F.col("content_type"))
    items = replies.select(
        "feed",
        F.col("entity_id").alias("id"),
        "reply_id",
        "received_at",
        F.when(kind == "error", error_message(F.col("body"))).alias("error"),
        F.when(kind == "row", F.get(reply_items(F.col("body")), F.lit(0))["item"]).alias("json"),
    )
    answered = key_text(parse_doc(F.col("json"), "id variant")["id"]) == F.col("id")
    return items.select(
        "feed",
        "id",
        F.struct("reply_id", "error").alias("last"),
        F.when(answered, F.struct("reply_id", "received_at", "json")).alias("answer"),
    )


def references(rows: DataFrame, schema: str, fields: dict[str, Column]) -> DataFrame:
    """Distinct (feed, id) that the documents of ``rows`` name as non-empty text in ``fields``, given by feed."""
    docs = rows.select(parse_doc(F.col("json"), schema).alias("doc"))
    named = F.array(*(F.struct(F.lit(feed).alias("feed"), key_text(field).alias("id")) for feed, field in fields.items()))
    return docs.select(F.inline(named)).where(non_empty(F.col("id"))).distinct()


def lookup_states(replies: DataFrame, docs: DataFrame, insight_docs: DataFrame) -> DataFrame:
    """State of every entity that was asked for or is missing, with the document now in force and the last reply's error.

    ``received_at`` is when the answer came, if there is one. Everything is grouped and joined by (feed, id), so an id that
    many figures refer to is reduced to one row before the shuffle.
    """
    polled = latest_per_key(parse_entity_docs(docs), ["feed", "id"], ["seq"]).where("valid").select("feed", "id", "fetched_at", "json")
    doc = F.col("doc")
    of_ads = references(
        polled.where(F.col("feed") == "ad"),
        "adset_id variant, campaign_id variant, creative struct<id: variant>",
        {"adset": doc["adset_id"], "campaign": doc["campaign_id"], "creative": doc["creative"]["id"]},
    )
    of_figures = references(
        latest_valid_insights(insight_docs),
        "ad_id variant, adset_id variant, campaign_id variant",
        {"ad": doc["ad_id"], "adset": doc["adset_id"], "campaign": doc["campaign_id"]},
    )
    rows = lookup_answers(replies).unionByName(of_ads.unionByName(of_figures), allowMissingColumns=True)
    wanted = rows.groupBy("feed", "id").agg(F.max("last").alias("last"), F.max("answer").alias("answer"))
    known = polled.select("feed", "id", F.struct("fetched_at", "json").alias("polled"))
    both = wanted.join(known, ["feed", "id"], "left").where(F.col("last").isNotNull() | F.col("polled").isNull())
    ours, theirs = F.col("polled"), F.col("answer")
    state = (
        F.when(theirs.isNull(), F.when(ours.isNull(), "missing").otherwise("kept"))
        .when(ours.isNull(), "new")
        .when(ours["fetched_at"] > theirs["received_at"], "stale")
        .when(content_digest(ours["json"]) == content_digest(theirs["json"]), "unchanged")
        .otherwise("changed")
    )
    in_force = F.when(F.col("state").isin("new", "changed"), theirs["json"]).otherwise(ours["json"])
    return both.withColumn("state", state).select(
        "feed", "id", "state", in_force.alias("json"), F.col("last.error").alias("error"), F.col("answer.received_at").alias("received_at")
    )


def apply_lookups(
    spark: SparkSession, replies: DataFrame, docs: DataFrame, insight_docs: DataFrame, business: DataFrame, base: str
) -> DataFrame:
    """Upsert new and changed entities into the stored tables under ``base``, which hold the polls of ``docs``.

    The states are stored first and returned. Applying the same replies again leaves the tables as they are."""
    last = docs.agg(F.max("snapshot").alias("poll"), F.max("seq").alias("seq")).first()
    publish(spark, base, "lookups", write_version(lookup_states(replies, docs, insight_docs), base, "lookups", new_run_id()))
    states = read_published(spark, base, "lookups")
    # A looked-up document counts as landed after all polled ones.
    changes = states.where(F.col("state").isin("new", "changed")).select(
        F.lit((last["seq"] or 0) + 1).alias("seq"),
        "feed",
        F.lit(None).cast("string").alias("account_id"),
        F.lit(last["poll"] or 0).alias("snapshot"),
        F.col("received_at").alias("fetched_at"),
        "json",
    )
    looked_up = replies.agg(F.max("received_at")).first()[0]
    stored.apply_changes(spark, changes, F.lit(looked_up).cast("timestamp"), last["poll"] or 0, business, base)
    return states


def apply_entity_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Store all polled entities, then bring them up to date from the lookups; state of each entity that was looked up or is missing."""
    names = (LOOKUP_REPLIES, ENTITY_DOCS, INSIGHT_DOCS, BUSINESS_ACCOUNTS)
    replies, docs, insight_docs, business = (read_table(spark, root, name) for name in names)
    base = f"{checkpoint_root(spark)}/entity_lookups/{new_run_id()}"
    last = docs.agg(F.max("snapshot")).first()[0]
    if last is not None:
        stored.apply_poll(spark, docs, last, business, base)
    return apply_lookups(spark, replies, docs, insight_docs, business, base).select(*LOOKUP_COLUMNS)
