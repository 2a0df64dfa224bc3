"""Mixing the sources of a corpus to target weights, exactly and repeatably.

Each source gets a share of all words by its weight. A source can be repeated up to ``max_epochs`` times;
what it cannot take is shared again by weight among the others. Within a source, documents are taken in
the order of a random key, a hash of their id. Equal ranges of the key are groups of about equally many
documents; sums per group, added up in key order, show in which group a source's budget ends, and only that
group is sorted to find the exact cut. No group grows with its source, so a source that holds most of the
corpus spreads over as many tasks as any other data.

Defined cases: a null text has size 0; a null source is a source of its own, ordered last; rows that share
an id are taken or left together; an empty table gives an empty mix; other columns are kept.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adlake.llm.storage import new_folder, small_side, stored
from adlake.llm.words import word_count

DOCS_PER_GROUP = 2_000
BEFORE = (Window.unboundedPreceding, -1)


def source_targets(sources: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Adds each source's target to ``sources``, one row per source with its ``source_size``.

    Sources in code-point order weigh ``weights``, repeated. Sharing the excess again until no source is
    above its limit ends with ``min(limit, level * weight)`` for one common level. In the order in which
    sources reach their limits, the level that remains after the first k are full rises while the next
    source is still above its limit and falls afterwards, so the common level is the highest one.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1)
    full = Window.orderBy(F.col("_limit") / F.col("_weight"), F.asc_nulls_last("source")).rowsBetween(*BEFORE)
    all_rows = Window.partitionBy()
    left = F.sum("source_size").over(all_rows) - F.coalesce(F.sum("_limit").over(full), F.lit(0))
    weights_left = F.sum("_weight").over(all_rows) - F.coalesce(F.sum("_weight").over(full), F.lit(0))
    return (
        sources.withColumns({"_weight": weight, "_limit": F.col("source_size") * max_epochs})
        .withColumn("_level", left / weights_left)
        .withColumn("target", F.least(F.col("_limit").cast("double"), F.max("_level").over(all_rows) * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def _key(seed: int) -> Column:
    """Uniform in 0 .. 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1)


def _group(groups: Column) -> Column:
    return F.floor(F.shiftright("_key", 32) * groups / F.lit(1 << 31))


def source_cuts(
    sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3, seed: int = 17
) -> DataFrame:
    """Where each source of ``sizes`` (doc_id, source, size) ends: one row per source.

    A document is taken ``epochs`` times, and once more if it lies before ``cut_group`` or in it with a
    key up to ``cut_key``. The document that the budget ends in is taken if that brings the sum nearer.
    """
    rows = sizes.select("source", "size", _key(seed).alias("_key"))
    sources = source_targets(
        rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs")), weights, max_epochs
    )
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = sources.select(
        "source",
        "source_size",
        "target",
        epochs.alias("epochs"),
        (F.col("target") - epochs * F.col("source_size")).alias("_budget"),
        F.ceil(F.col("_docs") / DOCS_PER_GROUP).alias("groups"),
    )
    folder = new_folder(sizes.sparkSession, "mixing")
    sources = small_side(sources, f"{folder}/sources")
    grouped = with_source(rows, sources).withColumn("_group", _group(F.col("groups")))
    in_order = Window.partitionBy("source").orderBy("_group").rowsBetween(*BEFORE)
    last = (
        grouped.groupBy("source", "_group", "_budget")
        .agg(F.sum("size").alias("_sum"))
        .withColumn("_before", F.coalesce(F.sum("_sum").over(in_order), F.lit(0)))
        .where(F.col("_before") <= F.col("_budget"))
        .groupBy("source")
        .agg(F.max("_group").alias("cut_group"), F.max("_before").alias("_before"))
    )
    by_key = Window.partitionBy("source").orderBy("_key").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("_before") + F.sum("size").over(by_key) - F.col("size") / 2
    cuts = (
        with_source(grouped.drop("source_size", "target", "epochs", "groups"), last)
        .where(F.col("_group") == F.col("cut_group"))
        .withColumn("_middle", middle)
        .groupBy("source")
        .agg(F.coalesce(F.max(F.when(F.col("_middle") <= F.col("_budget"), F.col("_key"))), F.lit(-1)).alias("cut_key"))
    )
    return small_side(with_source(with_source(sources.drop("_budget"), last.drop("_before")), cuts), f"{folder}/cuts")


def with_source(rows: DataFrame, sources: DataFrame) -> DataFrame:
    """Adds the columns of ``sources``, one row per source, to ``rows``; null is a source too."""
    right = sources.withColumnRenamed("source", "_source")
    return rows.join(right, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def times_taken(rows: DataFrame, cuts: DataFrame, seed: int = 17) -> DataFrame:
    """``rows`` (doc_id, source, ...) with source_size, target and times, how often the mix holds each."""
    place = with_source(rows.withColumn("_key", _key(seed)), cuts).withColumn("_group", _group(F.col("groups")))
    within = (F.col("_group") < F.col("cut_group")) | (
        (F.col("_group") == F.col("cut_group")) & (F.col("_key") <= F.col("cut_key"))
    )
    return place.withColumn("times", F.col("epochs") + within.cast("long")).drop(
        "_key", "_group", "groups", "epochs", "cut_group", "cut_key"
    )


def stored_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document, written once, as later steps read it often."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return stored(sizes, f"{new_folder(docs.sparkSession, 'mixing')}/sizes")


def mix_report(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """Per document: doc_id, size, source_size, target of its source, and taken, the words that the mix
    takes of it."""
    sizes = stored_sizes(docs)
    return times_taken(sizes, source_cuts(sizes, weights, max_epochs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def mixed(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix itself: ``docs`` with every document repeated as often as it is taken."""
    # Packed into one column, the documents may have columns of any name.
    rows = docs.select("doc_id", "source", F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("document"))
    taken = times_taken(rows, source_cuts(stored_sizes(docs), weights, max_epochs)).where("times > 0")
    return taken.select("document", F.explode(F.sequence(F.lit(1), F.col("times")))).select("document.*")
