"""Dead letters: every landed document that cannot be loaded, with the reason."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.plans.entities import entity_dead_letters
from adlake.plans.hourly import hourly_dead_letters
from adlake.plans.insights import insight_dead_letters
from adlake.sources.landed import ENTITY_DOCS, HOURLY_DOCS, INSIGHT_DOCS, read_table


def dead_letters_from(insight_docs: DataFrame, entity_docs: DataFrame, hourly_docs: DataFrame) -> DataFrame:
    return (
        insight_dead_letters(insight_docs)
        .unionByName(entity_dead_letters(entity_docs))
        .unionByName(hourly_dead_letters(hourly_docs))
    )


def dead_letters(spark: SparkSession, root: str) -> DataFrame:
    """(source, seq, reason, fetched_at) of every insight, entity and hourly document that fails to load."""
    return dead_letters_from(
        read_table(spark, root, INSIGHT_DOCS),
        read_table(spark, root, ENTITY_DOCS),
        read_table(spark, root, HOURLY_DOCS),
    )
