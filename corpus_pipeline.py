"""From raw documents to token files: classify, deduplicate, decontaminate, mix and encode.

Each stage takes the documents that the one before kept, written as Parquet, and returns those that it keeps;
the last returns a description of the token files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adlake.llm import decontamination, mixing, quality, similarity_join, token_files
from adlake.llm.jobs import table, tokenizer_json
from adlake.llm.storage import new_folder, stored


def classify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop junk and abusive documents."""
    score = "badness" + "_" * max(map(len, docs.columns))  # no column of the documents has this name
    return quality.kept_documents(docs, table(spark, sf_dir, "labels"), score).drop(score)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return similarity_join.one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark items."""
    return decontamination.without_leaks(docs, table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources have their target weights."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the documents as token files and describe them as read back."""
    return token_files.token_digests(spark, docs, tokenizer_json())


STAGES = [
    ("quality classifier", classify),
    ("n-gram jaccard join", deduplicate),
    ("benchmark decontamination", decontaminate),
    ("source mixing", mix),
    ("token files", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs, folder = table(spark, sf_dir, "documents"), new_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{number}")
    return docs
