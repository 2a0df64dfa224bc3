"""The operators applied to the tables of one folder: ``documents``, ``pages``, ``benchmark``, ``embeddings``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlake.llm import (
    decontamination,
    languages,
    mixing,
    quality,
    secret_scan,
    similarity_join,
    token_counts,
    token_files,
    url_filter,
    vector_search,
    warc,
)
from adlake.llm.storage import bound_batches

URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` in the folder ``root``; sets the session up for rows that hold whole texts."""
    bound_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_json() -> str:
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Documents as token files, described per document as read back."""
    return token_files.token_digests(spark, table(spark, root, "documents"), tokenizer_json())


def mix_report(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of the sources takes."""
    return mixing.mix_report(table(spark, root, "documents"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the url filter lets in."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold benchmark items."""
    return decontamination.find_leaks(table(spark, root, "documents"), table(spark, root, "benchmark"))


def kept_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents that the quality classifier keeps: doc_id and the probability of being bad."""
    kept = quality.kept_documents(table(spark, root, "documents"), table(spark, root, "labels"))
    return kept.select("doc_id", "badness")


def unigram_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    scores = token_counts.piece_scores(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, root, "documents"), scores)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.secret_digests(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector, by the inner product of components in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(256 * x.cast("double")).cast("double"))
    finite = vector_search.usable(F.col("embedding"))
    vectors = table(spark, root, "embeddings").where(finite).select("vec_id", steps.alias("vector"))
    found = vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)
    return found.withColumn("score", F.col("score").cast("long"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose four-word shingles overlap by 85 percent or more."""
    return similarity_join.near_duplicates(table(spark, root, "documents"), n=4, percent=85)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages as WARC records, described as read back from the archives."""
    pages = table(spark, root, "pages").select("page_id", "url", F.encode("html", "UTF-8").alias("payload"))
    return warc.archived(pages)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The languages of every document, learned from two thirds of them."""
    return languages.identified(table(spark, root, "documents"))
