"""Small made-up tables with odd rows: nulls, empty texts, repeated rows, a very long text, extra columns."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, source string, size string, hash int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(n))


def documents(spark, texts=(), schema=SCHEMA):
    """The given texts and then odd ones, with columns whose names operators use themselves."""
    rng = random.Random(5)
    long_text = "\t\n".join(sentence(rng, 40) for _ in range(1500))
    odd = [None, "", "  \n", "one", "same row", "same row", "<|endoftext|> Ǆ ß", long_text]
    rows = [(i, text, None if i % 4 == 3 else f"s{i % 4}", "x", 1) for i, text in enumerate([*texts, *odd])]
    return spark.createDataFrame([*rows, rows[-3]], schema)


def empty(spark, schema=SCHEMA):
    return spark.createDataFrame([], schema)
