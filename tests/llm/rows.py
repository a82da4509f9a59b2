"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, id string, size string, digest string, key string"


def documents(spark: SparkSession, texts: list[str | None], langs=None, sources=None) -> DataFrame:
    """Documents 0, 1, ... with these texts, and extra columns named like the operators' own."""
    langs, sources = langs or [None] * len(texts), sources or [None] * len(texts)
    rows = [(i, t, l, s, len(t or ""), "x", "x", "x", "x") for i, (t, l, s) in enumerate(zip(texts, langs, sources))]
    return spark.createDataFrame(rows, SCHEMA)


def made_up_words(rng: random.Random, count: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(count))
