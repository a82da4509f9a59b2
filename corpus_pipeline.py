"""From raw documents to token ids of a training mix.

Documents without a recognisable language go; of texts that are equal, and
then of texts that are nearly equal, one stays; the sources are mixed to their
weights; and the mix is encoded.  Each stage takes ``(spark, docs, root)`` and
works on all that the one before it kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.bpe import encode_documents
from eventlake.llm.exact_dedup import exact_duplicates
from eventlake.llm.language_id import UNKNOWN, fit_languages, identify_languages
from eventlake.llm.simhash import near_duplicates
from eventlake.llm.source_mixing import mix_sources
from eventlake.session import new_run_folder
from eventlake.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language; blank texts and texts without letters go."""
    languages = identify_languages(docs, fit_languages(docs))
    return docs.join(languages.where(F.col("lang_pred") == UNKNOWN), "doc_id", "left_anti").select(docs.columns)


def one_of_equal_texts(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of documents with the same text, the one with the greatest id."""
    return docs.join(exact_duplicates(docs).where("not kept"), "doc_id", "left_anti").select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near copies, the document with the least id."""
    groups = near_duplicates(docs, shingle_words=4, most_bits=4)
    return docs.join(groups.where("doc_id != component_id"), "doc_id", "left_anti").select(docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them.

    Documents stay whole: one that the budget cuts through comes in if at least
    half of it is inside.
    """
    copies = F.round(F.col("taken") / F.col("size")).cast("int")
    mix = mix_sources(docs).where("taken > 0").select("doc_id", copies.alias("mix_copies")).dropDuplicates(["doc_id"])
    repeated = docs.join(mix.where("mix_copies > 0"), "doc_id")
    return repeated.withColumn("mix_copies", F.explode(F.sequence(F.lit(1), "mix_copies"))).select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of every document in the mix, as little-endian unsigned 32-bit integers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(docs, tokenizer).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("known_language", known_language),
    ("one_of_equal_texts", one_of_equal_texts),
    ("one_of_near_copies", one_of_near_copies),
    ("mixed_sources", mixed_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents of a data folder, each written and read again."""
    docs = read_table(spark, root, "documents")
    folder = new_run_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, root).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
