"""The corpus operators applied to the tables of a data folder.

Each job takes ``(spark, root)``, reads whole tables and returns one row per
document or page.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.llm.bpe import encode_documents
from eventlake.llm.exact_dedup import exact_duplicates
from eventlake.llm.filter_audit import audit_filters
from eventlake.llm.html_extraction import extract_articles
from eventlake.llm.language_id import fit_languages, identify_languages
from eventlake.llm.license_scan import scan_licenses
from eventlake.llm.lm_scoring import score_documents
from eventlake.llm.quality_rules import judge_documents
from eventlake.llm.simhash import near_duplicates
from eventlake.llm.source_mixing import mix_sources
from eventlake.llm.suffix_dedup import remove_repeats
from eventlake.llm.text import lower_ascii, whole_text
from eventlake.llm.token_counts import count_tokens
from eventlake.sources.tables import read_table


def _fold(folds: int) -> Column:
    """Documents dealt into folds by the CRC-32 of their id, to hold some out of training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document, and the text decoded from them, as digests.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return encode_documents(read_table(spark, root, "documents"), path).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of training."""
    docs = read_table(spark, root, "documents")
    network = fit_languages(docs, usable=_fold(5) != 0)
    return identify_languages(docs, network).select("doc_id", (_fold(5) == 0).alias("held_out"), "lang_pred", "score")


def exact_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which documents repeat another's text, with the digest of each normalised text."""
    docs = read_table(spark, root, "documents")
    digests = docs.select("doc_id", F.sha2(lower_ascii(whole_text("text")), 256).alias("text_sha256"))
    return exact_duplicates(docs).join(digests, "doc_id")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near copies it is in."""
    groups = near_duplicates(read_table(spark, root, "documents"), shingle_words=4, most_bits=4)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources takes."""
    return mix_sources(read_table(spark, root, "documents"))


def document_likelihoods(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is under word and word-pair counts of six sevenths of the corpus."""
    scores = score_documents(read_table(spark, root, "documents"), training=_fold(7) != 2)
    return scores.withColumn("held_out", _fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality figures of every document and whether it is good enough to keep."""
    return judge_documents(read_table(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages")
    texts = extract_articles(pages).withColumn("n_chars", F.char_length("text").cast("long"))
    return texts.join(pages.select("page_id", "url"), "page_id").select("page_id", "url", "text", "n_chars")


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices in all documents, with their coverage and place."""
    return scan_licenses(read_table(spark, root, "documents"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long passages that occur earlier."""
    stripped = remove_repeats(read_table(spark, root, "documents"))
    return stripped.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_counts(spark: SparkSession, root: str, tokenizer_dir: str | None = None, limit: int = 2048) -> DataFrame:
    """Tokens of every document, and how many characters of it fit into ``limit`` tokens.

    The tokenizer's folder defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(read_table(spark, root, "documents"), path, limit).drop("changes")


def filter_order_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per language, what each quality filter removes in every order in which the filters can run."""
    return audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
