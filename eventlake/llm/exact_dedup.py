"""Exact duplicates by progressive refinement.

Texts that are equal have equal lengths and equal beginnings.  The first pass
groups documents by length and by the hash of their first characters; the
second hashes the full content only where such a group holds two or more
documents.  Which groups those are goes to the second pass as a bitmap of
fixed size, so no text is ever shuffled: documents travel as ids and digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import lower_ascii, settled, whole_text

#: Bits in one row of the bitmap, as ``bitmap_construct_agg`` builds it.
ROW_BITS = 32768


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", head_chars: int = 64, bitmap_rows: int = 1024
) -> DataFrame:
    """One row per document: ``id_col``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when they are identical after lower-casing A-Z.  The
    greatest id of a group stays.  NULL texts count as empty and so equal each
    other; a NULL id never wins against another id; repeated rows (same id,
    same text) count in ``group_size`` and share one verdict.  An empty table
    gives an empty result.

    The bitmap takes ``4 * bitmap_rows`` KB on every executor.  Two groups that
    share a bit cost a needless hash, never a wrong match: only full hashes
    decide.
    """
    text = whole_text(text_col)
    head = lower_ascii(F.substring(text, 1, head_chars))
    slot = F.pmod(F.xxhash64("length", "head"), F.lit(ROW_BITS * bitmap_rows))

    shared = (
        docs.select(F.octet_length(text).alias("length"), F.xxhash64(head).alias("head"))
        .groupBy("length", "head")
        .count()
        .where("count > 1")
        .select(F.shiftright(slot, 15).alias("row"), slot.bitwiseAND(ROW_BITS - 1).alias("bit"))
        .groupBy("row")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    keyed = docs.select(
        F.col(id_col).alias("id"), text.alias("content"), F.octet_length(text).alias("length"), F.xxhash64(head).alias("head")
    ).withColumn("slot", slot)
    byte = F.expr("conv(hex(substring(bits, cast((slot & 32767) div 8 + 1 as int), 1)), 16, 10)").cast("int")
    is_shared = F.coalesce(F.expr("1 << cast(slot & 7 as int)").bitwiseAND(byte) != 0, F.lit(False))
    hashed = settled(
        keyed.join(F.broadcast(shared), F.shiftright("slot", 15) == F.col("row"), "left").select(
            "id", F.when(is_shared, F.unhex(F.sha2(lower_ascii(F.col("content")), 256))).alias("digest")
        )
    )

    candidates = hashed.where("digest is not null")
    groups = candidates.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    grouped = candidates.join(groups, "digest").select("id", "keep_id", "group_size")
    alone = hashed.where("digest is null").select("id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"))
    return grouped.unionByName(alone).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept")
    )
