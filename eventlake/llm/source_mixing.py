"""Mixing sources to target weights.

Every document gets a hash-random key; within its source the documents are
laid out by that key, a running total of their words is taken, and the source
is cut where its budget ends.  A budget above the source's size starts over at
the first document.

A source may hold most of the corpus, so its key range is cut into as many
slices as each slice then has documents.  Slices are totalled first; the running total
inside a slice then starts from the sum of those before it, and no task sees
more than one slice of a source at a time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.text import WORD, settled, whole_text


def _source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Adds ``target`` to one row per source with its total ``source_size``.

    The budget, ``share`` of all words, is dealt by weight.  No source gets
    over ``most`` times its size; what it leaves is dealt again by weight among
    the rest.  That ends at one common level: each source gets the lesser of its
    limit and ``level * weight``, so the level is found from running sums over
    the sources ordered by the level at which each is full.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("full_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    full = F.col("is_full")
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int")))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
        .withColumn(
            "is_full",
            F.sum("limit").over(by_level)
            + F.col("full_at") * (F.sum("weight").over(everything) - F.sum("weight").over(by_level))
            <= F.col("budget"),
        )
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum(F.when(full, F.col("limit"))).over(everything), F.lit(0.0)))
            / F.sum(F.when(~full, F.col("weight"))).over(everything),
        )
        .withColumn("target", F.when(full, F.col("limit")).otherwise(F.least("limit", F.col("level") * F.col("weight"))))
        .select("source", "source_size", "documents", "target")
    )


def _slice_of(key: Column, slices: Column) -> Column:
    """Which of ``slices`` equal ranges the 31-bit ``key`` falls in."""
    return F.shiftright(key * slices, 31)


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: ``id_col``, ``size``, ``source_size``, ``target``, ``taken``.

    Sources are ordered by code point, NULL last (a source of its own), and
    take ``weights`` in turn.  ``taken`` counts the words of the document that
    the mix takes, repeats included; per source they add up to the rounded
    target.  At most one document of a source is cut through by the budget and
    is taken in part.  Sizes are word counts; NULL and blank texts have none and
    nothing is taken of them.  The same table and seed give the same mix;
    repeated rows are separate documents.  An empty table gives an empty mix.
    """
    sized = settled(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.regexp_count(whole_text(text_col), F.lit(WORD)).cast("long").alias("size"),
        ).withColumn("key", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 33))
    )
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = _source_targets(totals, weights, share, most).select(
        F.col("source").alias("target_source"),
        "source_size",
        "target",
        F.monotonically_increasing_id().alias("source_no"),
        F.ceil(F.sqrt("documents")).alias("slices"),
    )
    targets = settled(targets)
    placed = sized.join(targets, F.col("source").eqNullSafe(F.col("target_source"))).select(
        "id", "size", "key", "source_no", "source_size", "target", _slice_of(F.col("key"), F.col("slices")).alias("slice")
    )

    earlier = Window.partitionBy("source_no").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("source_no", "slice")
        .agg(F.sum("size").alias("slice_size"))
        .select("source_no", "slice", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)).alias("offset"))
    )
    inside = Window.partitionBy("source_no", "slice").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.expr("cast(round(target) as long) div source_size")).otherwise(0)
    before = F.col("offset") + F.col("running") - F.col("size")
    last_epoch = F.greatest(F.lit(0), F.least("size", budget - epochs * F.col("source_size") - before))
    return (
        placed.withColumn("running", F.sum("size").over(inside))
        .join(offsets, ["source_no", "slice"])
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            (epochs * F.col("size") + last_epoch).cast("long").alias("taken"),
        )
    )
