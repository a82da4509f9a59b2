"""What each filter of a chain removes, for every order in which the chain can run.

A document's failed filters form a mask.  For every mask one big integer is
prepared whose 64-bit fields say, for each order of the filters and each step,
whether that step removes such a document.  Tasks add these integers up part by
part, so all orders are counted in one pass over the documents; a field would
overflow only beyond 2**64 documents.
"""

from __future__ import annotations

import hashlib
import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import whole_text
from eventlake.llm.word_arrays import text_slices

#: Bytes of one counter in a packed integer.
FIELD = 8
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)
SYMBOLS = set(b"#$%&*|")


def short_text(text: bytes, words: list[bytes]) -> bool:
    """Under 200 words."""
    return len(words) < 200


def repetitive_text(text: bytes, words: list[bytes]) -> bool:
    """Under half of the words are distinct."""
    return 100 * len(set(words)) < 50 * len(words)


def shouting_text(text: bytes, words: list[bytes]) -> bool:
    """Over 3 % of the characters are the capitals A-Z."""
    return 100 * len(text.translate(None, NOT_CAPITALS)) > 3 * len(text.decode())


def symbol_text(text: bytes, words: list[bytes]) -> bool:
    """Holds one of ``#$%&*|``."""
    return not SYMBOLS.isdisjoint(text)


#: Filters that look at one text, by letter; each says whether the text (UTF-8, and its words) fails.
TEXT_FILTERS: dict[str, Callable[[bytes, list[bytes]], bool]] = {
    "A": short_text,
    "B": repetitive_text,
    "C": shouting_text,
    "D": symbol_text,
}
#: The filter that fails texts which a smaller id holds as well.
COPY = "E"


def filter_orders(letters: Sequence[str]) -> list[str]:
    return ["".join(order) for order in permutations(letters)]


def packed_outcomes(letters: Sequence[str]) -> list[int]:
    """Per mask of failed filters an integer with one field per order and step, and a last field that is always 1.

    A field is 1 if that step removes such a document: its filter fails it and
    none before does.  Bit i of a mask stands for ``letters[i]``.
    """
    orders, places = filter_orders(letters), {letter: i for i, letter in enumerate(letters)}
    packed = []
    for mask in range(1 << len(letters)):
        fields = np.zeros(len(orders) * len(letters) + 1, "<u8")
        fields[-1] = 1
        for n, order in enumerate(orders):
            step = next((s for s, letter in enumerate(order) if mask >> places[letter] & 1), None)
            if step is not None:
                fields[n * len(letters) + step] = 1
        packed.append(int.from_bytes(fields.tobytes(), "little"))
    return packed


def failed_filters(docs: DataFrame, id_col: str, text_col: str, part_col: str) -> DataFrame:
    """``id``, ``part``, ``mask`` of the text filters a document fails, and ``digest`` of its text."""
    rows = docs.select(F.col(id_col).alias("id"), whole_text(part_col).alias("part"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_slices(batches):
            masks, digests = [], []
            for text in texts:
                words = text.split()
                masks.append(sum(fails(text, words) << i for i, fails in enumerate(TEXT_FILTERS.values())))
                digests.append(hashlib.sha256(text).digest())
            columns = [batch["id"], batch["part"], pa.array(masks, pa.int32()), pa.array(digests, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "mask", "digest"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, part string, mask int, digest binary")


def with_copies(failed: DataFrame) -> DataFrame:
    """Documents counted by ``part``, ``mask``, ``good`` and ``toxic``, the mask now with the copy filter.

    Copies of one text are added up before they meet, so that a text held by a
    third of all documents is a few rows by then.
    """
    kinds = ["digest", "part", "mask", "good", "toxic"]
    by_id = failed.groupBy("id", *kinds).agg(F.count("*").alias("n"))
    copies = by_id.groupBy(*kinds).agg(F.min(F.struct("id", "n")).alias("first"), F.sum("n").alias("n"))
    kind = F.struct("part", "mask", "good", "toxic", "first", "n")
    texts = copies.groupBy("digest").agg(F.min("first.id").alias("least"), F.collect_list(kind).alias("kinds"))
    each = texts.select("least", F.inline("kinds"))
    firsts = F.when(F.col("first.id").eqNullSafe(F.col("least")), F.col("first.n")).otherwise(F.lit(0))
    bit = 1 << len(TEXT_FILTERS)
    split = F.array(
        F.struct(F.col("mask").alias("mask"), firsts.alias("n")),
        F.struct(F.col("mask").bitwiseOR(bit).alias("mask"), (F.col("n") - firsts).alias("n")),
    )
    return each.select("part", "good", "toxic", F.inline(split)).where("n > 0")


def _sums(parts: dict[tuple, int], size: int) -> pa.RecordBatch:
    columns = [
        pa.array([part for part, _ in parts], pa.string()),
        pa.array([group for _, group in parts], pa.string()),
        pa.array([total.to_bytes(size, "little") for total in parts.values()], pa.binary()),
    ]
    return pa.RecordBatch.from_arrays(columns, ["part", "counted", "total"])


SUMS = "part string, counted string, total binary"


def packed_sums(counts: DataFrame, letters: Sequence[str], merge_tasks: int = 64) -> DataFrame:
    """Per ``part``, and per group counted (``all``, ``good``, ``toxic``), the sum of the packed integers."""
    outcomes = packed_outcomes(letters)
    size = FIELD * (math.factorial(len(letters)) * len(letters) + 1)

    def add_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple, int] = defaultdict(int)
        for batch in batches:
            for part, good, toxic, mask, n in zip(*(batch[c].to_pylist() for c in ("part", "good", "toxic", "mask", "n"))):
                added = outcomes[mask] * n
                for group, counts_it in (("all", True), ("good", good), ("toxic", toxic)):
                    if counts_it:
                        parts[part, group] += added
        yield _sums(parts, size)

    def add_sums(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[tuple, int] = defaultdict(int)
        for batch in batches:
            for part, group, total in zip(*(batch[c].to_pylist() for c in ("part", "counted", "total"))):
                parts[part, group] += int.from_bytes(total, "little")
        yield _sums(parts, size)

    # A task gives one integer per part; they are added up in two steps, so that no task meets those of all tasks.
    sums = counts.mapInArrow(add_documents, SUMS)
    sums = sums.repartition(merge_tasks).mapInArrow(add_sums, SUMS)
    return sums.repartition("part").mapInArrow(add_sums, SUMS)


def order_report(all_removed: np.ndarray, good: np.ndarray, toxic: np.ndarray, letters: Sequence[str]) -> dict[str, np.ndarray]:
    """The columns of one part's report, from its three unpacked sums."""
    orders, k = filter_orders(letters), len(letters)
    documents, removed = all_removed[-1], all_removed[:-1].reshape(-1, k)
    letter = np.array([[letters.index(c) for c in order] for order in orders])
    # At the first step a filter removes all that fail it, at the last step those that fail nothing else.
    fails, only, shapley = np.zeros((3, k), np.int64)
    fails[letter[:, 0]] = removed[:, 0]
    only[letter[:, -1]] = removed[:, -1]
    np.add.at(shapley, letter, removed)
    return {
        "kept": documents - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": fails[letter] - removed,
        "unique_fails": only[letter],
        "good_lost": good[:-1].reshape(-1, k),
        "toxic_lost": toxic[:-1].reshape(-1, k),
        "shapley": shapley[letter],
    }


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "lang"
) -> DataFrame:
    """One row per part of the documents, order of the filters and step of that order.

    Filters are :data:`TEXT_FILTERS` and ``E``, which fails a text that a
    document with a smaller id holds as well.  ``labels`` has ``quality`` and
    ``toxic`` by ``id_col``.  Columns count documents of the part: ``kept``
    after the step, ``removed`` by it, ``redundant`` (they fail its filter but
    were removed earlier), ``unique_fails`` (they fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed by it, with that label), and
    ``shapley`` (removed by its filter, over all orders).

    NULL texts count as empty, NULL parts as ''.  Repeated rows count as often
    as they occur and are no copies of each other, having the same id.  A
    document labelled twice is good or toxic if any of its labels says so.  An
    empty table gives an empty report.
    """
    letters = [*TEXT_FILTERS, COPY]
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    no = F.lit(False)
    marked = failed_filters(docs, id_col, text_col, part_col).join(marks, "id", "left")
    marked = marked.withColumns({"good": F.coalesce("good", no), "toxic": F.coalesce("toxic", no)})
    sums = packed_sums(with_copies(marked), letters)
    orders = filter_orders(letters)
    counted = ["kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]

    def report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[str, dict[str, np.ndarray]] = defaultdict(dict)
        for batch in batches:
            for part, group, total in zip(*(batch[c].to_pylist() for c in ("part", "counted", "total"))):
                parts[part][group] = np.frombuffer(total, "<u8").astype(np.int64)
        for part, groups in parts.items():
            none = np.zeros_like(groups["all"])
            columns = order_report(groups["all"], groups.get("good", none), groups.get("toxic", none), letters)
            steps = len(letters)
            heads = [
                pa.array([part] * len(orders) * steps, pa.string()),
                pa.array(np.repeat(orders, steps).tolist(), pa.string()),
                pa.array(np.tile(np.arange(1, steps + 1), len(orders)), pa.int32()),
            ]
            yield pa.RecordBatch.from_arrays(
                heads + [pa.array(columns[name].ravel(), pa.int64()) for name in counted],
                ["part", "filter_order", "step", *counted],
            )

    return sums.mapInArrow(report, "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in counted))
