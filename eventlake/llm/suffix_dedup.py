"""Removing long passages that occur earlier in the corpus.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier.
Sorting the suffixes of a whole corpus would be needless, as most of it is
unique, so the work narrows down first:

1. Anchors.  Of the 32-byte grams inside each string the one with the least hash
   is its anchor; equal strings have equal anchors at the same place.  An anchor
   travels with a hash of its surroundings, which hold every string it stands for.
2. Where anchor and surroundings both occurred before, all of the surroundings
   are repeats.  Of equal surroundings only the first goes on, and only if the
   same anchor also has others.
3. These few stretches of text are dealt out by anchor.  In each shard a suffix
   array, built by induced sorting, brings equal strings together; all but the
   earliest are repeats.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.suffix_array import permuted_common_prefixes, suffix_array
from eventlake.llm.text import stored, whole_text
from eventlake.llm.word_arrays import SPREAD, mixed, text_slices

LENGTH = 100
GRAM = 32
#: How far before its anchor a string may start.
LEAD = LENGTH - GRAM
#: Stands for what lies outside a text.
OUTSIDE = 256
LETTERS = mixed(np.arange(1, OUTSIDE + 2, dtype=np.uint64) * SPREAD[0])


def find_anchors(letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places, hashes and surroundings' hashes of the anchors in ``letters``.

    ``letters`` are bytes, with at least ``LENGTH`` times ``OUTSIDE`` around each text.
    """
    hashes, wide = LETTERS[letters], None
    for level, span in enumerate((1, 2, 4, 8, 16, 32)):
        wide = hashes[:-span] * (SPREAD[level % 3] + np.uint64(2 * level)) + hashes[span:]
        if span == GRAM // 2:
            grams = mixed(wide)
        hashes = wide
    least = grams
    for span in (1, 2, 4, 8, 16, 32):
        least = np.minimum(least[:-span], least[span:])
    count = len(letters) - LENGTH + 1
    least = np.minimum(least[:count], least[LEAD + 1 - 64 :][:count])
    outside = np.concatenate(([0], np.cumsum(letters == OUTSIDE)))
    least[outside[LENGTH:] != outside[:-LENGTH]] = 0
    most = np.concatenate((np.zeros(LEAD, np.uint64), least))
    for span in (1, 2, 4, 8, 16, 32):
        most = np.maximum(most[:-span], most[span:])
    most = np.maximum(most[:-(LEAD + 1 - 64)], most[LEAD + 1 - 64 :])
    places = np.flatnonzero((most == grams[: len(most)]) & (most > 0))
    around = mixed(mixed(wide[places - LEAD] * SPREAD[0] + wide[places - LEAD + 64]) * SPREAD[1] + wide[places + LENGTH - 64])
    return places, grams[places], around


def _anchor_rows(texts: DataFrame, chunk: int = 400_000) -> DataFrame:
    """``gram``, ``around``, ``id`` and ``at`` of every anchor."""
    gap = np.full(LENGTH, OUTSIDE, np.uint16)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, part in text_slices(batches, chunk):
            pieces = [gap]
            for text in part:
                pieces += [np.frombuffer(text, np.uint8).astype(np.uint16), gap]
            letters = np.concatenate(pieces)
            starts = np.cumsum([LENGTH, *(len(text) + LENGTH for text in part[:-1])])
            for first in range(0, len(letters), chunk):
                # Anchors near the edges of a chunk need what lies around it.
                low = max(0, first - 2 * LENGTH)
                places, grams, around = find_anchors(letters[low : first + chunk + 2 * LENGTH])
                places += low
                own = (places >= first) & (places < first + chunk)
                owner = np.searchsorted(starts, places[own], "right") - 1
                columns = [
                    pa.array(grams[own].view(np.int64)),
                    pa.array(around[own].view(np.int64)),
                    rows["id"].take(pa.array(owner)),
                    pa.array((places[own] - starts[owner]).astype(np.int32)),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "around", "id", "at"])

    return texts.mapInArrow(run, f"gram long, around long, id {texts.schema['id'].dataType.simpleString()}, at int")


def _repeated_parts(stretches: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Where stretches hold strings whose hash the shard has twice: stretch, place in it, and those bytes."""
    sizes = np.array([len(s) for s in stretches])
    hashes = LETTERS[np.frombuffer(b"".join(stretches), np.uint8)]
    for level, span in enumerate((1, 2, 4, 8, 16, 32)):
        hashes = hashes[:-span] * (SPREAD[level % 3] + np.uint64(2 * level)) + hashes[span:]
    count = max(0, int(sizes.sum()) - LENGTH + 1)
    hashes = mixed(hashes[:count] * SPREAD[0] + hashes[LENGTH - 64 :][:count])
    bounds = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(sizes)), sizes)[:count]
    whole = np.flatnonzero(np.arange(count) + LENGTH <= bounds[owner] + sizes[owner])
    _, same, times = np.unique(hashes[whole], return_inverse=True, return_counts=True)
    found = whole[times[same] > 1]
    opens = np.flatnonzero(np.diff(found, prepend=-2) != 1) if len(found) else found
    # Strings of two neighbouring stretches never follow on directly: the last of a stretch ends with it.
    first, last = found[opens], found[np.append(opens[1:], len(found))[: len(opens)] - 1]
    within = owner[first]
    start = first - bounds[within]
    parts = [stretches[i][a:b] for i, a, b in zip(within.tolist(), start.tolist(), (start + last - first + LENGTH).tolist())]
    return within, start, parts


def repeats_in_shard(stretches: list[bytes], rank: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Repeats in the shard: the stretch each is in, and where it starts and ends there.

    Stretch i is from document ``rank[i]``, place ``first[i]``.  Parts without
    a repeated string are left out, and of equal parts only the earliest goes
    on; the others are repeats as they are.  What then still shares a string
    with another part, or holds one twice, is sorted.
    """
    owner, start, parts = _repeated_parts(stretches)
    places = list(zip(rank[owner].tolist(), (first[owner] + start).tolist()))
    earliest: dict[bytes, int] = {}
    copies: list[int] = []
    for i in sorted(range(len(parts)), key=places.__getitem__):
        # Stretches of one document overlap, so the same place may come up twice.
        if places[earliest.setdefault(parts[i], i)] != places[i]:
            copies.append(i)
    ends = start + np.array([len(p) for p in parts], np.int64)
    single = np.array(list(earliest.values()), np.int64)
    within, offset, contested = _repeated_parts(list(earliest)) if earliest else (single, single, [])
    if not contested:
        return owner[copies], start[copies], ends[copies]
    source = single[within]
    inside, at = _sorted_repeats(contested, rank[owner[source]], (first[owner] + start)[source] + offset)
    at = at + offset[inside] + start[source[inside]]
    return (
        np.concatenate((owner[copies], owner[source[inside]])),
        np.concatenate((start[copies], at)),
        np.concatenate((ends[copies], at + LENGTH)),
    )


def _sorted_repeats(parts: list[bytes], rank: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Strings that also start earlier, found side by side in the suffix array of ``parts``."""
    sizes = np.array([len(p) for p in parts])
    bounds = np.cumsum(sizes + 1) - sizes - 1
    letters = np.frombuffer(b"\0".join([*parts, b""]), np.uint8).astype(np.int64) + 2
    letters[bounds + sizes] = 1
    order = suffix_array(np.append(letters, 0), 258)[1:]
    shared = permuted_common_prefixes(letters, order, LENGTH)
    group = np.cumsum(shared[order] < LENGTH)
    owner = np.searchsorted(bounds, order, "right") - 1
    at = order - bounds[owner]
    whole = at + LENGTH <= sizes[owner]
    return _all_but_earliest(group[whole], owner[whole], at[whole], rank, first)


def _all_but_earliest(group, owner, at, rank, first) -> tuple[np.ndarray, np.ndarray]:
    """Of the strings in each group, those that do not start at its earliest place."""
    place = np.lexsort((first[owner] + at, rank[owner], group))
    group, owner, at = group[place], owner[place], at[place]
    start = first[owner] + at
    opens = np.concatenate(([True], group[1:] != group[:-1]))[: len(group)]
    head = np.maximum.accumulate(np.where(opens, np.arange(len(group)), 0))
    later = (rank[owner] != rank[owner[head]]) | (start != start[head])
    return owner[later], at[later]


def repeats_of_one_anchor(stretches: list[bytes], anchors: np.ndarray, rank: np.ndarray, first: np.ndarray):
    """The same for many stretches around one anchor, which stands at ``anchors[i]`` in stretch i.

    Equal strings then have the anchor at the same place, so each place is
    compared on its own and takes 100 bytes per stretch.
    """
    sizes = np.array([len(s) for s in stretches])
    for before in range(LEAD + 1):
        owner = np.flatnonzero((anchors >= before) & (anchors - before + LENGTH <= sizes))
        at = anchors[owner] - before
        strings = np.array([stretches[i][a : a + LENGTH] + b"." for i, a in zip(owner.tolist(), at.tolist())], f"S{LENGTH + 1}")
        if len(strings):
            owner, at = _all_but_earliest(np.unique(strings, return_inverse=True)[1], owner, at, rank, first)
            yield owner, at, at + LENGTH


def _shard_repeats(stretches: DataFrame, shard_bytes: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of repeats among stretches of text dealt out by anchor."""

    def judged(gram: np.ndarray, part: pa.Table) -> Iterator[pa.RecordBatch]:
        texts, ids = part["stretch"].to_pylist(), part["id"].combine_chunks()
        rank = pc.rank(ids, tiebreaker="dense").to_numpy().astype(np.int64)
        first, anchors = part["first"].to_numpy().astype(np.int64), part["at"].to_numpy().astype(np.int64)
        if gram[0] == gram[-1] and sum(map(len, texts)) > shard_bytes:
            found = repeats_of_one_anchor(texts, anchors - first, rank, first)
        else:
            found = [repeats_in_shard(texts, rank, first)]
        for owner, start, end in found:
            places = [pa.array((first[owner] + at).astype(np.int32)) for at in (start, end)]
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owner)), *places], ["id", "start", "end"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch["stretch"].nbytes
            if size > shard_bytes:
                table = pa.Table.from_batches(held)
                gram = table["gram"].to_numpy()
                kept = int(np.searchsorted(gram, gram[-1]))  # the last anchor may go on in the next batch
                yield from shards(table.slice(0, kept))
                held, size = table.slice(kept).to_batches(), 0
        if held:
            yield from shards(pa.Table.from_batches(held))

    def shards(table: pa.Table) -> Iterator[pa.RecordBatch]:
        gram = table["gram"].to_numpy()
        most, start = shard_bytes // (LEAD + LENGTH), 0
        while start < len(gram):
            end = int(np.searchsorted(gram, gram[start], "right"))
            if end - start <= most and start + most < len(gram):
                end = max(end, int(np.searchsorted(gram, gram[start + most])))
            elif end - start <= most:
                end = len(gram)
            yield from judged(gram[start:end], table.slice(start, end - start))
            start = end

    kind = stretches.schema["id"].dataType.simpleString()
    return stretches.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, f"id {kind}, start int, end int")


def remove_repeats(docs: DataFrame, shard_bytes: int = 300_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes left).

    Every byte goes that lies in a string of 100 bytes which also starts earlier:
    in a document with a smaller id, or further up in the same one.  Strings do
    not reach across documents and are judged on the input.  NULL counts as the
    empty text; texts under 100 bytes stay as they are.  Ids are unique; a
    repeated row repeats its document's result.  An empty table gives an empty
    result.

    A shard of ``shard_bytes`` gets one suffix array; an anchor with more text
    than that is compared string by string instead.
    """
    texts = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    same = Window.partitionBy("gram")
    in_order = same.orderBy("around", "id", "at")
    marks = stored(
        _anchor_rows(texts)
        .withColumn("before", F.lag(F.struct("around", "id", "at")).over(in_order))
        # A repeated row holds the same place once more, which is no copy.
        .withColumn("is_copy", F.coalesce((F.col("before.around") == F.col("around")) & (F.struct("before.id", "before.at") != F.struct("id", "at")), F.lit(False)))
        .withColumn("contested", F.min("around").over(same) != F.max("around").over(same))
        .where("is_copy or contested")
        .select("id", "at", "gram", "is_copy"),
        "anchors",
    )

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                text = batch["text"][row].as_buffer()
                size, anchors = text.size, batch["anchors"][row].values
                at = anchors.field("at").to_numpy()
                first, end = np.maximum(at - LEAD, 0), np.minimum(at + LENGTH, size)
                columns = [
                    anchors.field("gram"),
                    pa.array([batch["id"][row].as_py()] * len(at), batch["id"].type),
                    pa.array(at),
                    pa.array(first.astype(np.int32)),
                    pa.array([text[a:b].to_pybytes() for a, b in zip(first.tolist(), end.tolist())], pa.binary()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["gram", "id", "at", "first", "stretch"])

    contested = marks.where("not is_copy").groupBy("id").agg(F.collect_list(F.struct("at", "gram")).alias("anchors"))
    stretches = texts.join(contested, "id").mapInArrow(cut, f"gram long, id {kind}, at int, first int, stretch binary")

    repeats = (
        marks.where("is_copy")
        .select("id", F.greatest(F.col("at") - LEAD, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("end"))
        .unionByName(_shard_repeats(stretches, shard_bytes))
        .groupBy("id")
        .agg(F.collect_set(F.struct("start", "end")).alias("repeats"))
    )

    def strip(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, contents in text_slices([batch]):
                figures, kept = [], []
                for text, found in zip(contents, part["repeats"]):
                    edges = np.zeros(len(text) + 1, np.int32)
                    if found.is_valid:
                        np.add.at(edges, found.values.field("start").to_numpy(), 1)
                        np.add.at(edges, np.minimum(found.values.field("end").to_numpy(), len(text)), -1)
                    gone = np.cumsum(edges)[:-1] > 0
                    spans = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
                    figures.append((len(text), int(gone.sum()), int(spans)))
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if spans else text)
                columns = [pa.array([f[i] for f in figures], pa.int64()) for i in range(3)]
                yield pa.RecordBatch.from_arrays([part["id"], *columns, pa.array(kept, pa.binary())], ["id", "n_bytes", "n_removed", "n_spans", "kept"])

    result = texts.join(repeats, "id", "left").mapInArrow(strip, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
    return result.withColumnRenamed("id", id_col)
