"""Near-duplicates by SimHash with deletion-variant signatures.

Fingerprints of 64 bits link when they differ in at most four.  Cut into three
segments, one segment of such a pair then differs in at most one bit.  Every
fingerprint is filed once per bit position, under its segment with that bit
left out, so each linked pair meets under some entry; whoever meets is compared
in full.

Equal fingerprints are filed once.  Of the fingerprints that meet under one
entry only enough links leave to hold the linked ones together, so a large
group of near copies makes links in proportion to its size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import settled, whole_text
from eventlake.operators.components import component_minimum

#: First bit and width of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Up to this many fingerprints under one entry are compared all at once.
SMALL_ENTRY = 32


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """The SimHash of UTF-8 ``text`` in ASCII lower case; 0 without words.

    A bit is set if over half of the shingle hashes have it set.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans), np.uint64)
    votes = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        block = hashes[at : at + 65536].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every document."""
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary()).to_pylist()
            values = np.array([fingerprint(text, shingle_words) for text in texts], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(values.view(np.int64))], ["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def _spanning_links(members: np.ndarray, most_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that hold together whatever is linked among ``members``.

    Each member, once reached, takes its unreached neighbours out of the rest.
    """
    rest = members
    while len(rest):
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            one = reached.pop()
            near = np.bitwise_count(rest ^ one) <= most_bits
            if near.any():
                found = rest[near]
                yield np.full(len(found), one), found
                reached.extend(found)
                rest = rest[~near]


def _links_under_entries(entries: np.ndarray, prints: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between fingerprints with equal entries; ``entries`` is sorted."""
    starts = np.flatnonzero(np.concatenate(([True], entries[1:] != entries[:-1])))
    sizes = np.diff(np.append(starts, len(entries)))
    links = [(prints[:0], prints[:0])]
    small = sizes <= SMALL_ENTRY
    last = np.repeat(np.where(small, starts + sizes, 0), sizes)
    at, step = np.arange(len(entries)), 1
    while len(at := at[at + step < last[at]]):
        near = np.bitwise_count(prints[at] ^ prints[at + step]) <= most_bits
        links.append((prints[at[near]], prints[at[near] + step]))
        step += 1
    for start, size in zip(starts[~small], sizes[~small]):
        links.extend(_spanning_links(prints[start : start + size], most_bits))
    left, right = (np.concatenate(side) for side in zip(*links))
    return left, right


def fingerprint_links(prints: DataFrame, most_bits: int = 4) -> DataFrame:
    """Links ``src``, ``dst`` that connect all distinct ``fingerprint`` values within ``most_bits``."""
    if most_bits > 5:
        raise ValueError("with three segments one is sure to differ in at most one bit only up to 5 bits")
    one = F.col("fingerprint")
    entries = [
        (
            F.shiftrightunsigned(one, first).bitwiseAND(((1 << width) - 1) & ~(1 << bit))
            + F.lit((first + bit) << 22)
        ).cast("int")
        for first, width in SEGMENTS
        for bit in range(width)
    ]
    filed = prints.select("fingerprint").distinct().select(F.explode(F.array(*entries)).alias("entry"), "fingerprint")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            entry, value = batch["entry"].to_numpy(), batch["fingerprint"].to_numpy().view(np.uint64)
            # The last entry may go on in the next batch.
            cut = int(np.searchsorted(entry, entry[-1])) if len(entry) else 0
            if cut or (held and len(entry) and held[-1][0][-1] != entry[-1]):
                held.append((entry[:cut], value[:cut]))
                yield links(held)
                held = []
            held.append((entry[cut:], value[cut:]))
            held = [part for part in held if len(part[0])]
        if held:
            yield links(held)

    def links(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        left, right = _links_under_entries(*(np.concatenate(side) for side in zip(*parts)), most_bits)
        return pa.RecordBatch.from_arrays([pa.array(left.view(np.int64)), pa.array(right.view(np.int64))], ["src", "dst"])

    return filed.repartition("entry").sortWithinPartitions("entry").mapInArrow(run, "src long, dst long")


def near_duplicates(
    docs: DataFrame, shingle_words: int = 4, most_bits: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (long) and ``component_id``.

    ``component_id`` is the least id reachable over links of at most
    ``most_bits`` differing bits, the document's own included.  NULL and blank
    texts have fingerprint 0 and link like any other; repeated rows repeat
    their result; an empty table gives an empty result.
    """
    prints = settled(fingerprints(docs, shingle_words, id_col, text_col))
    groups = component_minimum(fingerprint_links(prints, most_bits))
    least = prints.groupBy("fingerprint").agg(F.min("id").alias("least_id"))
    grouped = least.join(groups, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "least_id", F.coalesce("component", "fingerprint").alias("component")
    )
    ids = grouped.groupBy("component").agg(F.min("least_id").alias("component_id"))
    named = grouped.join(ids, "component").select("fingerprint", "component_id")
    return prints.join(named, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")
