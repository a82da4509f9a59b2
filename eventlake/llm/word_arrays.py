"""Words of many texts at once, as numpy arrays inside a task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

#: Odd constants that spread the bits of combined hashes.
SPREAD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F), np.uint64(0x165667B19E3779F9))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the whole 64-bit result."""
    values = (values ^ (values >> np.uint64(31))) * SPREAD[1]
    return values ^ (values >> np.uint64(29))


@dataclass
class Words:
    """Words of a batch of texts: ``codes`` are places in ``distinct``; text i owns ``bounds[i]:bounds[i + 1]``."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        return np.fromiter(map(xxhash.xxh64_intdigest, self.distinct), np.uint64, len(self.distinct))

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def read_words(texts: Iterable[bytes], end: bytes | None = None) -> Words:
    """Splits UTF-8 ``texts`` at ASCII white space; ``end`` is added after each text if given."""
    places: dict[bytes, int] = {}
    codes: list[int] = []
    bounds = [0]
    for text in texts:
        codes += [places.setdefault(word, len(places)) for word in text.split()]
        if end is not None:
            codes.append(places.setdefault(end, len(places)))
        bounds.append(len(codes))
    return Words(list(places), np.array(codes, np.int64), np.array(bounds, np.int64))


def text_slices(batches: Iterable[pa.RecordBatch], most_bytes: int = 4_000_000) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cuts batches into runs of rows whose ``text`` has about ``most_bytes``; one long text is a run of its own."""
    for batch in batches:
        sizes = batch["text"].cast(pa.binary())
        ends = np.cumsum([len(x.as_buffer()) for x in sizes], dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            done = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, done + most_bytes, "right")))
            part = batch.slice(start, stop - start)
            yield part, part["text"].cast(pa.binary()).to_pylist()
            start = stop
