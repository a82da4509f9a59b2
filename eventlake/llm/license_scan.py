"""Licence notices in documents, by an index of rare words and banded alignment.

The templates are few: of each, so many of its rarest words go into an inverted
index that no match can lack them all.  A document that holds one of these words
is a candidate where it does, and there the template is aligned with the document
within a narrow band, which allows for words changed, added or left out.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.license_texts import TEMPLATES
from eventlake.llm.text import whole_text
from eventlake.llm.word_arrays import read_words, text_slices

WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
#: Turns punctuation into spaces and A-Z into lower case.
WORDS_ONLY = bytes(ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32 for b in range(256))


def _word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, the text each is in, and its place there."""
    words = read_words(text.translate(WORDS_ONLY) for text in texts)
    owners = words.owners()
    return words.hashes()[words.codes], owners, np.arange(len(owners)) - words.bounds[owners]


def rare_word_index(templates: dict[str, list[bytes]], least_coverage: float) -> dict[int, list[tuple[str, int]]]:
    """Hash of a word -> (template, place), for one place more of each template than a match may miss.

    Words in few templates come first, and of these the long ones.
    """
    spread = Counter(word for words in templates.values() for word in set(words))
    index = defaultdict(list)
    for name, words in templates.items():
        missed = sum(matches >= least_coverage * len(words) for matches in range(len(words)))
        rarest = sorted(range(len(words)), key=lambda at: (spread[words[at]], -len(words[at]), at))
        for at in rarest[: missed + 1]:
            index[xxhash.xxh64_intdigest(words[at])].append((name, at))
    return dict(index)


def align(template: list[bytes], words: list[bytes], shift: int, band: int) -> tuple[int, int, int]:
    """Matched words, first and last matched word of the best alignment with ``words``.

    Template word i may meet words i + shift - band to i + shift + band.  A match
    earns 2; a word changed, added or left out costs 1.
    """
    nothing = (0, 0, -1, -1)  # score, matches, first and last matched word
    row, best = [nothing] * (2 * band + 1), nothing
    for i, wanted in enumerate(template):
        new = []
        for offset in range(2 * band + 1):
            at = i + shift - band + offset
            score, matches, first, last = row[offset]
            if 0 <= at < len(words) and words[at] == wanted:
                cell = (score + 2, matches + 1, first if matches else at, at)
            else:
                cell = (score - 1, matches, first, last)
            if offset and new[-1][0] - 1 > cell[0]:
                cell = (new[-1][0] - 1, *new[-1][1:])
            if offset < 2 * band and row[offset + 1][0] - 1 > cell[0]:
                cell = (row[offset + 1][0] - 1, *row[offset + 1][1:])
            new.append(cell if cell[0] > 0 else nothing)
        row = new
        best = max(best, *row)
    return best[1:]


def scan_licenses(
    docs: DataFrame,
    templates: dict[str, str] = TEMPLATES,
    least_coverage: float = 0.8,
    band: int = 4,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per notice found: ``id_col``, ``license``, ``coverage``, ``start``, ``end``.

    ``coverage`` is the share of the template's words that the alignment matches,
    at least ``least_coverage``; ``start`` and ``end`` bound the matched span in
    code points.  The band is ``band`` words to each side, and narrower for short
    templates.  Case and punctuation do not matter.  A document may hold a
    notice several times and gives a row for each.  Where notices overlap only
    the best match counts: the one with the most words matched, less the words
    that only the template or only the document has.  Documents without one, NULL
    texts included, give none.  Repeated rows repeat their matches.
    """
    wanted = {name: text.encode().translate(WORDS_ONLY).split() for name, text in templates.items()}
    index = rare_word_index(wanted, least_coverage)
    known = np.array(sorted(index), np.uint64)
    vocabulary = {name: frozenset(words) for name, words in wanted.items()}
    ranks = {name: rank for rank, name in enumerate(templates)}
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def found_in(text: bytes, hits: list[tuple[int, int]]) -> Iterator[tuple[str, float, int, int]]:
        places = list(WORD.finditer(text))
        words = [m.group().lower() for m in places]
        shifts = defaultdict(set)
        for word, at in hits:
            for name, place in index[word]:
                shifts[name].add(at - place)
        matched = []
        for name, starts in shifts.items():
            last = None
            reach = min(band, len(wanted[name]) // 4)
            for shift in sorted(starts):
                if last is not None and shift - last <= reach // 2:
                    continue  # the band of the last alignment covers it
                near = words[max(0, shift - reach) : max(0, shift + len(wanted[name]) + reach)]
                if sum(map(vocabulary[name].__contains__, near)) < least_coverage * len(wanted[name]):
                    continue  # too few of its words are there to match
                last = shift
                matches, first, end = align(wanted[name], words, shift, reach)
                if matches >= least_coverage * len(wanted[name]):
                    misses = len(wanted[name]) + end + 1 - first - 2 * matches
                    matched.append((misses - matches, ranks[name], first, end, name, matches / len(wanted[name])))
        taken = bytearray(len(words))
        for _, _, first, end, name, coverage in sorted(matched):
            if taken.find(1, first, end + 1) < 0:
                taken[first : end + 1] = b"\1" * (end + 1 - first)
                start = len(text[: places[first].start()].decode("utf-8", "replace"))
                size = len(text[places[first].start() : places[end].end()].decode("utf-8", "replace"))
                yield name, coverage, start, start + size

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, texts in text_slices(batches):
            hashes, owners, at = _word_hashes(texts)
            hit = np.flatnonzero(np.isin(hashes, known))
            hits = defaultdict(list)
            for word, owner, place in zip(hashes[hit].tolist(), owners[hit].tolist(), at[hit].tolist()):
                hits[owner].append((word, place))
            found = [(owner, *match) for owner, own in hits.items() for match in found_in(texts[owner], own)]
            owner, name, coverage, start, end = zip(*found) if found else ((),) * 5
            columns = [
                part["id"].take(pa.array(owner, pa.int64())),
                pa.array(name, pa.string()),
                pa.array(coverage, pa.float64()),
                pa.array(start, pa.int64()),
                pa.array(end, pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "license", "coverage", "start", "end"])

    kind = rows.schema["id"].dataType.simpleString()
    result = rows.mapInArrow(run, f"id {kind}, license string, coverage double, start long, end long")
    return result.withColumnRenamed("id", id_col)
