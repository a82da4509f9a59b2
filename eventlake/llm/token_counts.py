"""Token counts of every beginning of a text, for tokenizers that mark word ends.

The encoding of a word is the only sequence of tokens in which every two
neighbours stay apart when they are merged alone.  So the last token of each
beginning of a word follows from the last tokens of shorter beginnings, and one
pass over the word gives the token count of all its beginnings.  Stored per
document, the counts say where to cut a text for a budget of tokens, or what a
part of it costs, without encoding anything again.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventlake.llm.shared_arrays import open_arrays, share_arrays
from eventlake.llm.text import whole_text
from eventlake.llm.token_tables import TextRules, merge_tables, prefix_counts
from eventlake.llm.word_arrays import text_slices

#: A stored count is the change against the beginning that is one character shorter.
CHANGE = "<i2"
#: Endings that the tokenizers split off as one piece, but only when they are whole.
CONTRACTION = re.compile("'(?:re|ve|ll|[stmd])")
SPACE, LETTER, NUMBER, SYMBOL = range(4)


class TextCounter:
    """Counts the tokens of all beginnings of texts, in a task.

    Words are remembered, so a text costs little once its words are known.
    """

    def __init__(self, rules: TextRules, tables: dict[str, np.ndarray], remembered: int = 300_000):
        self.rules, self.tables, self.remembered = rules, tables, remembered
        self._kinds: dict[int, int] = {}
        self._normal: dict[int, str] = {}
        self._words: dict[str, bytes] = {}

    def _kind(self, char: str) -> int:
        """How the tokenizer's split treats a normalised character."""
        if not self.rules.split(char):
            return SPACE
        if len(self.rules.split("a" + char)) == 1:
            return LETTER
        return NUMBER if len(self.rules.split(char * 2)) == 2 else SYMBOL

    def _changes(self, text: str) -> np.ndarray:
        """Change of the count at each character of a normalised text without added tokens."""
        points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
        if not len(points):
            return np.zeros(0, CHANGE)
        distinct, places = np.unique(points, return_inverse=True)
        for point in distinct.tolist():
            if point not in self._kinds:
                self._kinds[point] = self._kind(chr(point))
        kinds = np.array([self._kinds[point] for point in distinct.tolist()])[places]
        starts = np.concatenate([[True], (kinds[1:] != kinds[:-1]) | (kinds[1:] == NUMBER)])
        endings = []
        for found in CONTRACTION.finditer(text):
            start, stop = found.span()
            if not start or kinds[start - 1] != SYMBOL:
                starts[start + 1 : stop] = False
                starts[stop : stop + 1] = True
                endings.append((start, stop))
        # Tokens are made of bytes; a beginning ends at the last byte of a character.
        widths = 1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF)
        last = np.cumsum(widths) - 1
        begins = np.flatnonzero(starts)
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        counts = np.zeros(len(data), np.int64)
        firsts = last[begins] - widths[begins] + 1
        words = kinds[begins] != SPACE
        stops = np.append(firsts[1:], len(data))
        prefix_counts(data, firsts[words], stops[words], self.tables, counts)
        counts = counts[last]
        changes = np.diff(counts, prepend=0)
        changes[begins] = counts[begins]
        for start, stop in endings:
            changes[start : stop - 1] = 1
            changes[stop - 1] = counts[stop - 1] - (stop - 1 - start)
        return changes.astype(CHANGE)

    def _same_length(self, text: str) -> str | None:
        """``text`` normalised, if that only replaces characters one by one."""
        for char in set(text):
            if ord(char) not in self._normal:
                self._normal[ord(char)] = self.rules.normalise(char)
        single = text.translate(self._normal)
        return single if len(single) == len(text) and single == self.rules.normalise(text) else None

    def _joined(self, text: str) -> np.ndarray:
        """Changes for a text in which normalising joins or multiplies characters.

        A beginning that ends between joined characters counts as the one before them.
        """
        groups = regex.findall(r"\X", text)
        normal = [self.rules.normalise(group) for group in groups]
        counts = np.concatenate([[0], np.cumsum(self._changes("".join(normal)), dtype=np.int64)])
        changes = np.zeros(len(text), CHANGE)
        ends = np.cumsum([len(group) for group in groups]) - 1
        changes[ends] = np.diff(counts[np.cumsum([0, *map(len, normal)])])
        return changes

    def _odd_word(self, text: str) -> np.ndarray:
        """Changes for a word that may hold added tokens or characters that normalising joins."""

        def plain(part: str) -> np.ndarray:
            normal = self._same_length(part)
            return self._joined(part) if normal is None else self._changes(normal)

        changes, start = [], 0
        for token in self.rules.added.finditer(text):
            # Until an added token is complete its characters are ordinary ones.
            ordinary = plain(text[start : token.end()])
            inside = ordinary[token.start() - start :].copy()
            inside[-1] = 1 - inside[:-1].sum()
            changes += [ordinary[: token.start() - start], inside]
            start = token.end()
        return np.concatenate([*changes, plain(text[start:])])

    def _learn(self, words: set[str]) -> None:
        odd = {word for word in words if self.rules.added.search(word)} if self.rules.added.search(" ".join(words)) else set()
        simple = [word for word in words if word not in odd]
        normal = self._same_length(" ".join(simple))
        if normal is None:
            odd.update(word for word in simple if not word.isascii() and self._same_length(word) is None)
            simple = [word for word in simple if word not in odd]
            normal = " ".join(simple).translate(self._normal)
        packed, size, at = self._changes(normal).tobytes(), np.dtype(CHANGE).itemsize, 0
        for word in simple:
            self._words[word] = packed[at : at + size * len(word)]
            at += size * (len(word) + 1)
        for word in odd:
            self._words[word] = self._odd_word(word).tobytes()

    def changes(self, texts: list[str]) -> list[bytes]:
        """Per text and character by how much the token count changes there, packed as :data:`CHANGE`."""
        if len(self._words) > self.remembered:
            self._words = {}
        # No token reaches over white space.
        split = []
        for text in texts:
            for space in "\t\n\v\f\r":
                text = text.replace(space, " ")
            split.append(text.split(" "))
        new = {word for words in split for word in words} - self._words.keys()
        if new:
            self._learn(new)
        gap = bytes(np.dtype(CHANGE).itemsize)
        packed = [gap.join(map(self._words.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > 64:
                del self._words[word]
        return packed


def chars_in_budget(changes: np.ndarray, budget: int) -> int:
    """Characters of the longest beginning that has at most ``budget`` tokens."""
    within = np.flatnonzero(np.cumsum(changes, dtype=np.int64) <= budget)
    return int(within[-1]) + 1 if len(within) else 0


@F.pandas_udf(LongType())
def prefix_tokens(changes: pd.Series, chars: pd.Series) -> pd.Series:
    """Tokens of the first ``chars`` characters of a text, from its stored ``changes``."""
    return pd.Series([int(np.frombuffer(c, CHANGE)[:n].sum(dtype=np.int64)) for c, n in zip(changes, chars)])


@F.pandas_udf(LongType())
def budget_chars(changes: pd.Series, budget: pd.Series) -> pd.Series:
    """Characters of the longest beginning with at most ``budget`` tokens, from a text's stored ``changes``."""
    return pd.Series([chars_in_budget(np.frombuffer(c, CHANGE), n) for c, n in zip(changes, budget)])


def count_tokens(
    docs: DataFrame, tokenizer_path: str, limit: int = 2048, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes``, ``n_tokens``, ``over_limit``, ``limit_chars`` and ``changes``.

    ``n_tokens`` is what the tokenizer at ``tokenizer_path`` gives for the text
    without special tokens added; an added token written out in a text counts
    as one.  ``over_limit`` says whether that is more than ``limit``, and
    ``limit_chars`` how many characters the longest beginning within the limit
    has.  ``changes`` holds the token count of every beginning: its running sum
    after i characters is the count of the first i.  :func:`prefix_tokens` and
    :func:`budget_chars` read it.

    NULL counts as the empty text, which has no tokens.  Repeated rows repeat
    their result, and an empty table gives an empty one.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as file:
        source = file.read()
    tables = share_arrays(spark, merge_tables(source))
    split_rules = spark.sparkContext.broadcast(TextRules.without_model(source))
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TextCounter(TextRules(split_rules.value), open_arrays(tables))
        for part, texts in text_slices(batches):
            changes = counter.changes([text.decode("utf-8", "replace") for text in texts])
            steps = [np.frombuffer(c, CHANGE) for c in changes]
            tokens = [int(s.sum(dtype=np.int64)) for s in steps]
            fits = [chars_in_budget(s, limit) if n > limit else len(s) for s, n in zip(steps, tokens)]
            numbers = [pa.array(x, pa.int64()) for x in (map(len, texts), tokens, fits)]
            columns = [part["id"], *numbers, pa.array(changes, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_bytes", "n_tokens", "limit_chars", "changes"])

    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long, limit_chars long, changes binary")
    over = (F.col("n_tokens") > limit).alias("over_limit")
    return counted.select(F.col("id").alias(id_col), "n_bytes", "n_tokens", over, "limit_chars", "changes")
