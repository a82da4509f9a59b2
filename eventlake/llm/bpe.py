"""Byte-pair encoding and decoding with a compiled lexicon of frequent words.

A text is cut before every single space that a word follows; the tokenizer's
own split pattern always cuts there too, so the pieces can be encoded apart.
Spark counts the pieces, the most frequent are encoded once and compiled into a
minimal acyclic transducer whose outputs are their ids, and tasks look pieces up
there.  Pieces it does not hold are split by the pattern and merged pair by
pair in the order of the merge list, so the ids are those of the tokenizer.
"""

from __future__ import annotations

import heapq
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.shared_arrays import open_arrays, share_arrays
from eventlake.llm.text import whole_text
from eventlake.llm.word_lexicon import compile_words, find_words

#: How byte-level tokenizers cut a text before merging.
SPLIT = regex.compile(r" ?\p{L}++|'(?:[stmd]|re|ve|ll)| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s+(?!\S)|\s+")
#: Characters that the tokenizer's older Unicode tables do not know as letters
#: or numbers; it treats them as symbols.
LATER_LETTERS = regex.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a"
    "\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686"
    "\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda"
    "\U00018d09-\U00018d20\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128"
    "\U0001b168\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4"
    "\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)
#: A space that no word follows.
WIDE_SPACE = re.compile(r" (?:\s|\Z)")
#: A word up to this many bytes is merged in a plain list, a longer one over a heap.
SHORT_WORD = 512
LONGEST_LEXICON_WORD = 64
#: Words up to so many bytes are merged together, each group as one array.
GROUP_WIDTHS = (8, 16, 32)


def split_words(text: str) -> list[str]:
    """The stretches of ``text`` that are merged separately."""
    if not text.isascii() and LATER_LETTERS.search(text):
        return [text[m.start() : m.end()] for m in SPLIT.finditer(LATER_LETTERS.sub("¦", text))]
    return SPLIT.findall(text)


def space_led_pieces(text: str) -> list[str]:
    """Cuts ``text`` before single spaces that a word follows; joined, the pieces are the text."""
    parts = text.split(" ")
    pieces = [parts[0], *[" " + part for part in parts[1:]]]
    if WIDE_SPACE.search(text):
        # White space runs belong together.
        joined: list[str] = pieces[:1]
        for piece in pieces[1:]:
            if len(piece) < 2 or piece[1].isspace():
                joined[-1] += piece
            else:
                joined.append(piece)
        pieces = joined
    return [p for p in pieces if p]


class ByteTokenizer:
    """The vocabulary and merge list of a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            data = json.load(file)
        letters = _byte_letters()
        self._bytes = {letter: byte for byte, letter in letters.items()}
        vocabulary = data["model"]["vocab"]
        added = {token["content"]: token["id"] for token in data.get("added_tokens", [])}
        self.added = added
        self.pieces = [b""] * (1 + max([*vocabulary.values(), *added.values()]))
        for token, number in vocabulary.items():
            self.pieces[number] = bytes(self._bytes[letter] for letter in token)
        for token, number in added.items():
            self.pieces[number] = token.encode()
        self.byte_ids = [vocabulary[letters[byte]] for byte in range(256)]
        merges = [m if isinstance(m, list) else m.split(" ") for m in data["model"]["merges"]]
        #: pair of ids -> place in the merge list and the id of the two together
        self.merges = {
            vocabulary[a] << 32 | vocabulary[b]: (rank, vocabulary[a + b]) for rank, (a, b) in enumerate(merges)
        }

    @cached_property
    def added_pattern(self) -> re.Pattern | None:
        """Finds added tokens written out in a text, which are cut out before splitting."""
        names = sorted(self.added, key=len, reverse=True)
        return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None

    def merge(self, word: bytes) -> list[int]:
        """Ids of one word: the pair that comes first in the merge list is joined until none is left."""
        ids = [self.byte_ids[byte] for byte in word]
        return self._merge_short(ids) if len(ids) <= SHORT_WORD else self._merge_long(ids)

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pairs of ids in order, the place of each in the merge list, and the id of the two together."""
        keys = np.array(sorted(self.merges), np.int64)
        ranks, joined = np.array([self.merges[key] for key in keys.tolist()]).reshape(-1, 2).T
        return keys, ranks, joined

    def _places(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per pair its place in the merge list (the list's length if it has none) and the joined id."""
        keys, ranks, joined = self._pairs
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where(keys[at] == wanted, ranks[at], len(keys)), joined[at]

    def merge_words(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of many words, as :meth:`merge` gives them; short words take each step together."""
        packed = [b""] * len(words)
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        shorter = 0
        for width in GROUP_WIDTHS if self.merges else ():
            group = np.flatnonzero((sizes > shorter) & (sizes <= width))
            shorter = width
            if len(group):
                self._merge_group(group, [words[i] for i in group], width, packed)
        for i in np.flatnonzero(sizes > shorter):
            packed[i] = np.array(self.merge(words[i]), "<u4").tobytes()
        return packed

    def _merge_group(self, numbers: np.ndarray, words: list[bytes], width: int, packed: list[bytes]) -> None:
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        held = np.arange(width + 1) < sizes[:, None]
        ids = np.full(held.shape, -1)
        ids[held] = np.array(self.byte_ids)[np.frombuffer(b"".join(words), np.uint8)]
        never = len(self.merges)
        ranks, joined = np.full((len(words), width), never), np.zeros((len(words), width), np.int64)
        paired = held[:, 1:]
        ranks[paired], joined[paired] = self._places(ids[:, :-1][paired], ids[:, 1:][paired])
        while len(ids):
            at = ranks.argmin(axis=1)
            row = np.arange(len(ids))
            going = ranks[row, at] < never
            if not going.all():
                done = ids[~going]
                data = done[done >= 0].astype("<u4").tobytes()
                ends = 4 * np.cumsum((done >= 0).sum(axis=1))
                for number, start, end in zip(numbers[~going].tolist(), [0, *ends.tolist()], ends.tolist()):
                    packed[number] = data[start:end]
                numbers, ids, ranks, joined, at = (x[going] for x in (numbers, ids, ranks, joined, at))
                row = np.arange(len(ids))
                if not len(ids):
                    break
            # Each word joins the pair that comes first in the merge list and gets one id shorter.
            ids[row, at] = joined[row, at]
            columns = np.arange(ids.shape[1])
            ids = ids[columns != at[:, None] + 1].reshape(len(ids), -1)
            kept = columns[:-1] != at[:, None]
            ranks, joined = (x[kept].reshape(len(ids), -1) for x in (ranks, joined))
            for first in (at - 1, at):
                near = np.flatnonzero((first >= 0) & (first < ranks.shape[1]))
                left, right = ids[near, first[near]], ids[near, np.minimum(first[near] + 1, ids.shape[1] - 1)]
                rank, both = self._places(left, right)
                ranks[near, first[near]] = np.where(right >= 0, rank, never)
                joined[near, first[near]] = both

    def _merge_short(self, ids: list[int]) -> list[int]:
        never = (len(self.merges), -1)
        get = self.merges.get
        pairs = [get(a << 32 | b, never) for a, b in zip(ids, ids[1:])]
        while pairs and (first := min(pairs)) is not never:
            at = pairs.index(first)
            ids[at : at + 2] = [first[1]]
            del pairs[at]
            if at:
                pairs[at - 1] = get(ids[at - 1] << 32 | ids[at], never)
            if at < len(pairs):
                pairs[at] = get(ids[at] << 32 | ids[at + 1], never)
        return ids

    def _merge_long(self, ids: list[int]) -> list[int]:
        before, after = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        queue: list[tuple[int, int, int, int]] = []

        def offer(at: int) -> None:
            if at >= 0 and after[at] < len(ids):
                pair = ids[at] << 32 | ids[after[at]]
                if pair in self.merges:
                    heapq.heappush(queue, (self.merges[pair][0], at, pair, after[at]))

        for at in range(len(ids) - 1):
            offer(at)
        while queue:
            _, at, pair, right = heapq.heappop(queue)
            if ids[at] < 0 or after[at] != right or ids[at] << 32 | ids[right] != pair:
                continue  # one of the two has been joined since
            ids[at], ids[right] = self.merges[pair][1], -1
            after[at] = after[right]
            if after[at] < len(ids):
                before[after[at]] = at
            offer(before[at])
            offer(at)
        return [i for i in ids if i >= 0]


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in own]
    return {byte: chr(byte) for byte in own} | {byte: chr(256 + n) for n, byte in enumerate(others)}


class TextEncoder:
    """Encodes texts in a task: lexicon first, exact merging for what it does not hold."""

    def __init__(self, tokenizer: ByteTokenizer, lexicon: dict[str, np.ndarray] | None, remembered: int = 200_000):
        self.tokenizer, self.lexicon, self.remembered = tokenizer, lexicon, remembered
        self._known: dict[str, bytes] = {}
        self._merged: dict[str, bytes] = {}

    def _merge_pieces(self, pieces: list[str]) -> None:
        """Remember the ids of pieces that the lexicon does not hold, merging each new word once."""
        split = [split_words(piece) for piece in pieces]
        new = list({word for words in split for word in words} - self._merged.keys())
        self._merged.update(zip(new, self.tokenizer.merge_words([word.encode("utf-8", "replace") for word in new])))
        for piece, words in zip(pieces, split):
            self._known[piece] = b"".join(map(self._merged.__getitem__, words))
        for word in new:
            if len(word) > LONGEST_LEXICON_WORD:
                del self._merged[word]

    def _learn(self, pieces: set[str]) -> None:
        if len(self._known) > self.remembered:
            self._known = {}
        if len(self._merged) > self.remembered:
            self._merged = {}
        new = [p for p in pieces if p not in self._known]
        unseen = new
        if self.lexicon is not None:
            numbers = find_words(self.lexicon, [p.encode("utf-8", "replace") for p in new])
            unseen = [piece for piece, number in zip(new, numbers) if number < 0]
            ids, starts = self.lexicon["ids"], self.lexicon["starts"]
            for at in np.flatnonzero(numbers >= 0):
                number = numbers[at]
                self._known[new[at]] = ids[starts[number] : starts[number + 1]].tobytes()
        self._merge_pieces(unseen)

    def pieces(self, pieces: list[str]) -> list[bytes]:
        """Packed ids of pieces without added tokens."""
        self._learn(set(pieces))
        return list(map(self._known.__getitem__, pieces))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Per text its ids, packed as little-endian unsigned 32-bit integers."""
        added = self.tokenizer.added_pattern
        cut = []
        for text in texts:
            # Odd places hold added tokens, which stand for themselves.
            parts = added.split(text) if added else [text]
            cut.append([[part] if odd % 2 else space_led_pieces(part) for odd, part in enumerate(parts)])
        self._learn({piece for parts in cut for part in parts[::2] for piece in part})
        names = {token: np.array([number], "<u4").tobytes() for token, number in self.tokenizer.added.items()}
        return [
            b"".join(b"".join(map((names if odd % 2 else self._known).__getitem__, part)) for odd, part in enumerate(parts))
            for parts in cut
        ]

    @cached_property
    def _tokens(self) -> pa.LargeBinaryArray:
        return pa.array(self.tokenizer.pieces, pa.large_binary())

    def decode(self, packed: list[bytes]) -> list[str]:
        """The texts of packed ids, added tokens included."""
        ids = np.frombuffer(b"".join(packed), "<u4")
        if not len(ids):
            return [""] * len(packed)
        # The bytes of the tokens taken lie one after the other.
        _, offsets, data = self._tokens.take(pa.array(ids)).buffers()
        bounds = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, packed)]) // 4].tolist()
        held = memoryview(data)
        return [str(held[start:end], "utf-8", "replace") for start, end in zip(bounds, bounds[1:])]


def count_pieces(docs: DataFrame, text_col: str = "text", flush: int = 300_000) -> DataFrame:
    """``piece`` and ``count`` over all texts, added up in the tasks before the shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def out() -> pa.RecordBatch:
            columns = [pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["piece", "count"])

        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                for text in batch["text"].slice(at, 1000).to_pylist():
                    counts.update(space_led_pieces(text))
                if len(counts) > flush:
                    yield out()
                    counts.clear()
        yield out()

    pieces = docs.select(whole_text(text_col).alias("text")).mapInArrow(run, "piece string, count long")
    return pieces.groupBy("piece").agg(F.sum("count").alias("count"))


def build_lexicon(docs: DataFrame, tokenizer: ByteTokenizer, words: int = 65_536, text_col: str = "text") -> dict[str, np.ndarray]:
    """The transducer of up to ``words`` most frequent pieces of ``docs``, with their ids as outputs."""
    counts = count_pieces(docs, text_col).where(F.octet_length("piece") <= LONGEST_LEXICON_WORD)
    # How often a piece must occur follows from the number of pieces per count, which are few rows.
    held = counts.groupBy("count").agg(F.count("*").alias("pieces"))
    held = held.withColumn("so_far", F.sum("pieces").over(Window.orderBy(F.desc("count"))))
    least = held.where(F.col("so_far") <= words).agg(F.min("count").alias("least"))
    frequent = counts.join(F.broadcast(least), F.col("count") >= F.col("least")).select("piece")
    pieces = sorted((row["piece"].encode(), row["piece"]) for row in frequent.collect())
    outputs = [np.frombuffer(ids, "<u4") for ids in TextEncoder(tokenizer, None).pieces([piece for _, piece in pieces])]
    return compile_words([encoded for encoded, _ in pieces]) | {
        "ids": np.concatenate([np.zeros(0, "<u4"), *outputs]),
        "starts": np.cumsum([0, *map(len, outputs)]),
    }


def encode_documents(
    docs: DataFrame,
    tokenizer_path: str,
    lexicon_words: int = 65_536,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``ids`` (little-endian unsigned 32-bit integers) and ``decoded``.

    The ids are those of the tokenizer at ``tokenizer_path`` without special
    tokens added; an added token written out in a text counts as that token.
    ``decoded`` is the text made from the ids again.  NULL counts as the empty
    text, which has no ids.  Repeated rows repeat their result.
    """
    spark = docs.sparkSession
    tokenizer = ByteTokenizer(tokenizer_path)
    lexicon = share_arrays(spark, build_lexicon(docs, tokenizer, lexicon_words, text_col))
    shared = spark.sparkContext.broadcast(tokenizer)
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value, open_arrays(lexicon))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = encoder.encode(part["text"].to_pylist())
                columns = [part["id"], pa.array(ids, pa.binary()), pa.array(encoder.decode(ids), pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "ids", "decoded"])

    result = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, ids binary, decoded string")
    return result.withColumnRenamed("id", id_col)
