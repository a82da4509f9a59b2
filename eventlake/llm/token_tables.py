"""Merge rules of a word-end BPE tokenizer as sorted arrays, and the pass over words that uses them."""

from __future__ import annotations

import json
import re

import numpy as np
from tokenizers import Tokenizer

from eventlake.llm.bpe import _byte_letters

#: Windows of bytes are told apart by a polynomial in this odd number, modulo 2**64.
BASE = np.uint64(0x9E3779B97F4A7C15)
NEVER = np.int64(1) << 40
#: Leading bits of a window's hash by which most windows that are no token are told at once.
MARK_BITS = 20


class TextRules:
    """How a tokenizer normalises and splits texts, and which tokens it cuts out before."""

    def __init__(self, source: str):
        data = json.loads(source)
        added = sorted((token["content"] for token in data.pop("added_tokens", [])), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or r"(?!)")
        library = Tokenizer.from_str(json.dumps(data))
        self.normalise, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str

    @staticmethod
    def without_model(source: str) -> str:
        """The tokenizer file without vocabulary and merge list, which these rules do not need."""
        return json.dumps(json.loads(source) | {"model": {"type": "BPE", "vocab": {}, "merges": []}})


def _window_hash(data: bytes) -> int:
    total = 0
    for byte in data:
        total = (total * int(BASE) + byte + 1) % 2**64
    return total


def merge_tables(source: str) -> dict[str, np.ndarray]:
    """Tokens by their bytes, inside a word and at its end, and pairs of tokens by the place of their merge."""
    model = json.loads(source)["model"]
    vocabulary, end = model["vocab"], model["end_of_word_suffix"]
    pairs = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
    count = max(vocabulary.values()) + 1
    left, right = np.full(count, -1), np.full(count, -1)
    rank = np.full(count, -1)
    places = {}
    for place, (a, b) in enumerate(pairs):
        both = vocabulary[a + b]
        if rank[both] < 0:
            left[both], right[both], rank[both] = vocabulary[a], vocabulary[b], place
        places.setdefault(vocabulary[a] * count + vocabulary[b], place)
    keys = np.array(sorted(places), np.int64)
    tables = {"left": left, "right": right, "rank": rank, "pairs": keys, "places": np.array([places[k] for k in keys.tolist()])}

    # A token counts only if merging its letters gives it: nothing joins its two halves earlier.
    made = rank >= 0
    usable = np.ones(count, bool)
    usable[made] = stay_apart(left[made], right[made], tables, rank[made])
    of_letter = {letter: byte for byte, letter in _byte_letters().items()}
    longest = 0
    for name in ("inside", "ending"):
        found = {}
        for token, number in vocabulary.items():
            if usable[number] and token.endswith(end) == (name == "ending"):
                data = bytes(of_letter[letter] for letter in token.removesuffix(end))
                found[_window_hash(data)] = number
                longest = max(longest, len(data))
        tables[f"{name}_keys"] = np.array(sorted(found), np.uint64)
        tables[f"{name}_ids"] = np.array([found[k] for k in sorted(found)], np.int64)
        tables[f"{name}_marks"] = np.zeros(1 << MARK_BITS, bool)
        tables[f"{name}_marks"][tables[f"{name}_keys"] >> np.uint64(64 - MARK_BITS)] = True
    return tables | {"longest": np.array([longest])}


def _looked_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: int) -> np.ndarray:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], missing)


def stay_apart(a: np.ndarray, b: np.ndarray, tables: dict[str, np.ndarray], before: np.ndarray | None = None) -> np.ndarray:
    """Whether no merge joins the end of token ``a`` to the start of its neighbour ``b``.

    Merges are taken back from the last to the first.  At each moment two
    parts meet at the border; they would have been joined if their own merge
    comes before the ones that took them away, and before the merge ``before``.
    """
    left, right, rank, count = tables["left"], tables["right"], tables["rank"], len(tables["rank"])
    apart = np.ones(len(a), bool)
    open_ = np.arange(len(a))
    until_a = np.full(len(a), NEVER) if before is None else before.astype(np.int64)
    until_b = until_a - (before is not None)
    a, b = a.copy(), b.copy()
    while len(open_):
        place = _looked_up(tables["pairs"], tables["places"], a * count + b, NEVER)
        joined = (place < until_a) & (place <= until_b)
        apart[open_[joined]] = False
        # Of equal merges the one further left was made first.
        rank_a, rank_b = rank[a], rank[b]
        undo_a = rank_a > rank_b
        go_on = ~joined & ((rank_a >= 0) | (rank_b >= 0))
        until_a, until_b = np.where(undo_a, rank_a, until_a), np.where(undo_a, until_b, rank_b)
        a, b = np.where(undo_a, right[a], a), np.where(undo_a, b, left[b])
        open_, a, b, until_a, until_b = (x[go_on] for x in (open_, a, b, until_a, until_b))
    return apart


def _apart_after(last: np.ndarray, tokens: np.ndarray, tables: dict[str, np.ndarray]) -> np.ndarray:
    """Whether each token can follow the token ``last``; -1 stands for the start of a word."""
    fits = last < 0
    check = np.flatnonzero(~fits)
    pairs, places = np.unique(last[check] << 32 | tokens[check], return_inverse=True)
    fits[check] = stay_apart(pairs >> 32, pairs & 0xFFFFFFFF, tables)[places]
    return fits


def prefix_counts(data: np.ndarray, starts: np.ndarray, stops: np.ndarray, tables: dict[str, np.ndarray], counts: np.ndarray) -> None:
    """Fills ``counts``: at each byte of each word ``data[start:stop]`` the tokens of the word if it ended there."""
    if not len(starts):
        return
    lengths = stops - starts
    place = np.repeat(stops - lengths.cumsum(), lengths) + np.arange(lengths.sum())
    nth = place - np.repeat(starts, lengths)
    # All tokens that end at each byte and start within its word.
    found: dict[str, list[tuple[np.ndarray, ...]]] = {"inside": [], "ending": []}
    window, power = np.zeros(len(place), np.uint64), np.uint64(1)
    for length in range(1, int(tables["longest"][0]) + 1):
        enough = nth >= length - 1
        place, nth, window = place[enough], nth[enough], window[enough]
        if not len(place):
            break
        window = window + (data[place - length + 1].astype(np.uint64) + np.uint64(1)) * power
        with np.errstate(over="ignore"):
            power = power * BASE
        for name, tokens in found.items():
            hit = np.flatnonzero(tables[f"{name}_marks"][window >> np.uint64(64 - MARK_BITS)])
            number = _looked_up(tables[f"{name}_keys"], tables[f"{name}_ids"], window[hit], -1)
            hit, number = hit[number >= 0], number[number >= 0]
            tokens.append((nth[hit], place[hit], place[hit] - length, number, nth[hit] >= length))

    # Inside a word the last token of a beginning depends on those of shorter ones.
    nth, place, before, token, follows = (np.concatenate(x) for x in zip(*found["inside"]))
    order = np.argsort(nth, kind="stable")
    place, before, token, follows = place[order], before[order], token[order], follows[order]
    last, inside = np.full(len(data), -1), np.zeros(len(data), np.int64)
    bounds = np.append(0, np.cumsum(np.bincount(nth)))
    for start, stop in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        part = slice(start, stop)
        left = np.where(follows[part], last[before[part]], -1)
        fits = _apart_after(left, token[part], tables)
        at, earlier = place[part][fits], before[part][fits]
        last[at] = token[part][fits]
        inside[at] = np.where(follows[part][fits], inside[earlier], 0) + 1

    # The token that ends the word stands apart, so all beginnings are done at once.
    _, place, before, token, follows = (np.concatenate(x) for x in zip(*found["ending"]))
    fits = _apart_after(np.where(follows, last[before], -1), token, tables)
    place, before, follows = place[fits], before[fits], follows[fits]
    counts[place] = np.where(follows, inside[before], 0) + 1
