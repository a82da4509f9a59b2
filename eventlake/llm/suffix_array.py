"""Suffix arrays by induced sorting, and their common prefixes."""

from __future__ import annotations

import numpy as np


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the one after it; the last counts as rising."""
    places = np.arange(len(text) - 1)
    # Within a run of one letter the letter after the run decides.
    run_end = np.where(text[:-1] != text[1:], places, len(text))
    run_end = np.minimum.accumulate(run_end[::-1])[::-1]
    return np.append(text[run_end] < text[run_end + 1], True)


def _induce_by_letter(text: np.ndarray, rising: np.ndarray, order: np.ndarray, letters: int) -> np.ndarray:
    """Sorted suffixes from the sorted ``order`` of leftmost rising ones, a letter's suffixes at a time."""
    sizes = np.bincount(text, minlength=letters)
    ends = np.cumsum(sizes)
    starts = ends - sizes
    result = np.full(len(text), -1)
    seeds = ends - np.bincount(text[order], minlength=letters)
    by_letter = order[np.argsort(text[order], kind="stable")]
    seeded = np.arange(len(order)) - np.searchsorted(text[by_letter], text[by_letter])
    result[seeds[text[by_letter]] + seeded] = by_letter

    def place(found: np.ndarray, kind: bool, edges: np.ndarray, step: int) -> None:
        before = found[found > 0] - 1
        before = before[rising[before] == kind]
        if len(before):
            before = before[np.argsort(text[before], kind="stable")]
            own = text[before]
            counts = np.bincount(own, minlength=letters)
            nth = np.arange(len(own)) - (np.cumsum(counts) - counts)[own]
            result[edges[own] + (nth if step > 0 else -1 - nth)] = before
            edges += step * counts

    used = np.flatnonzero(sizes)
    heads = starts.copy()
    for letter in used:
        done = starts[letter]
        while done < heads[letter]:  # a run of the letter adds to its own bucket
            done, first = heads[letter], done
            place(result[first:done], False, heads, 1)
        place(result[seeds[letter] : ends[letter]], False, heads, 1)
    tails = ends.copy()
    for letter in used[:0:-1]:
        done = ends[letter]
        while done > tails[letter]:
            done, last = tails[letter], done
            place(result[done:last][::-1], True, tails, -1)
        place(result[starts[letter] : heads[letter]][::-1], True, tails, -1)
    return result


def _induce_one_by_one(text: np.ndarray, rising: np.ndarray, order: np.ndarray, letters: int) -> np.ndarray:
    """The same for texts of many letters, where each has few suffixes."""
    sizes = np.bincount(text, minlength=letters)
    ends = np.cumsum(sizes)
    heads, tails = (ends - sizes).tolist(), ends.tolist()
    text, rising, result = text.tolist(), rising.tolist(), [-1] * len(text)
    for i in reversed(order.tolist()):
        tails[text[i]] -= 1
        result[tails[text[i]]] = i
    for i in result:
        if i > 0 and not rising[i - 1]:
            letter = text[i - 1]
            result[heads[letter]] = i - 1
            heads[letter] += 1
    tails = ends.tolist()
    for at in range(len(text) - 1, -1, -1):
        i = result[at]
        if i > 0 and rising[i - 1]:
            letter = text[i - 1]
            tails[letter] -= 1
            result[tails[letter]] = i - 1
    return np.array(result)


def _names(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Numbers for sorted stretches of ``text``, the same for equal ones."""
    new = np.append(True, sizes[1:] != sizes[:-1])
    alike, step = np.flatnonzero(~new), 0
    while len(alike):
        differ = text[starts[alike] + step] != text[starts[alike - 1] + step]
        new[alike[differ]] = True
        step += 1
        alike = alike[~differ & (sizes[alike] > step)]
    return np.cumsum(new) - 1


def suffix_array(text: np.ndarray, letters: int) -> np.ndarray:
    """Start places of the suffixes of ``text`` in sorted order, in linear time.

    ``text`` holds numbers below ``letters`` and ends with its only 0.  A suffix is
    rising if it is smaller than the one after it.  Rising suffixes that follow a
    falling one are sorted first, by recursion on the stretches between them;
    the order of all others follows from theirs in one scan each way.
    """
    if len(text) < 2:
        return np.arange(len(text))
    rising = _rising(text)
    leftmost = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    induce = _induce_by_letter if letters * 16 < len(text) else _induce_one_by_one
    if len(leftmost) < 2:
        return induce(text, rising, leftmost, letters)
    size = np.zeros(len(text), np.int64)
    size[leftmost] = np.append(np.diff(leftmost), 0) + 1
    order = induce(text, rising, leftmost, letters)
    order = order[size[order] > 0]
    names = _names(text, order, size[order])
    if names[-1] + 1 < len(order):
        named = np.zeros(len(text), np.int64)
        named[order] = names
        order = leftmost[suffix_array(named[leftmost], int(names[-1]) + 1)]
    return induce(text, rising, order, letters)


def permuted_common_prefixes(text: np.ndarray, order: np.ndarray, most: int) -> np.ndarray:
    """In text order: how many letters each suffix shares with the one before it in ``order``.

    Lengths are counted in steps of four letters and up to ``most``.
    """
    padded = np.concatenate((text.astype(np.uint64), np.zeros(most + 4, np.uint64)))
    fours = padded[:-3] << np.uint64(48) | padded[1:-2] << np.uint64(32) | padded[2:-1] << np.uint64(16) | padded[3:]
    before = np.empty(len(text), np.int64)
    before[order[1:]], before[order[0]] = order[:-1], order[0]
    shared = np.zeros(len(text), np.int64)
    active = order[1:]
    for step in range(0, most, 4):
        active = active[fours[active + step] == fours[before[active] + step]]
        shared[active] = step + 4
    return shared
