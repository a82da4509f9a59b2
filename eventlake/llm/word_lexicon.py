"""A minimal acyclic transducer from words to numbers.

Words share their beginnings and their endings: two states with the same
continuations are one.  Each arc carries how many words come before those it
leads to, so the sum along a word's path is its position in sorted order.  The
automaton is three plain arrays, which can be memory-mapped.
"""

from __future__ import annotations

import numpy as np


def compile_words(words: list[bytes]) -> dict[str, np.ndarray]:
    """The automaton of sorted, distinct ``words``.

    States get numbers as they are finished, so arcs always lead to lower ones.
    ``arcs`` holds ``state * 256 + byte`` in rising order.
    """
    numbers: dict[tuple, int] = {}
    open_states: list[list] = [[False, []]]
    previous = b""

    def finish_below(depth: int) -> None:
        while len(open_states) > depth + 1:
            final, arcs = open_states.pop()
            number = numbers.setdefault((final, tuple(arcs)), len(numbers))
            open_states[-1][1].append((previous[len(open_states) - 1], number))

    for word in words:
        shared = 0
        while shared < min(len(word), len(previous)) and word[shared] == previous[shared]:
            shared += 1
        finish_below(shared)
        open_states.extend([False, []] for _ in range(len(word) - shared))
        open_states[-1][0] = True
        previous = word
    finish_below(0)
    numbers.setdefault(("root", open_states[0][0], tuple(open_states[0][1])), len(numbers))

    count, labels, targets, before, finals = [], [], [], [], []
    for number, state in enumerate(numbers):
        final, arcs = state[-2:]
        seen = int(final)
        for byte, target in arcs:
            labels.append(number << 8 | byte)
            targets.append(target)
            before.append(seen)
            seen += count[target]
        count.append(seen)
        finals.append(final)
    return {
        "arcs": np.array(labels, np.int64),
        "targets": np.array(targets, np.int32),
        "before": np.array(before, np.int32),
        "finals": np.array(finals, bool),
    }


def find_words(automaton: dict[str, np.ndarray], words: list[bytes]) -> np.ndarray:
    """The number of each word, or -1; all words take their steps together."""
    arcs, targets, before, finals = (automaton[k] for k in ("arcs", "targets", "before", "finals"))
    found = np.full(len(words), -1, np.int64)
    if not len(words) or not len(arcs):
        return found
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    letters = np.frombuffer(b"".join(words), np.uint8)
    active = np.arange(len(words))
    state = np.full(len(words), len(finals) - 1, np.int64)
    total = np.zeros(len(words), np.int64)
    step = 0
    while len(active):
        ended = sizes[active] == step
        done = active[ended]
        found[done] = np.where(finals[state[done]], total[done], -1)
        active = active[~ended]
        wanted = state[active] << 8 | letters[starts[active] + step]
        arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
        there = arcs[arc] == wanted
        active, arc = active[there], arc[there]
        state[active] = targets[arc]
        total[active] += before[arc]
        step += 1
    return found
