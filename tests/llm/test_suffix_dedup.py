import random

import numpy as np
import pytest

from eventlake.llm import suffix_dedup
from eventlake.llm.suffix_array import permuted_common_prefixes, suffix_array
from eventlake.llm.suffix_dedup import LENGTH, remove_repeats
from tests.llm.rows import documents, made_up_words


def by_hand(texts):
    seen, result = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - LENGTH + 1):
            string = data[at : at + LENGTH]
            gone[at : at + LENGTH] |= string in seen
            seen.add(string)
        spans = np.count_nonzero(np.diff(np.concatenate(([0], gone.astype(int)))) == 1)
        result.append((len(data), int(gone.sum()), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return result


@pytest.mark.parametrize("shard_bytes", [2_000, 300_000])
def test_same_bytes_go_as_in_a_plain_search(spark, shard_bytes):
    rng = random.Random(21)
    passage, other = made_up_words(rng, 60), "é" * 30 + made_up_words(rng, 30)
    texts = [None, "", "a" * 99, "a" * 100, "a" * 101, "ab" * 300, "\0" * 250, passage, passage, passage[:100], passage[1:100]]
    for _ in range(150):
        parts = [made_up_words(rng, rng.randrange(40)), rng.choice([passage, other, passage[37:190], passage.upper()])]
        texts.append(" ".join([*parts, made_up_words(rng, rng.randrange(40)), rng.choice(["", other[:130]])]))
    for _ in range(20):
        near = list(texts[rng.randrange(11, 60)])
        near[rng.randrange(len(near))] = "#"
        texts.append("".join(near))
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts), shard_bytes).collect()}
    assert len(rows) == len(texts)
    for i, expected in enumerate(by_hand(texts)):
        assert (rows[i].n_bytes, rows[i].n_removed, rows[i].n_spans, bytes(rows[i].kept)) == expected, i


def test_long_text_over_chunk_borders():
    rng = np.random.default_rng(1)
    gap = np.full(LENGTH, suffix_dedup.OUTSIDE)
    letters = np.concatenate((gap, rng.integers(97, 100, 5000), gap))
    places, grams, _ = suffix_dedup.find_anchors(letters)
    assert all(((places >= s) & (places <= s + suffix_dedup.LEAD)).any() for s in range(100, 5001))


def test_suffix_array_is_sorted():
    rng = random.Random(3)
    for letters, size in [(2, 1), (2, 50), (3, 400), (200, 300)]:
        text = [*(rng.randrange(1, letters) for _ in range(size)), 0]
        order = suffix_array(np.array(text), letters).tolist()
        assert order == sorted(range(len(text)), key=lambda i: text[i:])
        shared = permuted_common_prefixes(np.array(text), np.array(order), 8)
        for a, b in zip(order, order[1:]):
            equal = next(k for k in range(len(text)) if text[a + k : a + k + 1] != text[b + k : b + k + 1])
            assert shared[b] == min(8, equal // 4 * 4) or equal < 8 and shared[b] <= 8


def test_empty_table(spark):
    assert remove_repeats(documents(spark, ["a"]).limit(0)).count() == 0


def test_repeated_rows_keep_their_text(spark):
    rng = random.Random(8)
    texts = [made_up_words(rng, 200, 5000), made_up_words(rng, 200, 5000)]
    docs = documents(spark, texts)
    rows = remove_repeats(docs.union(docs)).collect()
    assert len(rows) == 4 and all(r.n_removed == 0 for r in rows)
