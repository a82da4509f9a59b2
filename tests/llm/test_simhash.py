import random

import numpy as np
import xxhash

from eventlake.llm import simhash
from eventlake.llm.simhash import fingerprint_links, near_duplicates
from eventlake.operators.components import component_minimum
from tests.llm.rows import documents, made_up_words


def print_by_hand(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_hand(values):
    """Least index reachable over links of at most four bits."""
    values, group = np.array(values, np.uint64), np.arange(len(values))
    near = np.bitwise_count(values[:, None] ^ values[None, :]) <= 4
    while True:
        lowest = np.where(near, group[None, :], len(values)).min(axis=1)
        if (lowest == group).all():
            return group.tolist()
        group = lowest


def test_documents_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    texts = [None, "", " \n", "One two", "one TWO", "É a b c d", "é a b c d", "same " * 5000]
    for _ in range(12):
        words = made_up_words(rng, 300).split()
        for _ in range(6):
            texts.append(" ".join(words))
            words[rng.randrange(300)] = "changed"
    rows = sorted(near_duplicates(documents(spark, texts)).collect())
    prints = [print_by_hand(t) for t in texts]
    assert [r.fingerprint % 2**64 for r in rows] == prints
    assert [r.component_id for r in rows] == groups_by_hand(prints)
    assert len({r.component_id for r in rows}) < len(set(prints))


def test_dense_groups_are_linked_by_few_links(spark, monkeypatch):
    """Every pair up to four bits apart is held together, also where one entry holds many."""
    rng = random.Random(9)
    values = set()
    for centre in [rng.getrandbits(64) for _ in range(8)]:
        for _ in range(250):
            value = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                value ^= 1 << bit
            values.add(value)
    values = sorted(values)
    table = spark.createDataFrame([(int(np.uint64(v).astype(np.int64)),) for v in values], "fingerprint long")
    links = fingerprint_links(table)
    assert links.count() < 64 * simhash.SMALL_ENTRY * len(values)
    found = {r.node % 2**64: r.component % 2**64 for r in component_minimum(links).collect()}
    expected = groups_by_hand(values)
    mine = {}
    for value, group in zip(values, expected):
        assert mine.setdefault(found.get(value, value), group) == group
    assert len(mine) == len(set(expected))


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["a"]).limit(0)).count() == 0
