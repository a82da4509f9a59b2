import random
from collections import defaultdict

import pytest

from eventlake.llm.source_mixing import mix_sources
from tests.llm.rows import documents, made_up_words


def targets_by_hand(sizes, weights, share, most):
    """Deal the budget by weight; what full sources leave is dealt again."""
    names = sorted((n for n in sizes if n is not None)) + [None] * (None in sizes)
    weight = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, left = dict.fromkeys(names, 0.0), share * sum(sizes.values())
    while left > 1e-6:
        unfilled = [n for n in names if target[n] < most * sizes[n] - 1e-9]
        total = sum(weight[n] for n in unfilled)
        for n in unfilled:
            target[n] += left * weight[n] / total
        left = sum(max(0, target[n] - most * sizes[n]) for n in names)
        target = {n: min(t, most * sizes[n]) for n, t in target.items()}
    return target


def test_targets_and_cuts(spark):
    rng = random.Random(5)
    sources = [rng.choice(["hot"] * 12 + ["a", "b", "B", "é", "", None]) for _ in range(400)]
    texts = [rng.choice([None, "", " \t\n", "one\x0bword\x0cmore", made_up_words(rng, rng.randrange(1, 60))]) for _ in sources]
    docs = documents(spark, texts, sources=sources)
    rows = {r.doc_id: r for r in mix_sources(docs).collect()}
    assert len(rows) == len(texts)
    sizes, taken = defaultdict(int), defaultdict(int)
    for i, (text, source) in enumerate(zip(texts, sources)):
        assert rows[i].size == len((text or "").encode().split())
        assert 0 <= rows[i].taken <= 2 * rows[i].size
        sizes[source] += rows[i].size
        taken[source] += rows[i].taken
    expected = targets_by_hand(sizes, (3, 1, 2), 1.5, 2.0)
    for i, source in enumerate(sources):
        assert rows[i].source_size == sizes[source]
        assert rows[i].target == pytest.approx(expected[source])
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.5
    again = {r.doc_id: r.taken for r in mix_sources(docs.repartition(3)).collect()}
    assert again == {i: r.taken for i, r in rows.items()}


def test_no_words_and_no_rows(spark):
    docs = documents(spark, [None, "", " "], sources=["a", None, "b"])
    assert [r.taken for r in mix_sources(docs).collect()] == [0, 0, 0]
    assert mix_sources(docs.limit(0)).count() == 0
