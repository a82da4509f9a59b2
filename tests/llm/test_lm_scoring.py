import math
import random
from collections import Counter

import numpy as np
import pytest

from eventlake.llm.lm_scoring import build_filter, count_grams, probe_counts, score_documents
from tests.llm.rows import documents


def tokens(text):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    return [*lower.encode().split(), b""]


@pytest.mark.parametrize("frequent_words", [20, 100_000])
def test_exact_word_scores_and_better_pair_scores(spark, frequent_words):
    rng = random.Random(6)
    chains = [f"a{i} b{i} C{i}" for i in range(40)]
    texts = [" ".join(rng.choices(chains, k=rng.randrange(1, 80))) + f" rare{i}" for i in range(300)]
    texts[:3] = [None, "", "É é never"]
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in score_documents(docs, docs.doc_id % 7 != 2, filter_mb=1, frequent_words=frequent_words).collect()}
    counts = Counter(t for i, text in enumerate(texts) if i % 7 != 2 for t in tokens(text))
    total = sum(counts.values())
    for i, text in enumerate(texts):
        words = tokens(text)
        expected = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in words)
        assert rows[i].base_score == pytest.approx(expected)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total)
        assert rows[i].n_known == sum(counts[t] > 0 for t in words)
    held_out = [rows[i] for i in range(9, 300, 7)]
    assert sum(r.score for r in held_out) > 0.7 * sum(r.base_score for r in held_out)


def test_a_task_adds_up_its_word_pairs_before_they_are_shuffled(spark):
    texts = spark.range(0, 60, numPartitions=1).selectExpr("repeat('one two ', 50000) text")
    counts = [row["count"] for row in count_grams(texts, 2).collect()]
    # start-one, one-two, two-one and two-end
    assert sorted(counts) == [60, 60, 60 * 49_999, 60 * 50_000]


def test_probes_give_counts_back(spark):
    rng = np.random.default_rng(1)
    grams, counts = rng.integers(-(2**63), 2**63, 5000), rng.integers(1, 1000, 5000)
    table = build_filter(spark.createDataFrame(list(zip(grams.tolist(), counts.tolist())), "gram long, count long"), 4, 2**17)
    found = probe_counts(table, grams.view(np.uint64))
    ratio = found / counts
    assert ratio.min() >= 0.74 and np.mean(ratio <= 1.5) > 0.95
    strangers = rng.integers(-(2**63), 2**63, 5000).view(np.uint64)
    assert np.mean(probe_counts(table, strangers) > 0) < 0.15


def test_pairs_beyond_the_filter_are_not_lost(spark):
    rng = random.Random(8)
    chains = [f"a{i} b{i} c{i}" for i in range(2000)]
    texts = [" ".join(rng.choices(chains, [1 / (i + 9) for i in range(2000)], k=rng.randrange(20, 80))) for _ in range(300)]
    docs = documents(spark, texts)
    rows = score_documents(docs, docs.doc_id % 7 != 2, filter_mb=1 / 1024, frequent_words=200).collect()
    found = np.array([r.score for r in sorted(rows, key=lambda r: r.doc_id)])

    learnt = [tokens(text) for i, text in enumerate(texts) if i % 7 != 2]
    words = Counter(t for text in learnt for t in text)
    pairs = Counter(pair for text in learnt for pair in zip([b"", *text], text))
    size = sum(words.values()) + len(words) + 1

    def chance(before, word, trust, left_out=0):
        single = (words[word] + 1) / size
        return math.log10((pairs[before, word] - left_out + trust * single) / (words[before] - left_out + trust))

    options = 10.0 ** np.arange(0, 8.5, 0.5)
    trust = max(options, key=lambda t: sum(n * chance(*pair, t, 1) for pair, n in pairs.items()))
    exact = np.array([sum(chance(*pair, trust) for pair in zip([b"", *tokens(text)], tokens(text))) for text in texts])
    assert np.abs(found / exact - 1).max() < 0.03


def test_smoothing_is_fitted_on_whole_texts(spark):
    rng = random.Random(3)
    chains = [f"a{i} b{i} c{i}" for i in range(40)]
    loose = [f"loose{i}" for i in range(300)]
    texts = [" ".join(rng.choices(loose, k=4000) + rng.choices(chains, k=3000)) for _ in range(10)]
    docs = documents(spark, [*texts, " ".join(rng.choices(chains, k=300))])
    row = score_documents(docs, docs.doc_id < 10).where("doc_id = 10").first()
    assert row.score > 0.5 * row.base_score


def test_no_training_rows_and_empty_table(spark):
    docs = documents(spark, ["a b", None])
    assert all(r.n_known == 0 for r in score_documents(docs, docs.doc_id < 0, filter_mb=1).collect())
    assert score_documents(docs.limit(0), docs.doc_id >= 0, filter_mb=1).count() == 0
