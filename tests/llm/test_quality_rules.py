import random
from collections import Counter

import numpy as np
import pytest

from eventlake.llm.quality_rules import ORDER, estimate_model, judge_documents, log_chances, packed_grams
from tests.llm.rows import documents, made_up_words


def figures_by_hand(text):
    text = text or ""
    words = text.encode().split()
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    times, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if times[window] > 1:
            covered.update(range(i, i + 8))
    lines = [line for line in text.split("\n") if line.encode().split()]
    return (
        len(words),
        sum(len(w.decode()) for w in words),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(lines) - len(set(lines)),
        len(covered),
    )


def test_figures_and_verdicts(spark):
    rng = random.Random(11)
    syllables = ["ing", "the", "or", "ed", "an", "é"]
    say = lambda n: " ".join("".join(rng.choices(syllables, k=rng.randrange(1, 4))) for _ in range(n))
    clean = [say(rng.randrange(30, 300)) for _ in range(200)]
    # Made-up noise: letters without any order.
    noise = [" ".join("".join(rng.choices("qxzjvkw0987654321", k=6)) for _ in range(120)) for _ in range(3)]
    twice = say(30)
    odd = [None, "", " \n \x1c", "a # b\na # b\n\n \n a", twice + "\n" + twice, "word " * 5000, say(20), "<" * 300]
    texts = clean + noise + odd
    rows = {r.doc_id: r for r in judge_documents(documents(spark, texts, langs=["en", None] * 105 + ["xx"])).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        r = rows[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == figures_by_hand(text), i
        assert r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words)
        assert not (r.kept and r.base_failed)
    assert all(rows[i].kept for i in range(200))
    assert not any(rows[i].kept for i in range(200, 203))


def test_probabilities_add_up_to_one():
    rng = random.Random(12)
    text = "".join(rng.choices("aab cd", k=3000)).encode()
    model = estimate_model(*np.unique(packed_grams([text])[0], return_counts=True))
    for context in (b"aab ", b"dddd", b"zzzz", b"  aa"):
        grams = np.array([int.from_bytes(context + bytes([last])) for last in range(256)], np.uint64)
        assert (10 ** log_chances(model, grams)).sum() == pytest.approx(1, abs=1e-4)
    assert ORDER == 5


def test_empty_table(spark):
    assert judge_documents(documents(spark, ["a"]).limit(0)).count() == 0


def test_language_without_ordinary_text_gets_a_verdict(spark):
    rng = random.Random(6)
    symbols = " ".join(f"w{n} # $ %" for n in range(60))
    texts = [made_up_words(rng, 200) for _ in range(20)] + [symbols]
    rows = judge_documents(documents(spark, texts, ["a"] * 20 + ["b"])).collect()
    assert all(r.kept is not None for r in rows)
    assert [r.kept for r in judge_documents(documents(spark, [symbols], ["b"])).collect()] == [True]


def test_grams_without_room_in_memory_count_all_the_same(spark):
    rng = random.Random(13)
    texts = [made_up_words(rng, 120) for _ in range(40)]
    # Made-up noise, once whole and once in part, and a text too short to learn from.
    noise = ["".join(rng.choices("qxzjvkw 0987", k=900)) for _ in range(4)]
    texts += noise + [noise[0], noise[1][:400], noise[2][:60], None]
    docs = documents(spark, texts)
    whole, joined = ({r.doc_id: r for r in judge_documents(docs, most_grams=most).collect()} for most in (2_000_000, 50))
    assert len(joined) == len(texts)
    for i, row in whole.items():
        assert joined[i].log_perplexity == pytest.approx(row.log_perplexity, abs=1e-5), i
        assert joined[i].kept == row.kept, i
