import random

import numpy as np

from eventlake.llm.language_id import fit_languages, identify_languages, windows_of
from tests.llm.rows import documents

#: Made-up languages: each has its own syllables.
SYLLABLES = {"xa": ["ing", "the", "or", "ed"], "xb": ["sch", "und", "ei", "ü"], "xc": ["ción", "ñ", "el", "que"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(4)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(500)]
    texts = [text_in(rng, lang, rng.randrange(5, 150)) for lang in langs]
    texts[:5] = [None, "", "12 ½ ² !!", "  ", text_in(rng, langs[4], 30_000).upper()]
    labels = [None if i % 10 == 0 else lang for i, lang in enumerate(langs)]
    docs = documents(spark, texts, langs=labels)
    network = fit_languages(docs, usable=docs.doc_id % 3 != 0)
    rows = {r.doc_id: r for r in identify_languages(docs, network).collect()}
    assert len(rows) == len(texts)
    assert [rows[i].lang_pred for i in range(4)] == ["und"] * 4
    held_out = [i for i in range(4, len(texts)) if i % 3 == 0 or i == 4]
    right = [rows[i].lang_pred == langs[i] for i in held_out]
    assert np.mean(right) > 0.97 and right[0]
    assert all(0 <= r.score <= 1 for r in rows.values())


def test_windows_cover_the_whole_text():
    windows, counts = windows_of(["", "É" * 100], 64)
    assert counts.tolist() == [1, 4]
    assert bytes(windows[1:].ravel()[:200].astype(np.uint8)).decode() == "é" * 100


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["some text", None])
    assert fit_languages(docs) is None
    assert {r.lang_pred for r in identify_languages(docs, None).collect()} == {"und"}
    assert identify_languages(docs.limit(0), None).count() == 0
