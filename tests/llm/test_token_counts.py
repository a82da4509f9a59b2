"""Token counts of every beginning of a text against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventlake.llm.token_counts import CHANGE, TextCounter, budget_chars, count_tokens, prefix_tokens
from eventlake.llm.token_tables import TextRules, merge_tables
from tests.llm.rows import documents, made_up_words

PARTS = ["the", "ing", "a", "aa", "aaa", "'re", "'ll", "'", "é", "ß", "中文", "İ", "<|endoftext|>", "<|", "|>", "12", "½"]
PARTS += [" ", "  ", "\n\n", "\t", "　", "!!", "--", "Ωσς", "한국", "un", "believ", "able", "://", "\x00", "\x1c", "\x85"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_beginning_counts_as_the_library_counts_it(path):
    with open(path, encoding="utf-8") as file:
        source = file.read()
    library = Tokenizer.from_file(path)
    counter = TextCounter(TextRules(TextRules.without_model(source)), merge_tables(source))
    rng = random.Random(5)
    texts = ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 9))) for _ in range(400)]
    texts += ["".join(rng.choice("aeinotsrh") for _ in range(rng.randint(1, 80))) for _ in range(400)]
    for text, changes in zip(texts, counter.changes(texts)):
        found = np.cumsum(np.frombuffer(changes, CHANGE)).tolist()
        for size, tokens in enumerate(found, 1):
            if "İ" not in text[: size + 1]:
                assert tokens == len(library.encode(text[:size], add_special_tokens=False).ids), text[:size]
        assert len(found) == len(text) and (found or [0])[-1] == len(library.encode(text, add_special_tokens=False).ids)


def test_documents_and_budgets(spark, path):
    library = Tokenizer.from_file(path)
    texts = [None, "", " ", "été 한", "x" * 30_000, made_up_words(random.Random(1), 5000), "one two", "one two"]
    docs = documents(spark, texts)
    docs = docs.union(docs.where("doc_id = 6"))
    counted = count_tokens(docs, path, limit=100).withColumns(
        {"head": prefix_tokens("changes", F.lit(7)), "fits": budget_chars("changes", F.lit(100))}
    )
    rows = counted.orderBy("doc_id").collect()
    assert [r.doc_id for r in rows] == [0, 1, 2, 3, 4, 5, 6, 6, 7]
    for row in rows:
        text = texts[row.doc_id] or ""
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), tokens, tokens > 100)
        assert row.fits == row.limit_chars
        assert len(library.encode(text[: row.fits], add_special_tokens=False).ids) <= 100
        if len(text) > row.fits:
            assert len(library.encode(text[: row.fits + 1], add_special_tokens=False).ids) > 100
    assert rows[-1]["head"] == 2
    assert count_tokens(docs.limit(0), path).count() == 0
