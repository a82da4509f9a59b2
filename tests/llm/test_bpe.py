import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from eventlake.llm import bpe
from eventlake.llm.word_lexicon import compile_words, find_words
from tests.llm.rows import documents, made_up_words

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts():
    rng = random.Random(2)
    letters = " \n\t\r\x0b\x1c  'sdabcXYZ0189.,!-é́ß漢字🙂՘ \U00010940"
    texts = [None, "", " ", "  ", "a", " a", "a ", "a  b", "a \nb", "\n\n a\n", "it's we'll I'D", "a<|endoftext|> b", "<|endoftext|>"]
    texts += ["".join(rng.choices(letters, k=rng.randrange(1, 60))) for _ in range(400)]
    texts += ["".join(rng.choices("abcdefgh", k=3000)), "=" * 5000, "long text " * 20_000, made_up_words(rng, 500)]
    return texts


def test_ids_match_the_tokenizer_and_decode_to_the_text(spark):
    texts = odd_texts()
    reference = Tokenizer.from_file(TOKENIZER)
    rows = bpe.encode_documents(documents(spark, texts), TOKENIZER, lexicon_words=300).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert ids == reference.encode(text, add_special_tokens=False).ids, text[:80]
        assert row.decoded == reference.decode(ids, skip_special_tokens=False) == text


def test_pieces_join_to_the_text():
    for text in odd_texts():
        assert "".join(bpe.space_led_pieces(text or "")) == (text or "")


@pytest.mark.parametrize("count", [0, 1, 2000])
def test_automaton_numbers_words_in_order(count):
    rng = random.Random(count)
    words = sorted({bytes(rng.choices(b"ab\xc3\xa9 ", k=rng.randrange(1, 9))) for _ in range(count)})
    automaton = compile_words(words)
    assert find_words(automaton, words).tolist() == list(range(len(words)))
    known = set(words)
    others = [w for w in (bytes(rng.choices(b"abc\xa9", k=rng.randrange(10))) for _ in range(500)) if w not in known]
    assert (find_words(automaton, others) == -1).all()


def test_states_with_the_same_continuations_are_shared():
    assert len(compile_words([b"aing", b"bing", b"cing"])["finals"]) == 5


def test_empty_table(spark):
    assert bpe.encode_documents(documents(spark, ["a"]).limit(0), TOKENIZER).count() == 0
