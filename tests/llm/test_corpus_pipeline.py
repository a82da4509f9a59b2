import numpy as np
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.rows import documents, made_up_words
from tests.llm.test_bpe import TOKENIZER


def test_copies_and_blank_texts_go_and_the_rest_is_encoded(spark, scratch):
    import random

    rng = random.Random(8)
    clean = [made_up_words(rng, 200) + " the end" for _ in range(30)]
    near = clean[0].replace("the end", "the very end")
    texts = [*clean, clean[0].upper(), near, None, "", "12 34"]
    docs = documents(spark, texts, langs=["en"] * len(texts), sources=["a", "b", None] * 11 + ["a", "b"])
    docs.write.parquet(f"{scratch}/documents.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert kept <= {*range(1, 30), 0, 30, 31} and len(kept & {0, 30, 31}) <= 1
    words = sum(len(texts[r.doc_id].split()) for r in rows)
    assert abs(words - 1.5 * 30 * 202) <= 3 * 202
    decoder = Tokenizer.from_file(TOKENIZER)
    for row in rows:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        assert len(ids) == row.n_tokens and decoder.decode(ids, skip_special_tokens=False) == texts[row.doc_id]


def test_stages_keep_the_columns_of_documents(spark, scratch):
    docs = documents(spark, ["some words", "some words", None])
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, scratch).columns == docs.columns
        assert stage(spark, docs.limit(0), scratch).count() == 0
