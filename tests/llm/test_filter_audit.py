"""The audit of filter orders against counting every order document by document."""

import random
import re
from collections import Counter
from itertools import permutations

from eventlake.llm.filter_audit import audit_filters
from tests.llm.rows import documents, made_up_words

LABELS = "doc_id long, quality int, toxic int, id string, mask string"


def counted_one_by_one(docs, labels):
    texts = [r.text or "" for r in docs]
    failed = []
    for row, text in zip(docs, texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": any(o.doc_id < row.doc_id and t == text for o, t in zip(docs, texts)),
        }
        failed.append({f for f, bad in fails.items() if bad})
    good = {r.doc_id for r in labels if r.quality == 1}
    toxic = {r.doc_id for r in labels if r.toxic == 1}
    shapley = Counter()
    rows = {}
    for order in map("".join, permutations("ABCDE")):
        left = list(zip(docs, failed))
        for step, f in enumerate(order, 1):
            gone = [(r, b) for r, b in left if f in b]
            left = [(r, b) for r, b in left if f not in b]
            for part in {r.lang or "" for r in docs}:
                here = [r for r, _ in gone if (r.lang or "") == part]
                shapley[part, f] += len(here)
                mine = [b for r, b in zip(docs, failed) if (r.lang or "") == part]
                rows[part, order, step] = (
                    sum((r.lang or "") == part for r, _ in left),
                    len(here),
                    sum(f in b for b in mine) - len(here),
                    sum(b == {f} for b in mine),
                    sum(r.doc_id in good for r in here),
                    sum(r.doc_id in toxic for r in here),
                )
    return {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items()}


def test_equals_counting_every_order_document_by_document(spark):
    rng = random.Random(3)
    long_text = made_up_words(rng, 300)
    texts = [None, "", " \n", "short", "SHOUTING " * 250, long_text, long_text, long_text + " 100 %", "é" * 90_000, "x " * 400]
    texts += [made_up_words(rng, rng.choice([5, 199, 200, 260]), rng.choice([60, 5000])) for _ in range(40)]
    texts += texts[4:20]
    langs = [rng.choice(["de", "en", "", None]) for _ in texts]
    docs = documents(spark, texts, langs)
    docs = docs.union(docs.where("doc_id in (5, 6, 30)"))
    labels = spark.createDataFrame(
        [(i, rng.choice([0, 1, None]), rng.choice([0, 1]), "x", "x") for i in range(0, 60, 2)] + [(4, 1, 1, "x", "x")], LABELS
    )
    found = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in audit_filters(docs, labels).collect()}
    assert found == counted_one_by_one(docs.collect(), labels.collect())


def test_empty_tables(spark):
    labels = spark.createDataFrame([], LABELS)
    assert audit_filters(documents(spark, ["a"]).limit(0), labels).count() == 0
    only = audit_filters(documents(spark, ["a"]), labels)
    assert only.count() == 600 and only.where("step = 5").agg({"kept": "max"}).first()[0] == 0
