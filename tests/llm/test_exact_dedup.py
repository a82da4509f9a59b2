from collections import defaultdict

from eventlake.llm.exact_dedup import exact_duplicates
from tests.llm.rows import documents


def by_hand(texts):
    lower = lambda t: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "")
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lower(text)].append(i)
    return {i: (max(g), len(g), i == max(g)) for g in groups.values() for i in g}


def test_groups_match_a_plain_grouping(spark):
    start = "the same first words of both texts, longer than the part that is compared first, "
    texts = [None, "", "A b", "a B", "a c", "É", "é", "Éa", "ÉA", start + "x", start + "y", start + "x", " ", "z" * 300_000, "Z" * 300_000]
    texts += ["copy"] * 50
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark, texts)).collect()}
    assert got == by_hand(texts)


def test_crowded_bitmap_gives_the_same_groups(spark):
    texts = [f"text {i % 700}" for i in range(1000)]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark, texts), bitmap_rows=1).collect()}
    assert got == by_hand(texts)


def test_empty_table_and_repeated_rows(spark):
    docs = documents(spark, ["a", "b"])
    assert exact_duplicates(docs.limit(0)).count() == 0
    twice = exact_duplicates(docs.unionByName(docs)).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in twice) == [(0, 2, True)] * 2 + [(1, 2, True)] * 2
