import numpy as np

from eventlake.llm.html_extraction import _expected, default_field, extract_articles, main_text, read_labelled
from eventlake.llm.labelled_pages import labelled_pages
from eventlake.llm.page_blocks import read_blocks

PAGE = (
    "<!DOCTYPE html><html><head><title>No</title><script>var t='</p>';</script></head><body><nav><ul><li><a href='/a'>Menu</a>"
    "<li><a href='/b'>More</a></ul></nav><!-- note --><div class='ad'>Buy this now.</div><article><h1>Fish &amp; chips</h1>"
    "<p>First   part\n of it.<p><b>Second</b> part<br>goes on.</p><form><label>Your name</label></form></article>"
    "<div class='comments'><p>I liked it very much.</p></div><footer>&copy; us &middot; Here."
)


def test_article_of_a_page(spark):
    rows = [(1, PAGE, "x"), (2, None, "x"), (3, "", "x"), (4, "plain words", "x"), (5, "<p" * 3 + "<div>" * 3000, "x"), (6, PAGE, "x")]
    texts = {r.page_id: r.text for r in extract_articles(spark.createDataFrame(rows, "page_id long, html string, text string")).collect()}
    assert texts[1] == texts[6] == "Fish & chips\nFirst part of it.\nSecond part goes on."
    assert texts[2] == texts[3] == "" and len(texts) == 6


def test_head_without_end_tag():
    for page in (PAGE.replace("</head>", ""), PAGE.replace("</head><body>", "")):
        assert main_text(page, default_field()) == main_text(PAGE, default_field()) != ""
    assert [block.text for block in read_blocks("<head><title>No</title>Plain words.")] == ["Plain words."]


def test_formulas_are_text():
    page = PAGE.replace("goes on.", "goes on with <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.")
    assert main_text(page, default_field()).endswith("Second part goes on with x=2.")


def test_held_out_pages_are_labelled_right():
    field, right, total = default_field(), 0, 0
    for page in labelled_pages(100, seed=99):
        blocks, labels = read_labelled(page)
        right += sum(a == b for a, b in zip(field.decode(blocks), labels))
        total += len(labels)
    assert right / total > 0.97


def test_forward_backward_matches_all_labelings():
    rng = np.random.default_rng(0)
    gains, steps = rng.normal(size=5), rng.normal(size=(2, 2))
    labelings = (np.arange(32)[:, None] >> np.arange(5)) & 1
    scores = (labelings * gains).sum(axis=1) + steps[labelings[:, :-1], labelings[:, 1:]].sum(axis=1)
    chances = np.exp(scores) / np.exp(scores).sum()
    found, moves = _expected(gains, steps)
    assert np.allclose(found, chances @ labelings) and np.isclose(moves.sum(), 4)


def test_white_space_only():
    assert main_text(" \n <p> &nbsp; </p>", default_field()) == ""
