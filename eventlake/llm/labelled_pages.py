"""Labelled pages from which the extraction model learns.

The pages are composed from common layouts: each part is a pattern with ``{}``
for text, and the parts that hold the article are known.  Their words are
random letters, so that the model learns layout and not language.
"""

from __future__ import annotations

import random

#: Parts around the article, by the place they usually take.
BEFORE = [
    "<nav><ul><li><a href='/'>{w}</a></li><li><a href='/a'>{w}</a></li><li><a href='/b'>{p}</a></li></ul></nav>",
    "<div class='menu'><a href='/'>{w}</a> <a href='/a'>{w}</a> <a href='/b'>{w}</a></div>",
    "<header><div class='logo'>{p}</div><p>{p}</p></header>",
    "<div id='header'><h2>{p}</h2></div>",
    "<div class='cookie notice'><p>{s}</p><button>{w}</button></div>",
    "<div class='breadcrumb'><a href='/'>{w}</a> <a href='/a'>{w}</a> {w}</div>",
    "<div role='banner'>{s}</div>",
]
ANYWHERE = [
    "<div class='ad'>{s}</div>",
    "<div class='advert sponsored'><p>{s}</p><a href='/x'>{p}</a></div>",
    "<div class='promo banner'>{s}</div>",
    "<form class='search'><label>{p}</label><button>{w}</button></form>",
    "<form id='newsletter subscribe'><p>{s}</p><button>{w}</button></form>",
    "<aside><h3>{p}</h3><p>{s}</p><ul><li><a href='/r'>{p}</a></li><li><a href='/r'>{p}</a></li></ul></aside>",
    "<div class='sidebar widget'><h3>{p}</h3><p>{t}</p></div>",
    "<div class='share social'><a href='/s'>{w}</a><a href='/s'>{w}</a></div>",
    "<div class='related'><h3>{p}</h3><a href='/r'>{s}</a><a href='/r'>{s}</a></div>",
]
AFTER = [
    "<section class='comments'><h3>{p}</h3><div class='comment'><p>{t}</p></div><div class='comment reply'><p>{s}</p></div></section>",
    "<div id='comments'><p>{t}</p><p>{s}</p></div>",
    "<footer>© {p} · {s}</footer>",
    "<footer><p>{s}</p><ul><li><a href='/c'>{w}</a></li><li><a href='/d'>{p}</a></li></ul></footer>",
    "<div class='footer legal'>© {s}</div>",
]
ARTICLES = [
    "<article>{}</article>",
    "<main><article>{}</article></main>",
    "<main>{}</main>",
    "<div class='content'>{}</div>",
    "<div id='main'><div class='post entry'>{}</div></div>",
    "<article class='story'><div class='body text'>{}</div></article>",
    "<div>{}</div>",
]
PARAGRAPHS = ["<p>{t}</p>"] * 6 + [
    "<p>{s}</p>",
    "<h2>{p}</h2>",
    "<p><b>{s}<br>",
    "<ul><li>{s}</li><li>{p}</li></ul>",
    "<blockquote><p>{s}</p></blockquote>",
    "<table><tr><th>{w}</th><td>{p}</td></tr></table>",
    "<p>{s} <a href='/l'>{p}</a> {s}</p>",
    "<pre>{t}</pre>",
    "<figure><img src='i'><figcaption>{s}</figcaption></figure>",
]


def _filled(rng: random.Random, pattern: str) -> str:
    word = lambda: "".join(rng.choices("abcdefghijklmnop", k=rng.randrange(2, 10)))
    phrase = lambda least, most: " ".join(word() for _ in range(rng.randrange(least, most)))
    kinds = {
        "{w}": word,
        "{p}": lambda: phrase(2, 6),
        "{s}": lambda: phrase(4, 20).capitalize() + rng.choice([".", ".", ".", "!", ""]),
        "{t}": lambda: " ".join(phrase(4, 20).capitalize() + "." for _ in range(rng.randrange(1, 9))),
    }
    for mark, text in kinds.items():
        while mark in pattern:
            pattern = pattern.replace(mark, text(), 1)
    return pattern


def labelled_pages(count: int = 400, seed: int = 1) -> list[list[tuple[str, bool]]]:
    """Pages as parts of HTML, in order, each with whether it opens, holds or closes the article."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        opening, closing = rng.choice(ARTICLES).split("{}")
        inside = [(_filled(rng, "<h1>{p}</h1>"), True)] * (rng.random() < 0.9)
        for _ in range(rng.randrange(1, 12)):
            inside.append((_filled(rng, rng.choice(PARAGRAPHS)), True))
            if rng.random() < 0.06:
                inside.append((_filled(rng, rng.choice(ANYWHERE)), False))
        before = [(_filled(rng, p), False) for p in rng.sample(BEFORE, rng.randrange(4)) + rng.sample(ANYWHERE, rng.randrange(3))]
        after = [(_filled(rng, p), False) for p in rng.sample(ANYWHERE, rng.randrange(3)) + rng.sample(AFTER, rng.randrange(3))]
        pages.append([("<html><body>", False), *before, (opening, True), *inside, (closing, True), *after])
    return pages
