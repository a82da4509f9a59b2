"""Web pages as a sequence of leaf text blocks, each with what surrounds it."""

from __future__ import annotations

import re
from dataclasses import dataclass
from html.parser import HTMLParser

#: Elements that hold no text for a reader.
HIDDEN = frozenset("script style template noscript head title textarea select option svg iframe object".split())
#: What a head can hold; anything else ends it, as its end tag may be left out.
HEAD_PARTS = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
#: Elements that start a block of their own; all others run on inside one.
BLOCKS = frozenset(
    "html body div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption article section main aside "
    "nav header footer form fieldset legend button label blockquote pre figure figcaption address details summary dialog hr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: A new element of the key's kind ends an open one of these kinds.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr",), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
#: An unclosed paragraph or list item does not reach out of these.
HOLDERS = frozenset("ul ol dl table article section main aside nav header footer form div body".split())


@dataclass
class Block:
    """One leaf block: its text, and the names of its ancestors and of their classes, ids and roles."""

    text: str
    tag: str
    marks: frozenset[str]
    linked_chars: int


class BlockReader(HTMLParser):
    """Collects the blocks of a page; tags that are never closed or never opened do no harm."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self._open: list[tuple[str, frozenset[str]]] = []
        self._hidden = self._links = self._linked = 0
        self._text: list[str] = []

    def _finish_block(self) -> None:
        if self._text:
            text = " ".join("".join(self._text).split())
            if text:
                tag = next((tag for tag, _ in reversed(self._open) if tag in BLOCKS), "")
                marks = self._open[-1][1] if self._open else frozenset()
                self.blocks.append(Block(text, tag, marks, self._linked))
            self._text, self._linked = [], 0

    def _close(self, at: int) -> None:
        for tag, _ in self._open[at:]:
            self._hidden -= tag in HIDDEN
            self._links -= tag == "a"
        del self._open[at:]

    def _close_last(self, tags: tuple[str, ...]) -> None:
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] in tags:
                return self._close(at)
            if self._open[at][0] in HOLDERS:
                return

    def _end_head(self) -> None:
        if self._open and self._open[-1][0] == "head":
            self._close(len(self._open) - 1)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in HEAD_PARTS:
            self._end_head()
        if tag in BLOCKS:
            self._finish_block()
            self._close_last(ENDED_BY.get(tag, ()) or ("p",))
        elif tag == "br":
            self._text.append(" ")
        if tag in VOID:
            return
        names = {word for key, value in attrs if value and key in ("class", "id", "role") for word in re.findall("[a-z]+", value.lower())}
        marks = self._open[-1][1] if self._open else frozenset()
        self._open.append((tag, marks | {f"in:{tag}"} | {f"named:{name}" for name in names}))
        self._hidden += tag in HIDDEN
        self._links += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self._finish_block()
        for at in range(len(self._open) - 1, -1, -1):
            if self._open[at][0] == tag:
                return self._close(at)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self._end_head()
        if not self._hidden:
            self._text.append(data)
            self._linked += len(data.strip()) if self._links else 0

    def close(self) -> None:
        super().close()
        self._finish_block()


def read_blocks(html: str) -> list[Block]:
    reader = BlockReader()
    reader.feed(html)
    reader.close()
    return reader.blocks


def features(blocks: list[Block]) -> list[list[str]]:
    """What the extraction model sees of each block: ancestors, names, length, links, punctuation."""
    result = []
    for place, block in enumerate(blocks):
        words = block.text.count(" ") + 1
        links = block.linked_chars / len(block.text)
        seen = ["any", f"tag:{block.tag}", f"words:{min(words.bit_length(), 7)}", *block.marks]
        seen.append("links:all" if links > 0.8 else "links:some" if links > 0.2 else "links:few")
        if block.text[-1] in ".!?…\"”»":
            seen.append("ends a sentence")
        if "©" in block.text:
            seen.append("copyright sign")
        if place == len(blocks) - 1:
            seen.append("last")
        result.append(seen)
    return result
