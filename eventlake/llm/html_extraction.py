"""Main text of web pages by a linear-chain conditional random field.

A page is read as its leaf text blocks.  Each block belongs to the article or
does not; the field weighs what is known of a block (its ancestors and their
names, its length, links and punctuation) and how labels follow each other, and
Viterbi decoding picks the likeliest labels of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.labelled_pages import labelled_pages
from eventlake.llm.page_blocks import BlockReader, features, read_blocks
from eventlake.llm.text import whole_text


@dataclass
class ArticleField:
    """``weights`` of features for "in the article" against "not", and ``steps[a][b]`` for label b after a."""

    weights: dict[str, float]
    steps: list[list[float]]

    def decode(self, page: list[list[str]]) -> list[bool]:
        """The likeliest labels of a page's blocks."""
        if not page:
            return []
        get, steps = self.weights.get, self.steps
        out, inside, back = 0.0, 0.0, []
        for place, seen in enumerate(page):
            gain = sum(get(name, 0.0) for name in seen)
            if not place:
                inside = gain
                continue
            to_out, to_in = (out + steps[0][0], inside + steps[1][0]), (out + steps[0][1], inside + steps[1][1])
            back.append((to_out[1] > to_out[0], to_in[1] > to_in[0]))
            out, inside = max(to_out), max(to_in) + gain
        labels = [inside > out]
        for choice in reversed(back):
            labels.append(choice[labels[-1]])
        return labels[::-1]


def _expected(gains: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block is in the article, and expected label steps (forward-backward)."""
    count = len(gains)
    local = np.stack([np.zeros(count), gains], axis=1)
    ahead, behind = np.zeros((count, 2)), np.zeros((count, 2))
    ahead[0] = local[0]
    for i in range(1, count):
        ahead[i] = local[i] + np.logaddexp(ahead[i - 1, 0] + steps[0], ahead[i - 1, 1] + steps[1])
    for i in range(count - 2, -1, -1):
        after = local[i + 1] + behind[i + 1]
        behind[i] = np.logaddexp(steps[:, 0] + after[0], steps[:, 1] + after[1])
    total = np.logaddexp(*ahead[-1])
    pairs = ahead[:-1, :, None] + steps + (local + behind)[1:, None, :] - total
    return np.exp(ahead[:, 1] + behind[:, 1] - total), np.exp(pairs).sum(axis=0)


def train_field(pages: list[tuple[list[list[str]], list[bool]]], epochs: int = 6, rate: float = 0.3, decay: float = 1e-3) -> ArticleField:
    """Fit by stochastic gradient steps on the likelihood of the labelled pages."""
    names = {name: i for i, name in enumerate(sorted({name for page, _ in pages for seen in page for name in seen}))}
    weights, squares = np.zeros(len(names)), np.full(len(names), 1e-6)
    steps, step_squares = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    coded = [([[names[n] for n in seen] for seen in page], np.array(labels, int)) for page, labels in pages if page]
    for _ in range(epochs):
        for page, labels in coded:
            chances, moves = _expected(np.array([weights[seen].sum() for seen in page]), steps)
            slope = -decay * weights
            for seen, miss in zip(page, labels - chances):
                slope[seen] += miss
            squares += slope * slope
            weights += rate * slope / np.sqrt(squares)
            truth = np.zeros((2, 2))
            np.add.at(truth, (labels[:-1], labels[1:]), 1)
            step_slope = truth - moves - decay * steps
            step_squares += step_slope * step_slope
            steps += rate * step_slope / np.sqrt(step_squares)
    return ArticleField({name: float(weights[i]) for name, i in names.items()}, steps.tolist())


def read_labelled(page: list[tuple[str, bool]]) -> tuple[list[list[str]], list[bool]]:
    """Features and labels of the blocks of a page given in labelled parts."""
    reader, labels = BlockReader(), []
    for html, in_article in page:
        reader.feed(html)
        reader._finish_block()
        labels += [in_article] * (len(reader.blocks) - len(labels))
    reader.close()
    return features(reader.blocks), labels + [False] * (len(reader.blocks) - len(labels))


@cache
def default_field() -> ArticleField:
    return train_field([read_labelled(page) for page in labelled_pages()])


def main_text(html: str, field: ArticleField) -> str:
    blocks = read_blocks(html)
    return "\n".join(block.text for block, kept in zip(blocks, field.decode(features(blocks))) if kept)


def extract_articles(pages: DataFrame, field: ArticleField | None = None, id_col: str = "page_id", html_col: str = "html") -> DataFrame:
    """One row per page: ``id_col`` and ``text``, the article without what surrounds it.

    Blocks stand in page order on lines of their own, with references decoded
    and white space turned into single spaces.  NULL, empty and text-free pages
    give the empty text; repeated rows repeat their result.
    """
    shared = field or default_field()
    rows = pages.select(F.col(id_col).alias("id"), whole_text(html_col).alias("html"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [main_text(html, shared) for html in part["html"].to_pylist()]
                yield pa.RecordBatch.from_arrays([part["id"], pa.array(texts, pa.string())], ["id", "text"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string").withColumnRenamed("id", id_col)
