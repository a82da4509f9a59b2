"""Language identification by a byte convolutional network.

A text is read in lower case as UTF-8 bytes and cut into fixed-length windows
that cover all of it.  Filters of several widths slide over a window, each
keeps its greatest response, and a softmax layer turns these into language
probabilities; a document gets the mean over its windows.

The network is small and is trained in numpy on a bounded sample of labelled
windows; only its weights travel to the executors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import whole_text

#: Stands for "no byte" where a window is longer than what is left of the text.
PAD = 256
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


@dataclass
class ByteNetwork:
    """Filters as one table per width and offset: the response of each filter to a byte there."""

    languages: list[str]
    filters: dict[int, np.ndarray]  # width -> (width, 257, filters)
    bias: np.ndarray  # (all filters,)
    output: np.ndarray  # (all filters, languages)
    output_bias: np.ndarray

    def responses(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """The greatest response of every filter in each window, and where it was."""
        best, places = [], []
        for width, table in self.filters.items():
            span = windows.shape[1] - width + 1
            heat = table[0][windows[:, :span]]
            for offset in range(1, width):
                heat += table[offset][windows[:, offset : offset + span]]
            place = heat.argmax(axis=1)
            best.append(np.take_along_axis(heat, place[:, None], axis=1)[:, 0])
            places.append(place)
        return np.maximum(np.concatenate(best, axis=1) + self.bias, 0), places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        return _softmax(self.responses(windows)[0] @ self.output + self.output_bias)


def _softmax(scores: np.ndarray) -> np.ndarray:
    scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return scores / scores.sum(axis=1, keepdims=True)


def windows_of(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows covering the whole of each text, and how many each text has (one at least)."""
    encoded = [t.lower().encode("utf-8", "replace") for t in texts]
    counts = np.array([max(1, -(-len(b) // length)) for b in encoded], np.int64)
    cells = np.full(int(counts.sum()) * length, PAD, np.int16)
    at = 0
    for data, count in zip(encoded, counts.tolist()):
        cells[at : at + len(data)] = np.frombuffer(data, np.uint8)
        at += count * length
    return cells.reshape(-1, length), counts


def train(
    windows: np.ndarray,
    labels: np.ndarray,
    languages: list[str],
    widths: tuple[int, ...] = (2, 3, 4),
    filters: int = 12,
    epochs: int = 8,
    batch: int = 64,
    rate: float = 0.004,
    seed: int = 1,
) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy.

    Max pooling passes the gradient of a filter to one place per window, so a
    step touches only the bytes that gave the greatest responses.
    """
    rng = np.random.default_rng(seed)
    tables = {w: rng.normal(0, 0.3, (w, PAD + 1, filters)).astype(np.float32) for w in widths}
    for table in tables.values():
        table[:, PAD] = 0
    total = filters * len(widths)
    net = ByteNetwork(
        languages,
        tables,
        np.zeros(total, np.float32),
        rng.normal(0, 0.1, (total, len(languages))).astype(np.float32),
        np.zeros(len(languages), np.float32),
    )
    weights = [*tables.values(), net.bias, net.output, net.output_bias]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), batch):
            chosen = order[at : at + batch]
            seen, truth = windows[chosen], labels[chosen]
            hidden, places = net.responses(seen)
            error = _softmax(hidden @ net.output + net.output_bias)
            error[np.arange(len(chosen)), truth] -= 1
            error /= len(chosen)
            back = (error @ net.output.T) * (hidden > 0)
            slopes = []
            for number, (width, place) in enumerate(zip(widths, places)):
                slope = np.zeros_like(tables[width])
                part = back[:, number * filters : (number + 1) * filters]
                for offset in range(width):
                    bytes_there = np.take_along_axis(seen, place + offset, axis=1)
                    np.add.at(slope[offset], (bytes_there, np.arange(filters)[None, :]), part)
                slope[:, PAD] = 0
                slopes.append(slope)
            slopes += [back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for weight, slope, (mean, square) in zip(weights, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def fit_languages(
    docs: DataFrame,
    usable: Column | None = None,
    per_language: int = 600,
    excerpt_chars: int = 640,
    window: int = 128,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> ByteNetwork | None:
    """Train on about ``per_language`` labelled documents of each language.

    Only rows with a label and a letter in their text count, and of these only
    where ``usable`` holds.  The sample is drawn by a hash of the id; of each
    document in it the network sees an excerpt from a hash-random place.  A rare
    language gives all of its documents.  None if there is nothing to learn.
    """
    labelled = docs.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    if usable is not None:
        labelled = labelled.where(usable)
    counts = {r["lang"]: r["count"] for r in labelled.groupBy(F.col(lang_col).alias("lang")).count().collect()}
    if not counts:
        return None
    languages = sorted(counts)
    draw = F.pmod(F.xxhash64(F.lit("sample"), id_col), F.lit(1_000_000)) / 1_000_000
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / counts[lang])])
    place = F.pmod(F.xxhash64(F.lit("place"), id_col), F.greatest(F.length(text_col) - excerpt_chars, F.lit(0)) + 1)
    sample = (
        labelled.where(draw < share[F.col(lang_col)])
        .select(F.col(lang_col).alias("lang"), F.substring(F.col(text_col), (place + 1).cast("int"), F.lit(excerpt_chars)).alias("text"))
        .collect()
    )
    if not sample:
        return None
    sample.sort()
    windows, counts_per_text = windows_of([r["text"] for r in sample], window)
    labels = np.repeat([languages.index(r["lang"]) for r in sample], counts_per_text)
    filled = (windows != PAD).sum(axis=1) >= min(window // 2, 16)
    if filled.any():
        windows, labels = windows[filled], labels[filled]
    return train(windows, labels, languages)


def identify_languages(
    docs: DataFrame, network: ByteNetwork | None, window: int = 128, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per document: ``id_col``, ``lang_pred`` and ``score``.

    ``score`` is the mean probability of the language over all windows of the
    text.  NULL texts, and texts without a letter, get ``und`` with score 0, and
    so does every text when there is no network.  Repeated rows repeat their
    result.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(text_col).alias("text"))

    def judge(texts: list[str]) -> tuple[list[str], list[float]]:
        if network is None or not texts:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        windows, counts = windows_of(texts, window)
        chances = np.concatenate([network.probabilities(windows[at : at + 512]) for at in range(0, len(windows), 512)])
        means = np.add.reduceat(chances, np.cumsum(counts) - counts, axis=0) / counts[:, None]
        lettered = [bool(LETTER.search(t)) for t in texts]
        best = means.argmax(axis=1)
        return (
            [network.languages[b] if known else UNKNOWN for b, known in zip(best.tolist(), lettered)],
            [min(1.0, float(means[i, b])) if known else 0.0 for i, (b, known) in enumerate(zip(best, lettered))],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                names, scores = judge(part["text"].to_pylist())
                columns = [part["id"], pa.array(names, pa.string()), pa.array(scores, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "lang_pred", "score"])

    result = rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
    return result.withColumnRenamed("id", id_col)
