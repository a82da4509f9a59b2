"""Quality rules for documents: base figures and an n-gram perplexity band per language.

Spark counts the byte n-grams of all texts that are neither repetitive nor full
of symbols; from these a modified Kneser-Ney model is estimated and stored as
sorted arrays of packed n-grams, which tasks memory-map.  N-grams beyond the room
of the arrays are joined to the texts that hold them.  Texts that the model
finds far easier (endless repeats) or far harder (noise, markup) than is usual
for their language are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared_arrays import open_arrays, share_arrays
from eventlake.llm.text import stored, whole_text
from eventlake.llm.word_arrays import SPREAD, mixed, read_words, text_slices

#: Bytes per n-gram; up to eight fit into one packed number.
ORDER = 5
SYMBOLS = re.compile(rb"[#*$%&|<>]")
WINDOW_WORDS = 8


def packed_grams(texts: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram ending at each byte of each text, and the number of bytes per text.

    Texts are read in lower case with one space between words; spaces stand
    before a text's first byte.
    """
    lead = b" " * (order - 1)
    read = [b" ".join(text.lower().split()) for text in texts]
    sizes = np.fromiter(map(len, read), np.int64, len(read))
    letters = np.frombuffer(b"".join(lead + text for text in read), np.uint8).astype(np.uint64)
    grams = np.zeros(max(0, len(letters) - order + 1), np.uint64)
    for offset in range(order):
        grams = grams << np.uint64(8) | letters[offset : offset + len(grams)]
    first = np.cumsum(sizes + order - 1) - (sizes + order - 1)
    inside = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
    return grams[inside], sizes


def count_packed_grams(texts: DataFrame) -> DataFrame:
    """``gram`` and ``count`` over all ordinary texts, added up in the tasks before the shuffle."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches):
            words = read_words(part)
            ordinary = _ordinary(np.diff(words.bounds), _repeated_words(words), _symbols(part))
            grams, counts = np.unique(packed_grams([part[i] for i in np.flatnonzero(ordinary)])[0], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(grams.view(np.int64)), pa.array(counts)], ["gram", "count"])

    return texts.mapInArrow(run, "gram long, count long").groupBy("gram").agg(F.sum("count").alias("count"))


def _symbols(texts: list[bytes]) -> np.ndarray:
    return np.array([len(SYMBOLS.findall(text)) for text in texts], np.int64)


def _ordinary(n_words: np.ndarray, n_repeat_words: np.ndarray, n_symbols: np.ndarray) -> np.ndarray:
    """Texts to learn from: they pass the base rule and have at most one symbol in ten words."""
    return (n_words >= 20) & (100 * n_repeat_words <= 30 * n_words) & (10 * n_symbols <= n_words)


def _discounts(n: list[int]) -> np.ndarray:
    """What modified Kneser-Ney takes off n-grams seen 0, once, twice, and three or more times.

    ``n[c]`` is how many n-grams were seen ``c`` times, for c from 1 to 4.
    """
    if not all(n[1:]):
        return np.array([0, 0.5, 0.75, 0.75])
    y = n[1] / (n[1] + 2 * n[2])
    return np.clip([0, 1 - 2 * y * n[2] / n[1], 2 - 3 * y * n[3] / n[2], 3 - 4 * y * n[4] / n[3]], [0, 0.1, 0.1, 0.1], [0, 0.95, 1.9, 2.9])


def _times_seen(counts: np.ndarray) -> list[int]:
    return np.bincount(np.minimum(counts, 5), minlength=6)[:5].tolist()


def estimate_model(grams: np.ndarray, counts: np.ndarray, order: int = ORDER) -> dict[str, np.ndarray]:
    """Sorted arrays per order: ``grams`` with log10 ``chances``, ``contexts`` with log10 ``backoffs``.

    Below the highest order an n-gram counts once for each different byte seen
    before it.
    """
    place = np.argsort(grams)
    grams, counts, levels = grams[place], counts[place], []
    for size in range(order, 0, -1):
        taken = _discounts(_times_seen(counts))[np.minimum(counts, 3)]
        contexts, owner = np.unique(grams >> np.uint64(8), return_inverse=True)
        totals = np.bincount(owner, counts)
        levels.append((grams, (counts - taken) / totals[owner], contexts, np.bincount(owner, taken) / totals, owner))
        grams, counts = np.unique(grams & np.uint64(2 ** (8 * (size - 1)) - 1), return_counts=True)
    model, shorter, below = {}, np.zeros(1, np.uint64), np.array([1 / 256])
    for size, (grams, chances, contexts, backoffs, owner) in enumerate(reversed(levels), 1):
        suffix = np.searchsorted(shorter, grams & np.uint64(2 ** (8 * (size - 1)) - 1))
        chances = chances + backoffs[owner] * below[suffix]
        model |= {
            f"grams{size}": grams,
            f"chances{size}": np.log10(chances),
            f"contexts{size}": contexts,
            f"backoffs{size}": np.log10(backoffs),
        }
        shorter, below = grams, chances
    return model


def _is_among(grams: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which n-grams are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(grams), bool)
    return known[np.minimum(np.searchsorted(known, grams), len(known) - 1)] == grams


def log_chances(model: dict[str, np.ndarray], grams: np.ndarray, order: int = ORDER) -> np.ndarray:
    """log10 of each n-gram's last byte given those before it."""
    result = np.zeros(len(grams))
    asked = np.arange(len(grams))
    for size in range(order, 0, -1):
        known, chances = model[f"grams{size}"], model[f"chances{size}"]
        if not len(known):
            continue
        place = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        there = known[place] == grams
        result[asked[there]] += chances[place[there]]
        asked, grams = asked[~there], grams[~there]
        contexts = model[f"contexts{size}"]
        place = np.minimum(np.searchsorted(contexts, grams >> np.uint64(8)), len(contexts) - 1)
        result[asked] += np.where(contexts[place] == grams >> np.uint64(8), model[f"backoffs{size}"][place], 0)
        grams = grams & np.uint64(2 ** (8 * (size - 1)) - 1)
    result[asked] -= np.log10(256)
    return result


def longest_chances(model: dict[str, np.ndarray], grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """log10 chances of n-grams of the highest order from their counts and the rest of the model."""
    context = np.searchsorted(model[f"contexts{ORDER}"], grams >> np.uint64(8))
    suffix = np.searchsorted(model[f"grams{ORDER - 1}"], grams & np.uint64(2 ** (8 * (ORDER - 1)) - 1))
    own = (counts - model["discounts"][np.minimum(counts, 3)]) / model["totals"][context]
    return np.log10(own + 10.0 ** (model[f"backoffs{ORDER}"][context] + model[f"chances{ORDER - 1}"][suffix]))


def _sorted_columns(table: DataFrame) -> list[np.ndarray]:
    """The columns of a table of n-grams, ordered by the first."""
    columns = [column.to_numpy() for column in table.toArrow().columns]
    place = np.argsort(columns[0])
    return [columns[0][place].view(np.uint64), *(column[place] for column in columns[1:])]


def train_model(
    docs: DataFrame, most_grams: int = 2_000_000, text_col: str = "text"
) -> tuple[dict[str, np.ndarray], DataFrame | None]:
    """Count the n-grams of all texts and estimate the model; returns its arrays and the n-grams they have no room for.

    An n-gram seen once tells nothing of any other text and is left to the
    shorter ones.  All others shape the model.  The arrays hold every shorter
    n-gram, as the alphabet limits their number, and up to ``most_grams`` of the
    highest order, the frequent ones.  The others are returned as a table of
    ``gram`` and ``count``, None if there are none.
    """
    counts = stored(count_packed_grams(docs.select(whole_text(text_col).alias("text"))), "gram-counts")
    level = F.floor(F.log2("count"))
    sizes = {r["level"]: r["count"] for r in counts.groupBy(level.alias("level")).count().collect()}
    least, held = max(sizes, default=1) + 1, 0
    while least > 1 and held + sizes.get(least - 1, 0) <= most_grams:
        least -= 1
        held += sizes.get(least, 0)
    rare = {r["times"]: r["count"] for r in counts.where("count <= 4").groupBy(F.col("count").alias("times")).count().collect()}
    discounts = _discounts([rare.get(times, 0) for times in range(5)])

    common = counts.where("count > 1")
    taken = F.when(F.col("count") == 2, float(discounts[2])).otherwise(float(discounts[3]))
    by_context = common.groupBy(F.shiftright("gram", 8).alias("context")).agg(F.sum("count"), F.sum(taken))
    contexts, totals, taken_off = _sorted_columns(by_context)
    shorter = common.groupBy(F.col("gram").bitwiseAND(F.lit(2 ** (8 * (ORDER - 1)) - 1)).alias("gram")).count()
    model = estimate_model(*_sorted_columns(shorter), order=ORDER - 1) | {
        f"contexts{ORDER}": contexts,
        f"backoffs{ORDER}": np.log10(taken_off / totals),
        "totals": totals,
        "discounts": discounts,
    }
    grams, times = _sorted_columns(counts.where(F.col("count") >= 2**least))
    model |= {f"grams{ORDER}": grams, f"chances{ORDER}": longest_chances(model, grams, times)}
    model = {name: array.astype(np.float32) if name.startswith(("chances", "backoffs")) else array for name, array in model.items()}
    return model, common.where(F.col("count") < 2**least) if least > 1 else None


def add_missing_grams(judged: DataFrame, missing: DataFrame, model: str) -> DataFrame:
    """``judged`` with its ``log_perplexity`` corrected for the n-grams that the arrays of ``model`` lack."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = open_arrays(model)
        for batch in batches:
            grams = batch["gram"].to_numpy().view(np.uint64)
            gain = longest_chances(arrays, grams, batch["count"].to_numpy()) - log_chances(arrays, grams)
            yield pa.RecordBatch.from_arrays([batch["gram"], pa.array(gain)], ["gram", "gain"])

    asked = judged.select("row", F.explode("unknown").alias("gram"))
    gains = asked.join(missing.mapInArrow(run, "gram long, gain double"), "gram").groupBy("row").agg(F.sum("gain").alias("gain"))
    corrected = F.col("log_perplexity") - F.coalesce("gain", F.lit(0.0)) / F.greatest("n_bytes", F.lit(1))
    return judged.drop("unknown").join(gains, "row", "left").withColumn("log_perplexity", corrected).drop("gain")


def _repeated_words(words) -> np.ndarray:
    """Per text, how many words lie in a window of eight that the text holds twice or more."""
    count = len(words.codes)
    hashes = mixed((words.codes + 1).astype(np.uint64) * SPREAD[0])
    for span in (1, 2, 4):
        later = np.concatenate((hashes[span:], np.zeros(min(span, count), np.uint64)))
        hashes = mixed(hashes * SPREAD[2] + later)
    owners = words.owners()
    fits = np.arange(count) + WINDOW_WORDS <= words.bounds[owners + 1]
    starts = np.flatnonzero(fits)
    _, same, times = np.unique(hashes[starts] + owners[starts].astype(np.uint64) * SPREAD[1], return_inverse=True, return_counts=True)
    again = starts[times[same] > 1]
    edges = np.zeros(count + 1, np.int64)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW_WORDS, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges)[:-1] > 0)))
    return covered[words.bounds[1:]] - covered[words.bounds[:-1]]


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(" \t\r\x0b\x0c")]
    return len(lines) - len(set(lines))


def judge_documents(
    docs: DataFrame,
    width: float = 9.0,
    short_text: float = 400.0,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    most_grams: int = 2_000_000,
) -> DataFrame:
    """One row per document with its figures, ``base_failed``, ``log_perplexity``, the language's band and ``kept``.

    Figures: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``.  The base rule fails texts of under 20 words and texts
    with over 30 % of their words in repeated windows; NULL counts as the empty
    text and fails.  ``log_perplexity`` is per byte.  A language's band (NULL is
    a language of its own) reaches ``width`` times the spread of its documents'
    values to both sides of their median, and wider for texts short against
    ``short_text`` bytes, whose values scatter more.  A language without any
    ordinary text takes the band of all languages together; without one anywhere
    the base rule decides alone.  Repeated rows repeat their
    result; an empty table gives an empty one.  Tasks hold ``most_grams`` of the
    longest n-grams in memory; further ones are joined, with the same result.
    """
    arrays, missing = train_model(docs, most_grams, text_col)
    model = share_arrays(docs.sparkSession, arrays)
    missing_grams = missing is not None
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), whole_text(text_col).alias("text"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays, row = open_arrays(model), TaskContext.get().partitionId() << 40
        for part, texts in text_slices(batches, 1_000_000):
            words = read_words(texts)
            grams, sizes = packed_grams(texts)
            sums = np.concatenate(([0], np.cumsum(log_chances(arrays, grams))))
            ends = np.cumsum(sizes)
            letters = np.array([len(word.decode("utf-8", "replace")) for word in words.distinct] or [0])
            chars = np.concatenate(([0], np.cumsum(letters[words.codes])))
            decoded = [text.decode("utf-8", "replace") for text in texts]
            columns = {
                "id": part["id"],
                "lang": part["lang"],
                "n_words": pa.array(np.diff(words.bounds)),
                "word_chars": pa.array(np.diff(chars[words.bounds])),
                "n_symbols": pa.array(_symbols(texts)),
                "n_dup_lines": pa.array(map(_repeated_lines, decoded), pa.int64()),
                "n_repeat_words": pa.array(_repeated_words(words)),
                "n_bytes": pa.array(sizes),
                "log_perplexity": pa.array((sums[ends - sizes] - sums[ends]) / np.maximum(sizes, 1)),
            }
            if missing_grams:
                unknown = ~_is_among(grams, arrays[f"grams{ORDER}"])
                bounds = np.concatenate(([0], np.cumsum(unknown)))[np.concatenate(([0], ends))]
                columns["unknown"] = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams[unknown].view(np.int64)))
                columns["row"] = pa.array(np.arange(row, row + len(texts)))
                row += len(texts)
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    figures = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_bytes long"
    kind = rows.schema["id"].dataType.simpleString()
    asked = ", unknown array<long>, row long" if missing_grams else ""
    judged = stored(rows.mapInArrow(run, f"id {kind}, lang string, {figures}, log_perplexity double{asked}"), "quality")
    if missing_grams:
        judged = stored(add_missing_grams(judged, missing, model).drop("row"), "quality")
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = judged.withColumn("base_failed", base_failed)

    quartiles = F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 1000)
    ordinary = judged.where("not base_failed and 10 * n_symbols <= n_words")
    bands = ordinary.groupBy(F.col("lang").alias("band_lang")).agg(quartiles.alias("own"))
    overall = ordinary.agg(quartiles.alias("all_languages"))
    # Between the quartiles lie 1.35 standard deviations of a normal spread.
    spread = (F.col("q")[2] - F.col("q")[0]) / 1.35
    reach = width * F.greatest(spread, F.lit(0.01)) * F.sqrt(1 + short_text / F.greatest("n_bytes", F.lit(1)))
    return (
        judged.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left")
        .crossJoin(F.broadcast(overall))
        .withColumn("q", F.coalesce("own", "all_languages"))
        .withColumn("lower", F.col("q")[1] - reach)
        .withColumn("upper", F.col("q")[1] + reach)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("log_perplexity").between(F.col("lower"), F.col("upper")), F.lit(True)))
        .withColumnRenamed("id", id_col)
        .drop("lang", "band_lang", "own", "all_languages", "q", "n_bytes")
    )
