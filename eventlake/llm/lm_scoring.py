"""Language-model scores from a log-frequency Bloom filter.

Spark counts words and word pairs.  A count is kept as its binary logarithm: an
n-gram of level q is entered into the filter under each of the levels 1 to q,
and asking level after level until one is missing gives its count back.  The
filter grows with the corpus, is built in segments by the tasks that hold the
counts, and is memory-mapped by the tasks that score.  Where it would outgrow an
executor it holds the frequent n-grams only, and Spark joins the rest to the
documents that ask for them.

Pair probabilities are smoothed with word probabilities; how far to trust the
pairs is fitted by leaving each training pair out of its own count.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.shared_arrays import open_arrays, share_arrays
from eventlake.llm.text import stored, whole_text
from eventlake.llm.word_arrays import SPREAD, Words, mixed, read_words, text_slices

#: Closes every text; no word is empty.
END = b""
PROBES = 3
#: Weights of word probabilities to choose from.
TRUSTS = 10.0 ** np.arange(0, 8.5, 0.5)
#: So few probabilities have a product that a double can hold.
PRODUCT = 8
#: So many n-grams of a task are held to be added up before they are shuffled.
GATHERED = 4_000_000


def _pairs(words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word with the one before it, and the code before it (-1 at a text's start)."""
    before = np.concatenate(([-1], words.codes[:-1]))
    before[words.bounds[:-1]] = -1
    left = np.where(before < 0, SPREAD[2], hashes[before])
    return mixed(left * SPREAD[0] + hashes[words.codes]), before


def _added_up(counted: Iterable[tuple[np.ndarray, np.ndarray]], most: int = GATHERED) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """N-grams and their counts, those of several slices together: each n-gram once per about ``most`` that are held."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def total() -> tuple[np.ndarray, np.ndarray]:
        grams, counts = (np.concatenate(x) for x in zip(*held))
        order = np.argsort(grams, kind="stable")  # merges the slices, which are in order
        grams, counts = grams[order], counts[order]
        firsts = np.flatnonzero(np.append(True, grams[1:] != grams[:-1]))
        return grams[firsts], np.add.reduceat(counts, firsts)

    size = 0
    for grams, counts in counted:
        if len(grams):
            held.append((grams, counts))
            size += len(grams)
        if size > most:
            held = [total()]
            size = len(held[0][0])
            if size > most // 2:
                yield held.pop()
                size = 0
    if held:
        yield total()


def count_grams(texts: DataFrame, order: int, segments: int = 1) -> DataFrame:
    """``gram`` (64-bit hash) and ``count`` of words or word pairs, as far as a task can add them up itself.

    With several ``segments`` of a filter, the rows of a ``segment`` are together.
    """

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, part in text_slices(batches):
            words = read_words((text.lower() for text in part), END)
            hashes = words.hashes()
            if order == 1:
                grams, counts = hashes, np.bincount(words.codes, minlength=len(hashes))
            else:
                grams, counts = np.unique(_pairs(words, hashes)[0], return_counts=True)
            yield grams, counts

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, counts in _added_up(counted(batches)):
            segment = ((grams.view(np.int64) >> 40) % segments).astype(np.int16)  # short numbers sort fast
            order = np.argsort(segment, kind="stable")
            bounds = pa.array(np.searchsorted(segment[order], np.arange(segments + 1)), pa.int32())
            lists = [pa.ListArray.from_arrays(bounds, pa.array(x[order].view(np.int64))) for x in (grams, counts.astype(np.int64))]
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(segments), pa.int32()), *lists], ["segment", "grams", "counts"])

    lists = texts.mapInArrow(run, "segment int, grams array<long>, counts array<long>")
    # Lists take less room in the shuffle than a row for each n-gram.
    dealt = lists.repartition("segment") if segments > 1 else lists
    rows = dealt.select("segment", F.inline(F.arrays_zip("grams", "counts")))
    return rows.select("segment", F.col("grams").alias("gram"), F.col("counts").alias("count"))


def count_pairs(texts: DataFrame, counts: DataFrame, frequent: Column) -> DataFrame:
    """``gram`` and ``count`` of all word pairs, and ``word_count`` of the pair's second word.

    ``counts`` are those of the words; the ones where ``frequent`` holds go to every task.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, part in text_slices(batches):
            words = read_words((text.lower() for text in part), END)
            hashes = words.hashes()
            grams, first, times = np.unique(_pairs(words, hashes)[0], return_index=True, return_counts=True)
            columns = [grams.view(np.int64), hashes[words.codes[first]].view(np.int64), times.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["gram", "word", "count"])

    pairs = texts.mapInArrow(run, "gram long, word long, count long").groupBy("gram").agg(F.sum("count").alias("count"), F.first("word").alias("word"))
    named = [F.col("gram").alias("word"), F.col("count").alias("word_count")]
    common = F.broadcast(counts.where(frequent).select(*named))
    rest = pairs.join(common, "word", "left_anti").join(counts.where(~frequent).select(*named), "word")
    return stored(pairs.join(common, "word").unionByName(rest).select("gram", "count", "word_count"), "pair-counts")


def _places(grams: np.ndarray, level: int, probe: int, bits: int) -> np.ndarray:
    return mixed(grams * SPREAD[probe] + np.uint64(level * PROBES + probe + 1)) & np.uint64(bits - 1)


def build_filter(grams: DataFrame, segments: int, segment_bits: int) -> np.ndarray:
    """The filter as one row of bytes per segment.

    An n-gram belongs to the segment its hash names; rows that have a
    ``segment`` already lie together by it.
    """

    def fill(bits: np.ndarray, grams: np.ndarray, counts: np.ndarray) -> None:
        levels = np.log2(counts).astype(np.int64) + 1
        for level in range(1, int(levels.max()) + 1):
            for probe in range(PROBES):
                bits[_places(grams[levels >= level], level, probe, segment_bits)] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, bits = -1, np.zeros(0, bool)

        def out() -> pa.RecordBatch:
            packed = np.packbits(bits, bitorder="little").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([current], pa.int32()), pa.array([packed], pa.binary())], ["segment", "bits"])

        for batch in batches:
            segment = batch["segment"].to_numpy()
            for one in np.unique(segment):
                if one != current:
                    if current >= 0:
                        yield out()
                    current, bits = int(one), np.zeros(segment_bits, bool)
                own = segment == one
                fill(bits, batch["gram"].to_numpy()[own].view(np.uint64), batch["count"].to_numpy()[own])
        if current >= 0:
            yield out()

    if "segment" not in grams.columns:
        grams = grams.withColumn("segment", F.pmod(F.shiftright("gram", 40), F.lit(segments)).cast("int")).repartition("segment")
    filled = (
        grams.groupBy("segment", "gram")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("segment")
        .mapInArrow(run, "segment int, bits binary")
    )
    table = np.zeros((segments, segment_bits // 8), np.uint8)
    for row in filled.toLocalIterator():
        table[row["segment"]] = np.frombuffer(row["bits"], np.uint8)
    return table


def probe_counts(table: np.ndarray, grams: np.ndarray, least: int = 1) -> np.ndarray:
    """The count each n-gram was entered with, up to rounding; 0 if it is missing or below level ``least``."""
    segments, segment_bits = len(table), table.shape[1] * 8
    flat = table.reshape(-1)
    base = ((grams.view(np.int64) >> 40) % segments) * table.shape[1]
    levels = np.zeros(len(grams), np.int64)
    asked, level = np.arange(len(grams)), 1
    while len(asked):
        for probe in range(PROBES):
            place = _places(grams[asked], level, probe, segment_bits).astype(np.int64)
            asked = asked[flat[base[asked] + (place >> 3)] >> (place & 7).astype(np.uint8) & 1 == 1]
        levels[asked] = level
        level += 1
    levels[levels < least] = 0
    return np.where(levels > 1, 1.5 * 2.0 ** (levels - 1), levels)


class FilterModel:
    """Smoothed probabilities of the words of a batch of texts, from the filter."""

    def __init__(self, filters: dict[str, np.ndarray], words: Words, total: int, distinct: int, least: int = 1):
        hashes = words.hashes()
        seen = probe_counts(filters["words"], hashes, least)
        self.grams, before = _pairs(words, hashes)
        grams, places = np.unique(self.grams, return_inverse=True)
        starts = seen[words.codes[words.bounds[1] - 1]]
        self.single = (seen[words.codes] + 1) / (total + distinct + 1)
        self.context = np.where(before < 0, starts, seen[before])  # as many texts start as end
        self.pair = np.minimum(probe_counts(filters["pairs"], grams, least)[places], self.context)
        # Up to PRODUCT probabilities of a text are multiplied before their logarithm is taken.
        firsts = words.bounds[:-1]
        self.pieces = np.union1d(firsts, np.arange(0, len(words.codes), PRODUCT))
        self.firsts = np.searchsorted(self.pieces, firsts)

    def log10(self, trusts: Sequence[float], left_out: int = 0) -> np.ndarray:
        """One row per text: the logarithm of its probability under each of ``trusts``.

        With ``left_out=1`` every pair is left out of its own count, as fits a training text.
        """
        pair, context = np.maximum(self.pair - left_out, 0), np.maximum(self.context - left_out, 0)
        scores, chances, below = [], np.empty(len(pair)), np.empty(len(pair))
        for trust in trusts:
            # Large arrays are used again, as new ones cost more than the arithmetic.
            np.multiply(self.single, trust, out=chances)
            chances += pair
            chances /= np.add(context, trust, out=below)
            products = np.multiply.reduceat(chances, self.pieces)
            scores.append(np.add.reduceat(np.log10(products), self.firsts))
        return np.stack(scores, axis=1)


def likeliest_trust(scored: DataFrame) -> int:
    """The place in ``TRUSTS`` of the weight under which all training texts are likeliest, from the sums in ``fit``."""
    sums = scored.select(F.posexplode("fit").alias("option", "likelihood")).groupBy("option").agg(F.sum("likelihood").alias("likelihood"))
    first = sums.orderBy(F.desc("likelihood"), "option").first()
    return first["option"] if first else 0


def _lists(grams: np.ndarray, chosen: np.ndarray, firsts: np.ndarray) -> pa.ListArray:
    """The n-grams of the ``chosen`` tokens as one list per text."""
    bounds = np.concatenate(([0], np.cumsum(np.add.reduceat(chosen, firsts, dtype=np.int64))))
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(grams.view(np.int64)))


def fit_trust_to_counts(counts: DataFrame, pairs: DataFrame, size: int) -> float:
    """The weight that ``likeliest_trust`` finds, from exact counts instead of the texts."""
    context = counts.agg(*[F.sum(F.col("count") * F.log(F.col("count") - 1 + F.lit(float(t)))) for t in TRUSTS]).first()
    pair = pairs.agg(*[F.sum(F.col("count") * F.log(F.col("count") - 1 + F.lit(float(t) / size) * (F.col("word_count") + 1))) for t in TRUSTS])
    return float(TRUSTS[np.argmax(np.subtract(pair.first(), context))])


def least_level(grams: DataFrame, most_bits: int, highest: int) -> tuple[int, int]:
    """The lowest level (at most ``highest``) from which on the n-grams fit into ``most_bits``, and the entries they make."""
    level = F.floor(F.log2("count")) + 1
    sizes = {r["level"]: r["level"] * r["count"] for r in grams.groupBy(level.alias("level")).count().collect()}
    least = 1
    while least < highest and 2 * PROBES * sum(n for q, n in sizes.items() if q >= least) > most_bits:
        least += 1
    return least, sum(n for q, n in sizes.items() if q >= least)


def score_documents(
    docs: DataFrame,
    training: Column,
    filter_mb: float = 64,
    frequent_words: int = 1_000_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document: ``id_col``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    The model learns from the rows where ``training`` holds.  Tokens are the
    words in ASCII lower case and one end per text; NULL counts as the empty
    text, which is just its end.  ``base_score`` adds up exact add-one word
    probabilities, ``score`` those of the filter model, both as log10;
    ``n_known`` counts tokens that occur in training.  Repeated rows repeat
    their result.

    The filter takes half a byte to a byte per training token.  Beyond
    ``filter_mb`` it holds only n-grams from some count on, and rarer ones are
    joined to their counts, so that none is left out.  Exact counts of words that make up at least
    one in ``frequent_words`` of all tokens travel to the tasks (there cannot be
    more than that many); rarer words are joined to their counts.
    All training texts fit the smoothing.
    """
    spark = docs.sparkSession
    text = whole_text(text_col).alias("text")
    learnt = docs.where(training).select(text)
    counts = stored(count_grams(learnt, 1).groupBy("gram").agg(F.sum("count").alias("count")), "word-counts")
    sums = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("total"), F.count("*").alias("distinct")).first()
    total, distinct = sums["total"], sums["distinct"]
    frequent = counts.where(F.col("count") * frequent_words > total).toArrow()
    known = frequent["gram"].to_numpy().view(np.uint64)
    by_gram = np.argsort(known)

    segments, room = 64, int(filter_mb * 2**23)
    bits = max(2**13, 1 << (total * 4 // segments).bit_length())
    least, rare_pairs, trust = 1, None, None
    if segments * bits <= room:
        words = build_filter(counts, 8, bits)
        pairs = build_filter(count_grams(learnt, 2, segments - 8), segments - 8, bits)
    else:
        all_pairs = count_pairs(learnt, counts, F.col("count") * frequent_words > total)
        trust = fit_trust_to_counts(counts, all_pairs, total + distinct + 1)
        # Words sent to the tasks are in the filter too, so the level stays below theirs.
        grams = counts.select("count").unionAll(all_pairs.select("count"))
        least, entries = least_level(grams, room, max(1, (total // frequent_words).bit_length()))
        bits = min(2**20, max(2**13, 1 << (2 * PROBES * entries // segments).bit_length()))
        held = F.col("count") >= 2 ** (least - 1)

        def sized_filter(grams: DataFrame) -> np.ndarray:
            entries = grams.agg(F.coalesce(F.sum(F.floor(F.log2("count")) + 1), F.lit(0))).first()[0]
            return build_filter(grams, 1 + 2 * PROBES * entries // bits, bits)

        words, pairs = sized_filter(counts.where(held)), sized_filter(all_pairs.where(held).select("gram", "count"))
        rare_pairs = all_pairs.where(~held)
    arrays = share_arrays(
        spark,
        {
            "words": words,
            "pairs": pairs,
            "known": known[by_gram],
            "counts": frequent["count"].to_numpy()[by_gram],
        },
    )

    # Without a weight yet, texts are scored under all of them while they are read.
    trusts = TRUSTS.tolist() if trust is None else [trust]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data = open_arrays(arrays)
        known, counts = data["known"], data["counts"]
        for rows, part in text_slices(batches):
            words = read_words((text.lower() for text in part), END)
            hashes = words.hashes()
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            is_known = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            gain = np.where(is_known, np.log10(counts[place] + 1.0) if len(known) else 0.0, 0.0)
            firsts = words.bounds[:-1]
            rare = ~is_known[words.codes]
            model = FilterModel(data, words, total, distinct, least)
            asked = (model.pair == 0) & (least > 1)
            scores = model.log10(trusts)
            fits = [None] * len(part)
            if len(trusts) > 1:
                fits[0] = rows["learnt"].to_numpy(zero_copy_only=False) @ model.log10(trusts, left_out=1)
            columns = [
                rows["id"],
                pa.array(np.diff(words.bounds)),
                pa.array(np.add.reduceat(is_known[words.codes], firsts, dtype=np.int64)),
                pa.array(np.add.reduceat(gain[words.codes], firsts)),
                pa.array(list(scores), pa.list_(pa.float64())),
                pa.array(fits, pa.list_(pa.float64())),
                _lists(hashes[words.codes[rare]], rare, firsts),
                _lists(model.grams[asked], asked, firsts),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "n_tokens", "n_known", "gain", "scores", "fit", "rare", "rare_pairs"])

    rows = docs.select(F.col(id_col).alias("id"), text, F.coalesce(training, F.lit(False)).alias("learnt"))
    kind = rows.schema["id"].dataType.simpleString()
    figures = "n_tokens long, n_known long, gain double, scores array<double>, fit array<double>, rare array<long>, rare_pairs array<long>"
    scored = stored(rows.mapInArrow(run, f"id {kind}, {figures}"), "scores")
    option = likeliest_trust(scored) if trust is None else 0
    trust = trusts[option]

    def joined(column: str, known: DataFrame, *sums: Column) -> DataFrame:
        asked = scored.select("id", F.explode(column).alias("gram"))
        return asked.join(known, "gram").groupBy(F.col("id").alias(f"{column}_id")).agg(*sums)

    # What the score lacks for words and pairs that the filter does not hold; a word is a context as often as it is a token.
    count = F.col("count")
    word_score = F.when(count < 2 ** (least - 1), F.log10(count + 1) - F.log10(1 + count / trust)).otherwise(0.0)
    rare = joined(
        "rare",
        counts.where(count * frequent_words <= total),
        F.count("*").alias("more_known"),
        F.sum(F.log10(count + 1)).alias("more_gain"),
        F.sum(word_score).alias("word_score"),
    )
    result = scored.join(rare, F.col("id") == F.col("rare_id"), "left")
    score = F.col("scores")[option] + F.coalesce("word_score", F.lit(0.0))
    if least > 1:
        pair_score = F.log10(1 + count * float(total + distinct + 1) / (trust * (F.col("word_count") + 1)))
        more = joined("rare_pairs", rare_pairs, F.sum(pair_score).alias("pair_score"))
        result = result.join(more, F.col("id") == F.col("rare_pairs_id"), "left")
        score += F.coalesce("pair_score", F.lit(0.0))
    smallest = F.col("n_tokens") * F.log10(F.lit(float(total + distinct + 1)))
    return result.select(
        F.col("id").alias(id_col),
        "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("gain") + F.coalesce("more_gain", F.lit(0.0)) - smallest).alias("base_score"),
        score.alias("score"),
    )
