"""Hard negatives for contrastive training: near vectors of another label.

Vectors lie in an inverted multi-index: each half of a vector has its own
codebook, and a pair of centres is a cell.  The inner product of an anchor with
any vector of a cell is at most the sum of two half bounds, each the anchor's
product with the centre plus the centre's radius times the anchor's length.  A
heap visits cells by falling bound and stops where no vector can enter the
result any more, so results are exact however well the cells separate.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.llm.text import stored

#: Scores are whole numbers, so a bound may be this much too low by rounding.
SLACK = 0.5
#: No score reaches these.
LOWEST, HIGHEST = -(1 << 62), 1 << 62
#: Anchors scored against a block of vectors at a time.
ANCHORS_AT_ONCE = 256
WINDOWS = "array<struct<slot: long, low: long, high: long>>"


@dataclass
class HalfCodebooks:
    """Centres of both halves, their radii, and the number of vectors in each cell (first centre, second centre)."""

    centres: list[np.ndarray]
    radii: list[np.ndarray]
    sizes: np.ndarray

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[int, float, int]]:
        """Cells that hold vectors, by falling bound of their scores with ``anchor``: number, bound and vectors."""
        halves = np.split(anchor, [self.centres[0].shape[1]])
        bounds = [c @ h + r * np.linalg.norm(h) for c, r, h in zip(self.centres, self.radii, halves)]
        order = [np.argsort(-b, kind="stable") for b in bounds]
        first, second = (b[o].tolist() for b, o in zip(bounds, order))
        queue = [(-first[0] - second[0], 0, 0)]
        while queue:
            bound, i, j = heapq.heappop(queue)
            if j + 1 < len(second):
                heapq.heappush(queue, (-first[i] - second[j + 1], i, j + 1))
            if not j and i + 1 < len(first):
                heapq.heappush(queue, (-first[i + 1] - second[0], i + 1, 0))
            a, b = int(order[0][i]), int(order[1][j])
            if self.sizes[a, b]:
                yield a * len(second) + b, -bound, int(self.sizes[a, b])


def whole_vectors(column: pa.Array, size: int, scale: int) -> np.ndarray:
    """Vectors as rows of whole numbers ``floor(scale * x)``; short ones are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), size))
    rows[np.arange(size) < lengths[:, None]] = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False).astype(float))
    return rows


def nearest_centres(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres**2).sum(axis=1) - 2 * points @ centres.T, axis=1)


def fit_centres(points: np.ndarray, count: int, rounds: int = 10) -> np.ndarray:
    """Centres of half vectors by k-means."""
    distinct = np.unique(points, axis=0)
    centres = distinct[np.random.default_rng(0).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = nearest_centres(points, centres)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        members = np.bincount(nearest, minlength=len(centres))[:, None]
        centres = np.where(members > 0, sums / np.maximum(members, 1), centres)
    return centres


class MultiIndex:
    """All usable vectors of a table, each in its cell.

    The codebooks are fitted on about ``sample`` vectors, picked by a hash of
    their id; every vector is indexed, and radii cover all of them.
    """

    def __init__(self, vectors: DataFrame, scale: int, vectors_per_cell: int = 512, most_centres: int = 512, sample: int = 20_000):
        spark = vectors.sparkSession
        count, size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
        self.dimensions = size = max(size or 0, 2)
        centres = int(min(max(round((count / vectors_per_cell) ** 0.5), 1), most_centres))
        chosen = vectors.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(min(1, sample / max(count, 1)) * (1 << 30)))
        picked = whole_vectors(_one_array(chosen.select("vector").toArrow()["vector"]), size, scale)
        halves = np.split(picked if len(picked) else np.zeros((1, size)), [size // 2], axis=1)
        books = spark.sparkContext.broadcast([fit_centres(half, centres) for half in halves])

        def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                rows = whole_vectors(batch["vector"], size, scale)
                columns = [batch["id"], batch["label"], batch["anchor"], pa.array([row.tobytes() for row in rows], pa.binary())]
                for half, book in zip(np.split(rows, [size // 2], axis=1), books.value):
                    nearest = nearest_centres(half, book)
                    away = np.linalg.norm(half - book[nearest], axis=1)
                    columns += [pa.array(nearest, pa.int32()), pa.array(away, pa.float64())]
                yield pa.RecordBatch.from_arrays(columns, ["id", "label", "anchor", "vector", "c0", "r0", "c1", "r1"])

        placed = vectors.mapInArrow(
            place, "id long, label long, anchor boolean, vector binary, c0 int, r0 double, c1 int, r1 double"
        )
        self.rows = stored(placed, "vector_cells")
        held = self.rows.groupBy("c0", "c1").agg(F.count("*"), F.max("r0"), F.max("r1")).collect()
        shape = [len(book) for book in books.value]
        self.books = HalfCodebooks(books.value, [np.zeros(n) for n in shape], np.zeros(shape, np.int64))
        for c0, c1, n, r0, r1 in held:
            self.books.sizes[c0, c1] = n
            self.books.radii[0][c0] = max(self.books.radii[0][c0], r0)
            self.books.radii[1][c1] = max(self.books.radii[1][c1], r1)
        self.cell = F.col("c0") * shape[1] + F.col("c1")

    def anchors(self) -> DataFrame:
        return self.rows.where("anchor").select("id", "label", "vector").dropDuplicates(["id"])


def _one_array(column: pa.ChunkedArray) -> pa.Array:
    joined = column.combine_chunks()
    return joined if isinstance(joined, pa.Array) else pa.concat_arrays(joined.chunks)


def requests(anchors: DataFrame, books: HalfCodebooks, near_vectors: int, near: bool) -> DataFrame:
    """Anchors with each ``cell`` to score them against.

    Near cells are the first that hold ``near_vectors`` vectors together.  The
    others are visited as long as their bound reaches a window of the anchor.
    """
    shared = anchors.sparkSession.sparkContext.broadcast(books)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                low = min(window["low"] for window in batch["windows"][at].as_py())
                cells, seen = [], 0
                for cell, bound, vectors in shared.value.cells(np.frombuffer(batch["vector"][at].as_py())):
                    if bound + SLACK < low or (near and seen >= near_vectors):
                        break
                    if near or seen >= near_vectors:
                        cells.append(cell)
                    seen += vectors
                repeated = pa.concat_batches([batch.slice(at, 1)] * len(cells)) if cells else batch.slice(at, 0)
                yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int32()), *repeated.columns], ["cell", *repeated.schema.names])

    rows = anchors.select("id", "label", "vector", "windows")
    return rows.mapInArrow(run, f"cell int, id long, label long, vector binary, windows {WINDOWS}")


def best_in_block(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, take: int) -> tuple[np.ndarray, np.ndarray]:
    """Places (row, column) of the ``take`` best allowed scores of each row; ties go to the lesser id."""
    if scores.shape[1] > take and np.count_nonzero(allowed) > 8 * take * len(scores):
        masked = np.where(allowed, scores, -np.inf)
        allowed = allowed & (masked >= np.partition(masked, -take, axis=1)[:, -take, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((ids[column], -scores[row, column], row))
    row, column = row[order], column[order]
    rank = np.arange(len(row)) - np.searchsorted(row, row)
    return row[rank < take], column[rank < take]


FOUND = "anchor_id long, slot long, id long, score long"


def scored(asked: DataFrame, index: MultiIndex, same_label: bool, take: int, block: int = 16_384, group: int = 4096) -> DataFrame:
    """The ``take`` best vectors per anchor, window and block of vectors.

    Vectors of a large cell are dealt into blocks and its anchors into groups,
    by hashes of their ids; each pair of the two is scored in one call.
    """
    asked = stored(asked, "cell_requests")
    blocks, groups = (F.ceil(F.col(c) / most).cast("long") for c, most in (("vectors", block), ("anchors", group)))
    none = F.lit(0).cast("long")
    # One row per cell: the codebooks bound their number.
    cells = index.rows.groupBy(index.cell.alias("cell")).agg(F.count("*").alias("vectors"))
    cells = cells.join(asked.groupBy("cell").agg(F.count("*").alias("anchors")), "cell")
    cells = F.broadcast(cells.select("cell", blocks.alias("blocks"), groups.alias("groups")))
    vectors = (
        index.rows.select(index.cell.alias("cell"), "id", "label", "vector")
        .join(cells, "cell")
        .withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
        .withColumn("group", F.explode(F.sequence(none, F.col("groups") - 1)))
        .drop("blocks", "groups")
    )
    anchors = (
        asked.join(cells, "cell")
        .withColumn("group", F.pmod(F.xxhash64("id"), "groups"))
        .withColumn("block", F.explode(F.sequence(none, F.col("blocks") - 1)))
        .drop("blocks", "groups")
    )

    def score(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] * 4]
        if left.num_rows and right.num_rows:
            ids, first = np.unique(right["id"].to_numpy(), return_index=True)
            labels = right["label"].to_numpy()[first]
            values = np.frombuffer(b"".join(right["vector"].to_pylist())).reshape(right.num_rows, -1)[first]
            for start in range(0, left.num_rows, ANCHORS_AT_ONCE):
                part = left.slice(start, ANCHORS_AT_ONCE)
                own = part["id"].to_numpy()
                asking = np.frombuffer(b"".join(part["vector"].to_pylist())).reshape(part.num_rows, -1)
                exact = np.abs(asking).max() * np.abs(values).max() * values.shape[1] < 1 << 24
                kind = np.float32 if exact else np.float64
                scores = asking.astype(kind) @ values.astype(kind).T
                usable = (labels == part["label"].to_numpy()[:, None]) == same_label
                usable &= ids != own[:, None]
                windows = part["windows"].to_pylist()
                for n in range(max(map(len, windows))):
                    nth = [w[n] if n < len(w) else {"slot": 0, "low": HIGHEST, "high": LOWEST} for w in windows]
                    low, high, slot = (np.array([w[key] for w in nth], np.int64) for key in ("low", "high", "slot"))
                    allowed = usable & (scores >= low[:, None]) & (scores <= high[:, None])
                    row, column = best_in_block(scores, allowed, ids, take)
                    found.append([own[row], slot[row], ids[column], scores[row, column].astype(np.int64)])
        columns = [pa.array(np.concatenate(column)) for column in zip(*found)]
        return pa.table(columns, ["anchor_id", "slot", "id", "score"])

    keys = ["cell", "block", "group"]
    return anchors.groupBy(*keys).cogroup(vectors.groupBy(*keys)).applyInArrow(score, FOUND)


def ranked(found: DataFrame, take: int) -> DataFrame:
    """The ``take`` best per anchor and slot, with their ``rank``."""
    place = F.expr("row_number() over (partition by anchor_id, slot order by score desc, id)")
    return found.withColumn("rank", place).where(F.col("rank") <= take)


def search(anchors: DataFrame, index: MultiIndex, same_label: bool, take: int, near_vectors: int = 4096) -> DataFrame:
    """The ``take`` best vectors in each window of each anchor: ``anchor_id``, ``slot``, ``id``, ``score``, ``rank``.

    What the near cells hold raises the lower end of the windows, which then
    certifies where the visit of all other cells may stop.
    """
    near = stored(ranked(scored(requests(anchors, index.books, near_vectors, True), index, same_label, take), take), "near_vectors")
    reached = near.where(F.col("rank") == take).select("anchor_id", F.struct("slot", "score").alias("least"))
    reached = reached.groupBy(F.col("anchor_id").alias("id")).agg(F.map_from_entries(F.collect_list("least")).alias("least"))
    raised = F.transform(
        "windows",
        lambda w: F.struct(
            w["slot"].alias("slot"),
            F.greatest(w["low"], F.try_element_at("least", w["slot"])).alias("low"),
            w["high"].alias("high"),
        ),
    )
    narrowed = anchors.join(reached, "id", "left").withColumn("windows", raised)
    rest = scored(requests(narrowed, index.books, near_vectors, False), index, same_label, take)
    return ranked(near.drop("rank").unionByName(rest), take)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 3,
    least_percent: int = 50,
    most_percent: int = 95,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """Per anchor, each of its nearest vectors of its own label, and the nearest ones of another label.

    Scores are inner products of the vectors in whole numbers,
    ``floor(scale * x)``.  An anchor's positives are its ``positives`` best
    other vectors of its label.  For each of them the ``negatives`` best
    vectors of other labels are returned whose score is ``least_percent`` to
    ``most_percent`` of the positive's: ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.  Ties go
    to the lesser id.  A positive without such vectors has no row.

    Rows take no part if their label or vector is NULL or a component is NULL,
    infinite or not a number.  Short vectors are filled up with zeros.
    Repeated rows count once.  Without usable rows the result is empty.
    """
    number = F.col(vector_col).cast("array<double>")
    finite = F.forall(number, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        number.alias("vector"),
    )
    index = MultiIndex(usable, scale)
    anchors = index.anchors()
    everything = F.struct(F.lit(0).cast("long").alias("slot"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high"))
    near = search(anchors.withColumn("windows", F.array(everything)), index, True, positives)
    near = stored(near.select("anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    window = F.struct(
        F.col("positive_id").alias("slot"),
        F.expr(f"-((-{least_percent} * positive_score - pmod(-{least_percent} * positive_score, 100)) div 100)").alias("low"),
        F.expr(f"({most_percent} * positive_score - pmod({most_percent} * positive_score, 100)) div 100").alias("high"),
    )
    windows = near.select(F.col("anchor_id").alias("id"), window.alias("window")).where("window.low <= window.high")
    asking = anchors.join(windows.groupBy("id").agg(F.collect_list("window").alias("windows")), "id")
    found = search(asking, index, False, negatives).withColumnsRenamed({"slot": "positive_id", "id": "negative_id"})
    return found.join(near, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score",
        F.col("score").alias("negative_score"),
    )
