"""K-means over positions, run as repeated DataFrame aggregations.

The points are spread over all cores, checkpointed once (cutting their
lineage) and kept in memory.  Each round is one pass over them without a
shuffle: every task assigns its points to their nearest centres (ties to the
lower centre number) and returns one count and position sum per centre.  Only
these sums, never the points, come back to the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def nearest_center(x: Column, y: Column, centers: list[tuple[float, float]]) -> Column:
    """Number of the nearest centre by Euclidean distance; ties go to the lower number.

    Each squared distance is computed once, into an array; the first
    position of its minimum is the answer.
    """
    dist = F.array(*[(x - F.lit(cx)) * (x - F.lit(cx)) + (y - F.lit(cy)) * (y - F.lit(cy)) for cx, cy in centers])
    return (F.array_position(dist, F.array_min(dist)) - 1).cast("int")


def _center_sums(pts: DataFrame, centers: list[tuple[float, float]]) -> np.ndarray:
    """Per centre: the number of its points and the sums of their x and y."""
    places = np.array(centers)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(places), 3))
        for batch in batches:
            x, y = batch["x"].to_numpy(), batch["y"].to_numpy()
            nearest = ((x[:, None] - places[:, 0]) ** 2 + (y[:, None] - places[:, 1]) ** 2).argmin(axis=1)
            for column, weights in enumerate((None, x, y)):
                sums[:, column] += np.bincount(nearest, weights, len(places))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(places))), *map(pa.array, sums.T.copy())], ["c", "n", "sx", "sy"])

    parts = pts.mapInArrow(run, "c long, n double, sx double, sy double").toArrow()
    return np.stack([np.bincount(parts["c"].to_numpy(), parts[name].to_numpy(), len(places)) for name in ("n", "sx", "sy")], axis=1)


def _same_assignment(pts: DataFrame, previous: list[tuple[float, float]], centers: list[tuple[float, float]]) -> bool:
    x, y = F.col("x"), F.col("y")
    return pts.where(nearest_center(x, y, previous) != nearest_center(x, y, centers)).isEmpty()


def kmeans(points: DataFrame, x_col: str, y_col: str, k: int, max_rounds: int = 100) -> tuple[list[tuple[float, float]], list[int]]:
    """Lloyd's k-means with the k smallest distinct points (by x, then y) as start.

    Returns the final centres and the number of points assigned to each.
    Stops when no assignment changes between rounds, or after ``max_rounds``.
    A centre with no points stays where it is.  Points without a position are ignored.
    """
    pts = points.select(F.col(x_col).cast("double").alias("x"), F.col(y_col).cast("double").alias("y")).dropna()
    # Spread the points over all cores once; every round then reads them from memory.
    pts = pts.repartition(points.sparkSession.sparkContext.defaultParallelism).checkpoint().persist()
    try:
        start = pts.distinct().orderBy("x", "y").limit(k).collect()
        centers = [(r["x"], r["y"]) for r in start]
        previous: list[tuple[float, float]] | None = None
        counts = [0] * len(centers)
        for _ in range(max_rounds if centers else 0):
            sums = _center_sums(pts, centers)
            last, counts = counts, [int(n) for n in sums[:, 0]]
            # Unequal counts already show that some point changed its centre.
            if previous is not None and counts == last and _same_assignment(pts, previous, centers):
                break
            moved = [(float(sx / n), float(sy / n)) if n else center for (n, sx, sy), center in zip(sums, centers)]
            previous, centers = centers, moved
        return centers, counts
    finally:
        pts.unpersist()
