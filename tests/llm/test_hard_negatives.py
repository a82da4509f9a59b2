"""Hard negatives against scoring all pairs of vectors."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from eventlake.llm.hard_negatives import HalfCodebooks, hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, id string, cell string, anchor string"


def all_pairs(rows, anchors):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            vector = [*vector, *[0.0] * (8 - len(vector))]
            usable[vec_id] = np.floor(256 * np.array(vector, np.float32).astype(float)).astype(int), label
    found = set()
    for a in sorted(set(anchors) & usable.keys()):
        scored = sorted((-int(usable[a][0] @ v), i, label) for i, (v, label) in usable.items() if i != a)
        for positive, p, _ in [s for s in scored if s[2] == usable[a][1]][:5]:
            fits = [s for s in scored if s[2] != usable[a][1] and 50 * -positive <= 100 * -s[0] <= 95 * -positive]
            found |= {(a, p, rank, n, -positive, -negative) for rank, (negative, n, _) in enumerate(fits[:3], 1)}
    return found


def test_equals_scoring_all_pairs(spark):
    rng = random.Random(2)
    rows = []
    for i in range(3000):
        centre = rng.randrange(6)
        vector = [rng.gauss(1.5 * (k == centre), 0.4) for k in range(8)]
        rows.append((i, vector, rng.choice([centre, rng.randrange(6)]), "x", "x", "x"))
    # Many copies of one vector, a lone label, and rows that take no part.
    rows += [(i, rows[0][1], i % 3, "x", "x", "x") for i in range(3000, 3600)]
    rows += [(3600, [1.0] * 8, 9, "x", "x", "x"), (3601, None, 1, "x", "x", "x"), (3650, [1.0] * 8, None, "x", "x", "x")]
    rows += [(3700, [math.nan] * 8, 1, "x", "x", "x"), (3701, [math.inf] * 8, 1, "x", "x", "x")]
    rows += [(3702, [None] * 8, 1, "x", "x", "x"), (3750, [1.0, 1.0], 1, "x", "x", "x"), (3800, [], 1, "x", "x", "x")]
    rows += [rows[50], rows[51], rows[3100]]
    found = hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 50 == 0).collect()
    assert len(found) == len(set(found)) and set(map(tuple, found)) == all_pairs(rows, range(0, 4000, 50))


def test_cells_come_by_falling_bound_and_bounds_hold():
    rng = np.random.default_rng(1)
    centres = [rng.normal(size=(5, 4)), rng.normal(size=(6, 4))]
    radii = [rng.random(5), rng.random(6)]
    books = HalfCodebooks(centres, radii, np.arange(30).reshape(5, 6))
    anchor = rng.normal(size=8)
    cells = list(books.cells(anchor))
    assert sorted(cell for cell, _, _ in cells) == list(range(1, 30))
    assert all(a[1] >= b[1] for a, b in zip(cells, cells[1:]))
    for cell, bound, _ in cells:
        away = rng.normal(size=(2, 4))
        away = [radii[h][c] * away[h] / np.linalg.norm(away[h]) for h, c in enumerate(divmod(cell, 6))]
        member = np.concatenate([centres[h][c] + away[h] for h, c in enumerate(divmod(cell, 6))])
        assert member @ anchor <= bound + 1e-9


def test_no_usable_rows(spark):
    empty = spark.createDataFrame([(1, None, 1, "x", "x", "x")], SCHEMA)
    assert hard_negatives(empty, F.lit(True)).count() == 0
