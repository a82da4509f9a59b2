import datetime as dt
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from eventlake.plans.sql_parts import NEWEST_EVENTS


@pytest.fixture(scope="module")
def root(data_root):
    return os.path.join(data_root, "sf0.01")


def brute_kmeans(points, k=8, rounds=100):
    pts = np.asarray(points, dtype=float)
    uniq = sorted(set(map(tuple, pts)))[:k]
    centers = np.array(uniq, dtype=float)
    prev = None
    for _ in range(rounds):
        d = ((pts[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)
        assign = d.argmin(axis=1)
        if prev is not None and (assign == prev).all():
            break
        new = centers.copy()
        for j in range(len(centers)):
            mask = assign == j
            if mask.any():
                new[j] = pts[mask].mean(axis=0)
        prev, centers = assign, new
    counts = np.bincount(assign, minlength=len(centers))
    return centers, counts


def brute_groups(events, km=30.0, hours=48.0):
    ids = list(events["id"])
    lat = np.radians(events["latitude"].astype(float).to_numpy())
    lon = np.radians(events["longitude"].astype(float).to_numpy())
    t = events["time"].astype("int64").to_numpy() / 1e6
    parent = list(range(len(ids)))

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for i in range(len(ids)):
        dphi = lat[i + 1:] - lat[i]
        dl = lon[i + 1:] - lon[i]
        a = np.sin(dphi / 2) ** 2 + np.cos(lat[i]) * np.cos(lat[i + 1:]) * np.sin(dl / 2) ** 2
        d = 2 * 6371.0088 * np.arcsin(np.sqrt(np.minimum(1.0, a)))
        near = np.nonzero((d <= km) & (np.abs(t[i + 1:] - t[i]) <= hours * 3600))[0] + i + 1
        for j in near:
            ra, rb = find(i), find(j)
            if ra != rb:
                parent[ra] = rb
    comp = {}
    for i in range(len(ids)):
        comp.setdefault(find(i), []).append(ids[i])
    out = {}
    for members in comp.values():
        m = min(members)
        for x in members:
            out[x] = (m, len(members))
    return out


def made_up_events(spark, n, degrees, hours, lat=0.0, lon=179.9):
    """Random events around one place, over the antimeridian by default."""
    rng = np.random.default_rng(n)
    lats = np.clip(lat + rng.uniform(-degrees, degrees, n), -90, 90)
    lons = (lon + rng.uniform(-degrees, degrees, n) + 180) % 360 - 180
    pdf = pd.DataFrame({"id": [f"e{i:05}" for i in range(n)], "latitude": lats, "longitude": lons})
    pdf["time"] = (rng.uniform(-hours, hours, n) * 3.6e9).astype("int64")
    return pdf, spark.createDataFrame(pdf).withColumn("time", F.timestamp_micros("time"))


def test_distinct_sketch_is_exact_for_small_counts(spark):
    rows = [(f"g{n}", f"{i} Main St") for n in (1, 5, 50, 99) for i in range(n) for _ in range(3)]
    df = spark.createDataFrame(rows, "area string, location string")
    sketch = F.hll_sketch_agg(F.col("location"), 14)
    got = {r["area"]: r["n"] for r in df.groupBy("area").agg(F.hll_sketch_estimate(sketch).alias("n")).collect()}
    assert got == {"g1": 1, "g5": 5, "g50": 50, "g99": 99}
