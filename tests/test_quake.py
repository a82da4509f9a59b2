import math
import os

import pytest
from pyspark.sql import functions as F

from eventlake.plans import quake as qk
from tests.compare import assert_same_rows, duck_result

CASES = [
    (qk.quake_city_enrich, qk.ROWS_WITH_CITY_SQL),
    (qk.quake_daily_summary, qk.DAILY_CITY_SUMMARY_SQL),
    (qk.quake_daily_summary_latest, qk.DAILY_CITY_SUMMARY_OF_EVENTS_SQL),
    (qk.quake_revision_history, qk.REVISIONS_PER_EVENT_SQL),
    (qk.quake_last24h_by_city, qk.EVENTS_PER_CITY_LAST_24H_SQL),
    (qk.quake_heat_grid, qk.EVENTS_PER_DEGREE_CELL_SQL),
    (qk.event_preview, qk.FIRST_TWENTY_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("size", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, job, sql, size):
    root = os.path.join(data_root, size)
    assert_same_rows(job(spark, root), duck_result(root, sql))


def test_export_replaces_folder(spark, sf001, scratch):
    target = os.path.join(scratch, "export")
    qk.export_enriched_parquet(spark, sf001, target)
    again = qk.export_enriched_parquet(spark, sf001, target)
    assert_same_rows(again, duck_result(sf001, qk.ROWS_WITH_CITY_SQL))


def rank_ok(sorted_values, value, q, tol=0.01):
    """Some position of ``value`` lies within tol * n of ceil(q * n) (1-based)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= tol * n for r in ranks)


def test_mag_quantiles_rank_bounds(spark, data_root):
    root = os.path.join(data_root, "odd")
    got = {r["city"]: r for r in qk.approx_quake_mag_quantiles(spark, root).collect()}
    exact = duck_result(root, f"WITH {qk.NEWEST_EVENTS} SELECT {qk.CITY} AS city, mag FROM newest WHERE mag IS NOT NULL")
    by_city = {}
    for city, mag in zip(exact["city"], exact["mag"]):
        by_city.setdefault(None if city is None or city != city else city, []).append(float(mag))
    assert set(got) == set(by_city)
    for city, mags in by_city.items():
        mags.sort()
        row = got[city]
        assert row["events"] == len(mags)
        assert rank_ok(mags, row["p50"], 0.5) and rank_ok(mags, row["p95"], 0.95), city


def test_city_edge_cases(spark):
    from eventlake.functions.text import city_from_place

    rows = [("5 km N of Milltown, Norland",), ("Pier 4, Old Town, Norland ",), ("Quay,\tNorland",),
            (" Open Sea ",), ("Ridge,",), (None,), ("",)]
    df = spark.createDataFrame(rows, "place string").select(city_from_place(F.col("place")).alias("c"))
    assert [r["c"] for r in df.collect()] == ["Norland", "Norland", "Norland", " Open Sea ", "", None, ""]
