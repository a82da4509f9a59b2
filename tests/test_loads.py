import dataclasses
import datetime as dt
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from eventlake.loads import batch as batch_loads
from eventlake.loads.batch import backfill, hourly_load, incremental_load, merge_newest, read_events, read_summary, rows_with_keys, summary_rows, upsert_load
from eventlake.loads.feeds import QUAKE_LOAD, Warehouse
from eventlake.plans import loads as ld
from eventlake.schemas import QUAKE_COLUMNS
from eventlake.sinks.files import append_partitioned, land_batches
from tests.compare import assert_same_rows, duck_result

CASES = [
    (ld.quake_backfill, ld.QUAKE_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.quake_hourly_load, ld.QUAKE_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.quake_summary_partial_refresh, ld.QUAKE_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.quake_incremental_load, ld.FIRST_FILE_NEWEST_VERSION_SQL),
    (ld.quake_upsert_latest, ld.NEWEST_VERSION_PER_EVENT_SQL),
    (ld.crime_backfill, ld.CRIME_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.crime_summary_partial_refresh, ld.CRIME_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.crime_hourly_load, ld.CRIME_SUMMARY_OF_ALL_ROWS_SQL),
    (ld.crime_incremental_load, ld.FIRST_FILE_REPORTS_SQL),
    (ld.crime_upsert_latest, ld.LATEST_FILE_REPORTS_SQL),
    (ld.land_batches_csv, ld.ALL_CRIME_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck_result(sf001, sql))


def test_backfill_refuses_full_targets_and_reruns_change_nothing(spark, sf0001, scratch):
    table = spark.read.parquet(f"{sf0001}/quake_events.parquet")
    landing = land_batches(table, f"{scratch}/landing", QUAKE_COLUMNS)
    wh = Warehouse(f"{scratch}/wh")
    backfill(spark, landing, wh, QUAKE_LOAD)
    with pytest.raises(RuntimeError):
        backfill(spark, landing, wh, QUAKE_LOAD)

    keyed = Warehouse(f"{scratch}/keyed")
    order = ld.landing_order(table)
    for b in order:
        incremental_load(spark, f"{landing}/batch_id={b}", keyed, QUAKE_LOAD)
    first_events = sorted(map(tuple, read_events(spark, keyed, QUAKE_LOAD).collect()), key=repr)
    first_summary = sorted(map(tuple, read_summary(spark, keyed, QUAKE_LOAD).collect()), key=repr)
    for b in (order[0], order[-1]):
        incremental_load(spark, f"{landing}/batch_id={b}", keyed, QUAKE_LOAD)
    assert sorted(map(tuple, read_events(spark, keyed, QUAKE_LOAD).collect()), key=repr) == first_events
    assert sorted(map(tuple, read_summary(spark, keyed, QUAKE_LOAD).collect()), key=repr) == first_summary
    rejects = spark.read.parquet(keyed.rejects)
    assert rejects.where("id IS NOT NULL").count() == 0


def test_landing_a_batch_again_replaces_only_its_folder(spark, sf0001, scratch):
    from pyspark.sql import functions as F

    from eventlake.schemas import CRIME_COLUMNS
    from eventlake.sinks.files import CSV_READ

    table = spark.read.parquet(f"{sf0001}/crime_reports.parquet")
    root = f"{scratch}/landing"
    land_batches(table, root, CRIME_COLUMNS + ["landed_at"])
    order = ld.landing_order(table)
    first, other = order[0], order[1]
    changed = table.where(F.col("batch_id") == first).limit(3).withColumn("area", F.lit("99"))
    land_batches(changed, root, CRIME_COLUMNS + ["landed_at"])
    back = spark.read.schema(ld.LANDED_CRIME_SCHEMA).options(**CSV_READ).csv(root)
    assert back.where(F.col("batch_id") == first).count() == 3
    assert back.where(F.col("batch_id") == first).select("area").distinct().collect()[0][0] == "99"
    assert back.where(F.col("batch_id") == other).count() == table.where(F.col("batch_id") == other).count()


def quake_version(spark, version: int, day: int, key: str | None = "a"):
    """One made-up quake record; a greater version has a greater magnitude."""
    row = (key, dt.datetime(2024, 1, version), dt.datetime(2024, 1, day), float(version), "x")
    batch = spark.createDataFrame([row], "id string, updated timestamp, time timestamp, mag float, city string")
    texts = ("net", "magType", "place", "type", "status", "locationSource", "magSource")
    missing = [c for c in QUAKE_LOAD.stored if c not in batch.columns]
    return batch.selectExpr("*", *[f"cast(null as {'string' if c in texts else 'float'}) {c}" for c in missing])


def test_revision_that_moves_the_only_event_of_a_day(spark, scratch):
    """The old day is left empty in the event table and in the summary."""
    wh = Warehouse(scratch)
    for version, day in ((1, 3), (2, 8)):
        merge_newest(spark, quake_version(spark, version, day), wh, QUAKE_LOAD)
    assert [(r.id, r.mag) for r in read_events(spark, wh, QUAKE_LOAD).collect()] == [("a", 2.0)]
    assert read_summary(spark, wh, QUAKE_LOAD).count() == 1


def test_merge_that_stopped_before_the_summary_is_completed_by_a_rerun(spark, scratch, monkeypatch):
    wh = Warehouse(scratch)
    merge_newest(spark, quake_version(spark, 1, 3), wh, QUAKE_LOAD)

    def stop(*args):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(batch_loads, "refresh_summary", stop)
        with pytest.raises(InterruptedError):
            merge_newest(spark, quake_version(spark, 2, 8), wh, QUAKE_LOAD)
    merge_newest(spark, quake_version(spark, 2, 8), wh, QUAKE_LOAD)
    summary = read_summary(spark, wh, QUAKE_LOAD).collect()
    assert [(r["max_mag"], r["earthquakes_total_count"]) for r in summary] == [(2.0, 1)]


def test_loading_a_file_again_keeps_its_rejects_once(spark, scratch):
    wh = Warehouse(scratch)
    rows = quake_version(spark, 1, 3).unionByName(quake_version(spark, 1, 4, key=None))
    feed = dataclasses.replace(QUAKE_LOAD, read=lambda spark, path: rows)
    for name in ("first", "first", "second"):
        incremental_load(spark, name, wh, feed)
    assert sorted(r["source"] for r in spark.read.parquet(wh.rejects).collect()) == ["first", "second"]
    assert read_events(spark, wh, QUAKE_LOAD).count() == 1


def test_recurring_load_counts_all_rows_without_opening_the_files_of_each_day(spark, scratch, monkeypatch):
    """Made-up files, each with a row on every one of ten days."""
    wh = Warehouse(scratch, summary_by_day=False)
    rows = reduce(DataFrame.unionByName, [quake_version(spark, 1, day) for day in range(1, 11)])
    feed = dataclasses.replace(QUAKE_LOAD, read=lambda spark, path: rows.coalesce(1))
    summarised = []
    monkeypatch.setattr(batch_loads, "summary_rows", lambda events, feed: summarised.append(events) or summary_rows(events, feed))
    for name in ("first", "second"):
        hourly_load(spark, name, wh, feed)
    assert [len(events.inputFiles()) for events in summarised] == [1, 2]
    assert [r["earthquakes_total_count"] for r in read_summary(spark, wh, QUAKE_LOAD).collect()] == [2] * 10
    assert read_events(spark, wh, QUAKE_LOAD).count() == 20


@pytest.mark.parametrize("load,held", [(incremental_load, {"a": 1.0, "b": 1.0}), (upsert_load, {"a": 3.0, "b": 2.0})])
def test_files_loaded_together_end_as_if_loaded_in_landing_order(spark, scratch, load, held):
    """Made-up files; the second one landed first."""
    rows = [(2, 1, "a"), (1, 3, "a"), (1, 1, "b"), (1, 1, None), (3, 2, "b")]
    table = reduce(DataFrame.unionByName, [quake_version(spark, v, 3, key).selectExpr("*", f"{file} batch_id") for file, v, key in rows])
    landing = land_batches(table, f"{scratch}/landing", QUAKE_COLUMNS)
    wh = Warehouse(f"{scratch}/wh")
    load(spark, [f"{landing}/batch_id={file}" for file in (2, 1, 3)], wh, QUAKE_LOAD)
    assert {r.id: r.mag for r in read_events(spark, wh, QUAKE_LOAD).collect()} == held
    assert [r["source"] for r in spark.read.parquet(wh.rejects).collect()] == [f"{landing}/batch_id=1"]


def scanned_rows(df) -> int:
    """Rows that the scans of ``df`` read from storage when it runs."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    leaves = plan.collectLeaves()
    return sum(leaves.apply(i).metrics().apply("numOutputRows").value() for i in range(leaves.size()))


def test_small_file_skips_stored_rows_without_its_keys(spark, scratch):
    ids = spark.range(40_000).selectExpr("sha2(cast(id as string), 256) id", "timestamp_seconds(86400 * (id % 20)) time", "'x' city")
    append_partitioned(ids, scratch, "time", ["city"], "id")
    stored = spark.read.parquet(scratch)
    wanted = spark.range(100).where("id % 20 < 3").selectExpr("sha2(cast(id as string), 256) id")
    found = rows_with_keys(stored, wanted, "id")
    assert scanned_rows(found) <= 10_000
    assert sorted(r.id for r in found.collect()) == sorted(r.id for r in wanted.collect())
    assert scanned_rows(stored.where("id IS NOT NULL")) == 40_000


def test_many_keys_are_joined(spark, scratch, monkeypatch):
    monkeypatch.setattr(batch_loads, "KEY_LOOKUP_LIMIT", 5)
    stored = spark.range(100).selectExpr("cast(id as string) id")
    assert rows_with_keys(stored, stored.where("id < 20"), "id").count() == 20
    assert rows_with_keys(stored, stored.limit(0), "id").count() == 0
