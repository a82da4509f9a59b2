"""Load jobs: each lands the feed's files, loads them in landing order into a
fresh warehouse folder, and returns the resulting table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import city_from_place
from eventlake.functions.time import occurred_at
from eventlake.loads.batch import (
    backfill,
    hourly_load,
    incremental_load,
    read_events,
    read_summary,
    refresh_summary,
    summary_rows,
    upsert_load,
    write_summary,
)
from eventlake.loads.feeds import CRIME_LOAD, QUAKE_LOAD, FeedLoad, Warehouse
from eventlake.plans.quake import DAILY_CITY_SUMMARY_SQL
from eventlake.plans.sql_parts import CITY, OCCURRED_AT, utc_trunc
from eventlake.schemas import CRIME_COLUMNS, CRIME_SCHEMA, QUAKE_COLUMNS
from eventlake.session import new_run_folder
from eventlake.sinks.files import CSV_READ, append_partitioned, land_batches
from eventlake.sources.tables import crime_reports, quake_events


def _table(spark, root, feed: FeedLoad) -> DataFrame:
    return quake_events(spark, root) if feed.name == "quake" else crime_reports(spark, root)


def landing_order(table: DataFrame) -> list[int]:
    """Batch ids in landing order (landed_at, then batch_id): one entry per landed file."""
    files = table.select("batch_id", "landed_at").distinct().orderBy("landed_at", "batch_id")
    return [r["batch_id"] for r in files.collect()]


def _land(spark, root, feed: FeedLoad, job: str):
    run = new_run_folder(spark, job)
    table = _table(spark, root, feed)
    landing = land_batches(table, f"{run}/landing/{feed.name}", feed.columns)
    return run, landing, landing_order(table)


def load_each_file(spark, root, feed: FeedLoad, job: str, load, summary_by_day: bool = True) -> Warehouse:
    """Land the feed's files and load them one by one, in landing order, into a fresh warehouse."""
    run, landing, order = _land(spark, root, feed, job)
    wh = Warehouse(f"{run}/warehouse", summary_by_day)
    for batch in order:
        load(spark, f"{landing}/batch_id={batch}", wh, feed)
    return wh


def in_waves(order: list, count: int = 2) -> list[list]:
    """Landed files in ``count`` runs of consecutive ones."""
    size = max(1, -(-len(order) // count))
    return [order[i:i + size] for i in range(0, len(order), size)]


def load_in_waves(spark, root, feed: FeedLoad, job: str, load) -> Warehouse:
    """Land the feed's files and load them in landing order; each load takes the files landed since the one before.

    The first load meets an empty warehouse and the second a filled one.
    """
    run, landing, order = _land(spark, root, feed, job)
    wh = Warehouse(f"{run}/warehouse")
    for wave in in_waves(order):
        load(spark, [f"{landing}/batch_id={batch}" for batch in wave], wh, feed)
    return wh


# --- quake ----------------------------------------------------------------------------

def quake_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the recurring load once per landed quake file; return the final summary."""
    wh = load_each_file(spark, root, QUAKE_LOAD, "quake_hourly_load", hourly_load, summary_by_day=False)
    return read_summary(spark, wh, QUAKE_LOAD)


def quake_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed quake files at once into empty tables; return the summary."""
    run, landing, _ = _land(spark, root, QUAKE_LOAD, "quake_backfill")
    wh = Warehouse(f"{run}/warehouse", summary_by_day=False)
    backfill(spark, landing, wh, QUAKE_LOAD)
    return read_summary(spark, wh, QUAKE_LOAD)


def quake_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Keyed insert-only load of every quake file in landing order; return the stored events."""
    wh = load_in_waves(spark, root, QUAKE_LOAD, "quake_incremental_load", incremental_load)
    return read_events(spark, wh, QUAKE_LOAD)


def quake_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge every quake file so each event holds its newest version; return the table."""
    wh = load_in_waves(spark, root, QUAKE_LOAD, "quake_upsert_latest", upsert_load)
    return read_events(spark, wh, QUAKE_LOAD)


def _stored_rows(table: DataFrame, feed: FeedLoad) -> DataFrame:
    if feed.name == "quake":
        return table.select(*QUAKE_COLUMNS, "batch_id").withColumn("city", city_from_place(F.col("place")))
    return table.select(*CRIME_COLUMNS, "batch_id").withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))


def partial_refresh(spark: SparkSession, root: str, feed: FeedLoad, job: str) -> DataFrame:
    """Store every row, build the summary as it was before the last-landed file,
    then refresh only the days that file touches; return the whole summary."""
    run = new_run_folder(spark, job)
    wh = Warehouse(f"{run}/warehouse")
    table = _table(spark, root, feed)
    last = landing_order(table)[-1]
    rows = _stored_rows(table, feed)
    append_partitioned(rows.select(*feed.stored), wh.events, feed.event_time, [feed.place], feed.key)
    write_summary(summary_rows(rows.where(F.col("batch_id") != last), feed), wh.summary, feed)
    days = [r[0] for r in rows.where(F.col("batch_id") == last).select(F.to_date(feed.event_time)).distinct().collect()]
    refresh_summary(spark, wh, feed, days)
    return read_summary(spark, wh, feed)


def quake_summary_partial_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the quake summary for the days the last-landed file touches."""
    return partial_refresh(spark, root, QUAKE_LOAD, "quake_summary_partial_refresh")


# Summary over every stored row: backfill, the recurring load and a partial refresh agree with it.
QUAKE_SUMMARY_OF_ALL_ROWS_SQL = DAILY_CITY_SUMMARY_SQL

FIRST_FILE_NEWEST_VERSION_SQL = f"""WITH f AS (
  SELECT * FROM quake_events WHERE id IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY id ORDER BY landed_at, batch_id) = 1),
r AS (SELECT * FROM f QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)
SELECT {', '.join(QUAKE_COLUMNS)}, {CITY} AS city FROM r"""

NEWEST_VERSION_PER_EVENT_SQL = f"""WITH r AS (
  SELECT * FROM quake_events WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, landed_at, batch_id) = 1)
SELECT {', '.join(QUAKE_COLUMNS)}, {CITY} AS city FROM r"""


# --- crime ------------------------------------------------------------------------------

def crime_summary_partial_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the per-day, per-area crime summary for the days the last-landed file touches."""
    return partial_refresh(spark, root, CRIME_LOAD, "crime_summary_partial_refresh")


def crime_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Run the recurring load once per landed crime file; return the final summary."""
    wh = load_each_file(spark, root, CRIME_LOAD, "crime_hourly_load", hourly_load, summary_by_day=False)
    return read_summary(spark, wh, CRIME_LOAD)


def crime_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed crime files at once into empty tables; return the summary."""
    run, landing, _ = _land(spark, root, CRIME_LOAD, "crime_backfill")
    wh = Warehouse(f"{run}/warehouse", summary_by_day=False)
    backfill(spark, landing, wh, CRIME_LOAD)
    return read_summary(spark, wh, CRIME_LOAD)


def crime_incremental_load(spark: SparkSession, root: str) -> DataFrame:
    """Keyed insert-only load of every crime file in landing order; return the stored reports."""
    wh = load_in_waves(spark, root, CRIME_LOAD, "crime_incremental_load", incremental_load)
    return read_events(spark, wh, CRIME_LOAD)


def crime_upsert_latest(spark: SparkSession, root: str) -> DataFrame:
    """Merge every crime file so each report holds its latest landed content; return the table."""
    wh = load_in_waves(spark, root, CRIME_LOAD, "crime_upsert_latest", upsert_load)
    return read_events(spark, wh, CRIME_LOAD)


CRIME_SUMMARY_OF_ALL_ROWS_SQL = f"""WITH o AS (SELECT *, {OCCURRED_AT} AS occurred_at FROM crime_reports)
SELECT {utc_trunc('year', 'occurred_at')} AS _year, {utc_trunc('month', 'occurred_at')} AS _month,
       {utc_trunc('day', 'occurred_at')} AS _day, area, count(*) AS crimes_total_count
FROM o GROUP BY 1, 2, 3, 4"""

FIRST_FILE_REPORTS_SQL = f"""WITH r AS (
  SELECT * FROM crime_reports WHERE dr_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY landed_at, batch_id) = 1)
SELECT {', '.join(CRIME_COLUMNS)}, {OCCURRED_AT} AS occurred_at FROM r"""

LATEST_FILE_REPORTS_SQL = f"""WITH r AS (
  SELECT * FROM crime_reports WHERE dr_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY landed_at DESC, batch_id DESC) = 1)
SELECT {', '.join(CRIME_COLUMNS)}, {OCCURRED_AT} AS occurred_at FROM r"""


# --- landing ------------------------------------------------------------------------------

LANDED_CRIME_SCHEMA = T.StructType(CRIME_SCHEMA.fields + [T.StructField("landed_at", T.TimestampType())])


def land_batches_csv(spark: SparkSession, root: str, landing: str | None = None) -> DataFrame:
    """Land every crime file as gzip header CSV, one folder per batch, and read all back."""
    landing = landing or f"{new_run_folder(spark, 'land_batches_csv')}/crime"
    land_batches(crime_reports(spark, root), landing, CRIME_COLUMNS + ["landed_at"])
    back = spark.read.schema(LANDED_CRIME_SCHEMA).options(**CSV_READ).csv(landing)
    return back.select(*CRIME_COLUMNS, F.col("batch_id").cast("bigint"), "landed_at")


ALL_CRIME_ROWS_SQL = f"SELECT {', '.join(CRIME_COLUMNS)}, batch_id, landed_at FROM crime_reports"
