"""Streaming jobs: each lands the feed's files in landing order, in two waves,
and runs its stream after each wave (so the second run is a restart from the
checkpoint), then returns the job's final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.loads.batch import read_summary
from eventlake.loads.feeds import CRIME_LOAD, QUAKE_LOAD, FeedLoad, Warehouse
from eventlake.plans.loads import in_waves, landing_order
from eventlake.plans.sql_parts import CITY, OCCURRED_AT, utc_trunc
from eventlake.plans.quake import _summary_sql
from eventlake.session import new_run_folder
from eventlake.sinks.files import CSV_TIMESTAMP_FORMAT, land_batches
from eventlake.sources.feed_text import CRIME_TIME_FORMAT
from eventlake.sources.tables import crime_reports, feed_batches, quake_events
from eventlake.streaming import jobs, revisions

TIME_FORMATS = {"quake": CSV_TIMESTAMP_FORMAT, "crime": CRIME_TIME_FORMAT}


def _table(spark, root, feed: FeedLoad) -> DataFrame:
    return quake_events(spark, root) if feed.name == "quake" else crime_reports(spark, root)


def land_and_run(spark: SparkSession, root: str, feed: FeedLoad, landing: str, run) -> None:
    """Land the feed's files in landing order in two waves, calling ``run()`` after each."""
    table = _table(spark, root, feed)
    for wave in in_waves(landing_order(table)):
        land_batches(table.where(F.col("batch_id").isin(wave)), landing, feed.columns,
                     timestamp_format=TIME_FORMATS[feed.name], part_rows=None)
        run()


def _landing_log(spark, root) -> DataFrame:
    return feed_batches(spark, root).select("batch_id", "landed_at")


def _ingest(spark, root, feed: FeedLoad, job: str) -> Warehouse:
    run_dir = new_run_folder(spark, job)
    wh = Warehouse(f"{run_dir}/warehouse")
    landing = f"{run_dir}/landing/{feed.name}"
    log = _landing_log(spark, root)
    land_and_run(spark, root, feed, landing,
                 lambda: jobs.ingest_stream(spark, landing, wh, feed, log, f"{run_dir}/checkpoint"))
    return wh


def quake_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep keyed quake tables and the daily summary current as files land; return the summary."""
    return read_summary(spark, _ingest(spark, root, QUAKE_LOAD, "quake_stream_ingest"), QUAKE_LOAD)


def crime_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Keep keyed crime tables and the per-day, per-area summary current; return the summary."""
    return read_summary(spark, _ingest(spark, root, CRIME_LOAD, "crime_stream_ingest"), CRIME_LOAD)


def crime_stream_hourly_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct reports per hour of occurrence, counted by a stream that remembers the reports it has seen."""
    run_dir = new_run_folder(spark, "crime_stream_hourly_counts")
    landing, state = f"{run_dir}/landing/crime", f"{run_dir}/state"
    log = _landing_log(spark, root)
    land_and_run(spark, root, CRIME_LOAD, landing,
                 lambda: jobs.hourly_distinct_counts(spark, landing, state, log, f"{run_dir}/checkpoint"))
    return jobs.read_hourly_counts(spark, state)


def quake_stream_watermarked_counts(spark: SparkSession, root: str, lateness_hours: int = 48) -> DataFrame:
    """Hourly record counts with a lateness limit; records behind the watermark are dropped."""
    run_dir = new_run_folder(spark, "quake_stream_watermarked_counts")
    landing, state = f"{run_dir}/landing/quake", f"{run_dir}/state"
    log = _landing_log(spark, root)
    land_and_run(spark, root, QUAKE_LOAD, landing,
                 lambda: jobs.watermarked_counts(spark, landing, state, log, f"{run_dir}/checkpoint", lateness_hours))
    return jobs.read_watermarked_counts(spark, state)


def quake_stream_alerts(spark: SparkSession, root: str, min_mag: float = 4.5) -> DataFrame:
    """One alert per earthquake whose landed version first reaches ``min_mag``."""
    run_dir = new_run_folder(spark, "quake_stream_alerts")
    landing, state = f"{run_dir}/landing/quake", f"{run_dir}/state"
    log = _landing_log(spark, root)
    land_and_run(spark, root, QUAKE_LOAD, landing,
                 lambda: jobs.alert_stream(spark, landing, state, log, f"{run_dir}/checkpoint", min_mag))
    return jobs.read_alerts(spark, state)


def quake_stream_last24h_by_city(spark: SparkSession, root: str) -> DataFrame:
    """Running count of events per city over the last 24 hours of event time."""
    run_dir = new_run_folder(spark, "quake_stream_last24h_by_city")
    wh = Warehouse(f"{run_dir}/warehouse")
    landing = f"{run_dir}/landing/quake"
    land_and_run(spark, root, QUAKE_LOAD, landing,
                 lambda: jobs.last24h_stream(spark, landing, wh, QUAKE_LOAD, f"{run_dir}/checkpoint"))
    return spark.read.parquet(f"{wh.root}/last24h_by_city")


def quake_stream_revision_changes(spark: SparkSession, root: str, least_change: float = 0.5) -> DataFrame:
    """Quake revisions that change the magnitude by ``least_change`` or more, each once."""
    run_dir = new_run_folder(spark, "quake_stream_revision_changes")
    landing, state = f"{run_dir}/landing/quake", f"{run_dir}/state"
    log = _landing_log(spark, root)
    land_and_run(spark, root, QUAKE_LOAD, landing,
                 lambda: revisions.revision_stream(spark, landing, state, log, f"{run_dir}/checkpoint", least_change))
    return revisions.read_changes(spark, state)


# --- what the streams must end with, stated over the landed tables ------------------------------

_FIRST_FILE_EVENTS = """first_file AS (
  SELECT * FROM quake_events WHERE id IS NOT NULL
  QUALIFY dense_rank() OVER (PARTITION BY id ORDER BY landed_at, batch_id) = 1),
events AS (SELECT * FROM first_file QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC) = 1)"""

SUMMARY_OF_FIRST_LANDINGS_SQL = f"WITH {_FIRST_FILE_EVENTS}\n" + _summary_sql("events")

_FIRST_FILE_REPORTS = f"""reports AS (
  SELECT *, {OCCURRED_AT} AS occurred_at FROM crime_reports WHERE dr_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY landed_at, batch_id) = 1)"""

AREA_SUMMARY_OF_FIRST_LANDINGS_SQL = f"""WITH {_FIRST_FILE_REPORTS}
SELECT {utc_trunc('year', 'occurred_at')} AS _year, {utc_trunc('month', 'occurred_at')} AS _month,
       {utc_trunc('day', 'occurred_at')} AS _day, area, count(*) AS crimes_total_count
FROM reports GROUP BY 1, 2, 3, 4"""

HOURLY_FIRST_LANDED_REPORTS_SQL = f"""WITH {_FIRST_FILE_REPORTS}
SELECT {utc_trunc('hour', 'occurred_at')} AS hour_start, count(*) AS reports FROM reports GROUP BY 1"""

HOURLY_RECORDS_WITHIN_LATENESS_SQL = f"""WITH files AS (
  SELECT batch_id, landed_at, max(time) AS file_max FROM quake_events GROUP BY 1, 2),
marks AS (
  SELECT batch_id, max(file_max) OVER (ORDER BY landed_at, batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 48 HOUR AS watermark FROM files)
SELECT {utc_trunc('hour', 'q.time')} AS hour_start, count(*) AS records
FROM quake_events q JOIN marks m USING (batch_id)
WHERE m.watermark IS NULL OR q.time >= m.watermark
GROUP BY 1"""

FIRST_STRONG_LANDINGS_SQL = """WITH strong AS (
  SELECT * FROM quake_events
  WHERE id IS NOT NULL AND mag >= 4.5 AND lower(trim(type)) = 'earthquake'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY landed_at, batch_id, updated) = 1)
SELECT id, updated AS alert_updated, time, mag, place, batch_id FROM strong"""

CITY_COUNTS_LAST_24H_OF_STREAM_SQL = f"""WITH v AS (SELECT * FROM quake_events WHERE id IS NOT NULL),
newest AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, batch_id DESC) = 1),
bound AS (SELECT max(time) AS as_of FROM v)
SELECT {CITY} AS city, count(*) AS events FROM newest, bound
WHERE time > as_of - INTERVAL 24 HOUR AND time <= as_of GROUP BY 1"""

MAGNITUDE_REVISIONS_SQL = """WITH r AS (
  SELECT *, max(updated) OVER (PARTITION BY id ORDER BY landed_at, batch_id, updated, mag
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest_before
  FROM quake_events WHERE id IS NOT NULL AND mag IS NOT NULL AND updated IS NOT NULL),
v AS (SELECT *, lag(updated) OVER w AS previous_updated, lag(mag) OVER w AS previous_mag
      FROM r WHERE newest_before IS NULL OR updated > newest_before
      WINDOW w AS (PARTITION BY id ORDER BY updated)),
c AS (SELECT *, round(CAST(mag AS DOUBLE) - CAST(previous_mag AS DOUBLE), 4) AS mag_change FROM v)
SELECT id, updated, previous_updated, previous_mag, mag, mag_change, batch_id FROM c WHERE abs(mag_change) >= 0.5"""
