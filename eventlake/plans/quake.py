"""Earthquake feed jobs: city enrichment, daily summaries, revisions and maps.

``city`` is the text after the last comma of ``place`` (see
:func:`eventlake.functions.text.city_from_place`).  Jobs over "events" count
each id once in its newest version; the others see every landed row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import city_from_place
from eventlake.operators import aggregates as agg
from eventlake.operators.versions import newest_events
from eventlake.plans.sql_parts import CITY, NEWEST_EVENTS, utc_trunc
from eventlake.schemas import QUAKE_COLUMNS
from eventlake.session import new_run_folder
from eventlake.sinks.files import export_parquet
from eventlake.sources.tables import quake_events

SUMMARY_COLUMNS = [
    "_year", "_month", "_day", "city", "earthquakes_total_count",
    "max_depth", "max_mag", "avg_depth", "avg_mag",
]


def with_city(df: DataFrame) -> DataFrame:
    return df.withColumn("city", city_from_place(F.col("place")))


def quake_city_enrich(spark: SparkSession, root: str) -> DataFrame:
    """Every landed quake row, the 22 feed columns unchanged, plus ``city``."""
    return with_city(quake_events(spark, root).select(*QUAKE_COLUMNS))


ROWS_WITH_CITY_SQL = f"SELECT {', '.join(QUAKE_COLUMNS)}, {CITY} AS city FROM quake_events"


def summary_of(df: DataFrame) -> DataFrame:
    """The daily per-city summary (count, max and mean depth and magnitude)."""
    return agg.daily_summary(with_city(df), "time", "city").select(*SUMMARY_COLUMNS)


def quake_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC day and city over every landed row: count, max and mean depth and mag."""
    return summary_of(quake_events(spark, root).select("time", "place", "depth", "mag"))


def _summary_sql(source: str) -> str:
    return f"""SELECT {utc_trunc('year', 'time')} AS _year, {utc_trunc('month', 'time')} AS _month,
       {utc_trunc('day', 'time')} AS _day, {CITY} AS city, count(*) AS earthquakes_total_count,
       max(depth) AS max_depth, max(mag) AS max_mag, avg(depth) AS avg_depth, avg(mag) AS avg_mag
FROM {source} GROUP BY 1, 2, 3, 4"""


DAILY_CITY_SUMMARY_SQL = _summary_sql("quake_events")


def quake_daily_summary_latest(spark: SparkSession, root: str) -> DataFrame:
    """The daily per-city summary over distinct events in their newest version."""
    return summary_of(newest_events(quake_events(spark, root), ["time", "place", "depth", "mag"]))


DAILY_CITY_SUMMARY_OF_EVENTS_SQL = f"WITH {NEWEST_EVENTS}\n" + _summary_sql("newest")


def quake_revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Per event: landings, versions, first and last update, magnitude and status."""
    df = quake_events(spark, root).where(F.col("id").isNotNull())
    # Rows tied on updated should be copies; landing order makes the pick stable if not.
    version = F.struct("updated", "landed_at", "batch_id")
    return df.groupBy("id").agg(
        F.count(F.lit(1)).alias("landings"),
        F.countDistinct("updated").alias("versions"),
        F.min("updated").alias("first_updated"),
        F.max("updated").alias("last_updated"),
        F.min_by("mag", version).alias("first_mag"),
        F.max_by("mag", version).alias("last_mag"),
        F.max_by("status", version).alias("last_status"),
    )


REVISIONS_PER_EVENT_SQL = """SELECT id, count(*) AS landings, count(DISTINCT updated) AS versions,
  min(updated) AS first_updated, max(updated) AS last_updated,
  arg_min_null(mag, (updated, landed_at, batch_id)) AS first_mag,
  arg_max_null(mag, (updated, landed_at, batch_id)) AS last_mag,
  arg_max_null(status, (updated, landed_at, batch_id)) AS last_status
FROM quake_events WHERE id IS NOT NULL GROUP BY id"""


def quake_last24h_by_city(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Events per city over the 24 hours up to ``as_of`` (default: the latest event time)."""
    events = with_city(newest_events(quake_events(spark, root), ["time", "place"]))
    return agg.recent_by_place(events, "time", "city", as_of, count_name="events")


EVENTS_PER_CITY_LAST_24H_SQL = f"""WITH {NEWEST_EVENTS},
r AS (SELECT * FROM newest WHERE time > (SELECT max(time) FROM newest) - INTERVAL 24 HOUR
                           AND time <= (SELECT max(time) FROM newest))
SELECT {CITY} AS city, count(*) AS events FROM r GROUP BY 1"""


def quake_heat_grid(spark: SparkSession, root: str, cell_deg: float = 1.0) -> DataFrame:
    """Distinct events per grid cell of ``cell_deg`` degrees."""
    events = newest_events(quake_events(spark, root), ["latitude", "longitude"])
    return agg.heat_grid(events, "latitude", "longitude", cell_deg, drop_zero=False, count_name="events")


EVENTS_PER_DEGREE_CELL_SQL = f"""WITH {NEWEST_EVENTS}
SELECT CAST(floor(CAST(latitude AS DOUBLE) / 1.0) AS BIGINT) AS cell_lat,
       CAST(floor(CAST(longitude AS DOUBLE) / 1.0) AS BIGINT) AS cell_lon, count(*) AS events
FROM newest WHERE latitude IS NOT NULL AND longitude IS NOT NULL
  AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
GROUP BY 1, 2"""


def event_preview(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` landed rows by (id, updated, batch_id), all columns.

    Spark runs this as a per-partition top-n followed by a merge, so no full
    sort of the table takes place.
    """
    df = quake_events(spark, root)
    order = [F.col(c).asc_nulls_first() for c in ("id", "updated", "batch_id")]
    return df.orderBy(*order).limit(n)


FIRST_TWENTY_ROWS_SQL = """SELECT * FROM quake_events
ORDER BY id ASC NULLS FIRST, updated ASC NULLS FIRST, batch_id ASC NULLS FIRST LIMIT 20"""


def export_enriched_parquet(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the city-enriched rows to a Parquet folder (replacing it) and read it back."""
    target = target or new_run_folder(spark, "export_enriched_parquet")
    export_parquet(quake_city_enrich(spark, root), target)
    return spark.read.parquet(target)


def approx_quake_mag_quantiles(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Per city: events with a magnitude, and approximate median and 95th percentile.

    ``percentile_approx`` keeps a bounded summary per group, merged map-side,
    with a rank error of at most n / accuracy.
    """
    events = with_city(newest_events(quake_events(spark, root), ["place", "mag"])).where(F.col("mag").isNotNull())
    q = F.percentile_approx("mag", [0.5, 0.95], accuracy)
    return events.groupBy("city").agg(F.count(F.lit(1)).alias("events"), q.alias("_q")).select(
        "city", "events", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95")
    )


