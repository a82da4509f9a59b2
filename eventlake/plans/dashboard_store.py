"""The crime dashboard served from one stored table of current reports.

Landed files are merged into a table partitioned by the day of occurrence and
sorted by area.  All panels are answered from it in one pass that reads only
the days inside the time control.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.codes import sex_group
from eventlake.functions.geo import valid_position
from eventlake.loads.batch import upsert_load
from eventlake.loads.feeds import CRIME_LOAD, Warehouse
from eventlake.operators.aggregates import grid_cell
from eventlake.operators.filters import filter_area, filter_time
from eventlake.plans.crime_dashboard import DEFAULT_AREAS, DEFAULT_END, DEFAULT_START
from eventlake.plans.loads import load_in_waves
from eventlake.plans.sql_parts import LATEST_REPORTS, OCCURRED_AT, SEX_GROUP, VALID_CRIME_POSITION, utc_trunc
from eventlake.sinks.files import PARTITION_COL

GROUP_COLUMNS = {
    "panel": "string",
    "period": "timestamp",
    "area": "string",
    "vict_sex": "string",
    "lat": "float",
    "lon": "float",
    "cell_lat": "bigint",
    "cell_lon": "bigint",
}
DAY_MICROS = 24 * 3600 * 1_000_000


def stored_reports(spark: SparkSession, wh: Warehouse, start=None, end=None, areas=None) -> DataFrame:
    """Stored current reports with ``start <= occurred_at < end`` in ``areas``; None leaves a control open."""
    reports = spark.read.parquet(wh.events)
    if start is not None:
        reports = reports.where(F.col(PARTITION_COL) >= F.to_date(F.lit(start)))
    if end is not None:
        reports = reports.where(F.col(PARTITION_COL) <= F.to_date(F.lit(end)))
    return filter_area(filter_time(reports, "occurred_at", start, end), "area", areas)


def dashboard_panels(reports: DataFrame, cell_deg: float = 0.01) -> DataFrame:
    """Reports per panel and group: trend, area, sex, map, heat, and the last 24 hours by hour and area.

    Each row joins the groups of every panel it belongs to, so one scan with
    map-side sums answers all of them.
    """
    latest = reports.agg(F.max(F.unix_micros("occurred_at"))).first()[0] or 0
    recent = F.unix_micros("occurred_at") > latest - DAY_MICROS
    placed = valid_position(F.col("lat"), F.col("lon"), drop_zero=True)

    def group(panel: str, belongs: Column | None = None, **values: Column) -> Column:
        values["panel"] = F.lit(panel)
        fields = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in GROUP_COLUMNS.items()]
        return F.struct(*fields) if belongs is None else F.when(belongs, F.struct(*fields))

    area, lat, lon = F.col("area"), F.col("lat"), F.col("lon")
    groups = F.array(
        group("trend", period=F.date_trunc("day", "occurred_at")),
        group("area", area=area),
        group("sex", vict_sex=sex_group(F.col("vict_sex"))),
        group("map", placed, area=area, lat=lat, lon=lon),
        group("heat", placed, cell_lat=grid_cell(lat, cell_deg), cell_lon=grid_cell(lon, cell_deg)),
        group("recent_trend", recent, period=F.date_trunc("hour", "occurred_at")),
        group("recent_area", recent, area=area),
    )
    rows = reports.select(F.explode(F.array_compact(groups)).alias("group"))
    return rows.select("group.*").groupBy(*GROUP_COLUMNS).agg(F.count("*").alias("reports"))


def crime_dashboard_from_store(
    spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS
) -> DataFrame:
    """Merge every landed crime file into the stored table, then answer all panels from it."""
    merge = partial(upsert_load, refresh=False)
    wh = load_in_waves(spark, root, CRIME_LOAD, "crime_dashboard_from_store", merge)
    return dashboard_panels(stored_reports(spark, wh, start, end, areas))


PANELS_IN_TIME_AND_AREAS_SQL = f"""WITH {LATEST_REPORTS},
o AS (SELECT *, {OCCURRED_AT} AS occurred_at FROM latest),
k AS (SELECT * FROM o WHERE occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                        AND occurred_at < TIMESTAMPTZ '2024-04-01 00:00:00+00' AND area IN ('01', '07')),
r AS (SELECT * FROM k WHERE occurred_at > (SELECT max(occurred_at) FROM k) - INTERVAL 24 HOUR),
p AS (SELECT * FROM k WHERE {VALID_CRIME_POSITION}),
panels AS (
  SELECT 'trend' AS panel, {utc_trunc('day', 'occurred_at')} AS period FROM k
  UNION ALL BY NAME SELECT 'area' AS panel, area FROM k
  UNION ALL BY NAME SELECT 'sex' AS panel, {SEX_GROUP} AS vict_sex FROM k
  UNION ALL BY NAME SELECT 'map' AS panel, area, lat, lon FROM p
  UNION ALL BY NAME SELECT 'heat' AS panel, CAST(floor(CAST(lat AS DOUBLE) / 0.01) AS BIGINT) AS cell_lat,
                           CAST(floor(CAST(lon AS DOUBLE) / 0.01) AS BIGINT) AS cell_lon FROM p
  UNION ALL BY NAME SELECT 'recent_trend' AS panel, {utc_trunc('hour', 'occurred_at')} AS period FROM r
  UNION ALL BY NAME SELECT 'recent_area' AS panel, area FROM r)
SELECT {', '.join(GROUP_COLUMNS)}, count(*) AS reports FROM panels GROUP BY ALL"""
