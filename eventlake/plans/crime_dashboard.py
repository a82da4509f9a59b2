"""Crime dashboard jobs: trends, per-area charts, victims, maps and the controls.

Every chart counts each report once, in its latest landed version (the row
of the file with the greatest ``landed_at``, then ``batch_id``).  The
dashboard's time control works on ``occurred_at`` (day plus clock time); its
area control on the area code as exact text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.codes import age_band, sex_group
from eventlake.functions.text import strip_unicode
from eventlake.functions.time import occurred_at
from eventlake.operators import aggregates as agg
from eventlake.operators.filters import filter_area, filter_time, latest_day
from eventlake.operators.versions import latest_reports
from eventlake.plans.sql_parts import (
    LATEST_REPORTS,
    OCCURRED_AT,
    SEX_GROUP,
    VALID_CRIME_POSITION,
    utc_date,
    utc_trunc,
)
from eventlake.schemas import CRIME_COLUMNS
from eventlake.sources.tables import crime_reports

# Defaults of the dashboard controls.
DEFAULT_START = "2024-01-01 00:00:00"
DEFAULT_END = "2024-04-01 00:00:00"
DEFAULT_AREAS = ("01", "07")


def current_reports(spark: SparkSession, root: str, columns: Sequence[str]) -> DataFrame:
    """Each report once in its latest version, with the given columns (and dr_no)."""
    return latest_reports(crime_reports(spark, root), columns)


def _with_occurred_at(df: DataFrame) -> DataFrame:
    return df.withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))


def controlled_reports(spark, root, columns, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS) -> DataFrame:
    """Current reports under the dashboard's time and area controls."""
    cols = sorted(set(columns) | {"date_occ", "time_occ", "area"})
    df = _with_occurred_at(current_reports(spark, root, cols))
    return filter_area(filter_time(df, "occurred_at", start, end), "area", areas)


# --- trends -----------------------------------------------------------------

def crime_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    """Reports per day of occurrence."""
    return agg.trend(current_reports(spark, root, ["date_occ"]), "date_occ", "day")


def crime_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Reports per month of occurrence (month = its first day)."""
    return agg.trend(current_reports(spark, root, ["date_occ"]), "date_occ", "month")


def crime_trend_yearly(spark: SparkSession, root: str) -> DataFrame:
    """Reports per year of occurrence (year = its first day)."""
    return agg.trend(current_reports(spark, root, ["date_occ"]), "date_occ", "year")


REPORTS_PER_DAY_SQL = f"""WITH {LATEST_REPORTS}
SELECT {utc_date('date_occ')} AS day, count(*) AS reports FROM latest GROUP BY 1"""

REPORTS_PER_MONTH_SQL = f"""WITH {LATEST_REPORTS}
SELECT CAST(date_trunc('month', {utc_date('date_occ')}) AS DATE) AS month, count(*) AS reports
FROM latest GROUP BY 1"""

REPORTS_PER_YEAR_SQL = f"""WITH {LATEST_REPORTS}
SELECT CAST(date_trunc('year', {utc_date('date_occ')}) AS DATE) AS year, count(*) AS reports
FROM latest GROUP BY 1"""


# --- per area ------------------------------------------------------------------

def crime_count_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Reports per area code, labelled with the area's most frequent name."""
    df = current_reports(spark, root, ["area", "area_name"])
    pairs = df.groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("n"))
    return pairs.groupBy("area").agg(
        F.min_by(F.col("area_name"), F.struct(-F.col("n"), F.col("area_name"))).alias("area_name"),
        F.sum("n").cast("bigint").alias("reports"),
    )


REPORTS_PER_AREA_SQL = f"""WITH {LATEST_REPORTS},
pairs AS (SELECT area, area_name, count(*) AS n FROM latest GROUP BY 1, 2)
SELECT area, arg_min(area_name, (-n, area_name)) AS area_name, CAST(sum(n) AS BIGINT) AS reports
FROM pairs GROUP BY area"""


def crime_status_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Reports per area and status code, with the share of the area's reports."""
    counts = agg.count_by(current_reports(spark, root, ["area", "status"]), ["area", "status"])
    return agg.with_share(counts, "reports", within=["area"])


STATUS_SHARE_PER_AREA_SQL = f"""WITH {LATEST_REPORTS},
c AS (SELECT area, status, count(*) AS reports FROM latest GROUP BY 1, 2)
SELECT area, status, reports, reports / sum(reports) OVER (PARTITION BY area) AS share FROM c"""


def crime_daily_area_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per day of occurrence and area: distinct reports and distinct crime codes."""
    df = current_reports(spark, root, ["date_occ", "area", "crm_cd"])
    return df.groupBy("date_occ", "area").agg(
        F.count(F.lit(1)).alias("reports"), F.countDistinct("crm_cd").alias("codes")
    )


DAY_AREA_REPORTS_AND_CODES_SQL = f"""WITH {LATEST_REPORTS}
SELECT date_occ, area, count(*) AS reports, count(DISTINCT crm_cd) AS codes
FROM latest GROUP BY 1, 2"""


def crime_top_types_by_area(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The k most frequent crime codes per area, with their usual description."""
    df = current_reports(spark, root, ["area", "crm_cd", "crm_cd_desc"]).where(F.col("crm_cd").isNotNull())
    counts = agg.count_by(df, ["area", "crm_cd"])
    ranked = counts.withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("area").orderBy(F.col("reports").desc(), F.col("crm_cd"))),
    ).where(F.col("rank") <= k)
    labels = agg.most_frequent(df, ["crm_cd"], "crm_cd_desc")
    return ranked.join(labels, "crm_cd", "left").select(
        "area", F.col("rank").cast("int"), "crm_cd", "crm_cd_desc", "reports"
    )


TOP_CODES_PER_AREA_SQL = f"""WITH {LATEST_REPORTS},
r AS (SELECT * FROM latest WHERE crm_cd IS NOT NULL),
c AS (SELECT area, crm_cd, count(*) AS reports FROM r GROUP BY 1, 2),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY area ORDER BY reports DESC, crm_cd) AS INTEGER) AS rank FROM c),
d AS (SELECT crm_cd, crm_cd_desc, count(*) AS n FROM r WHERE crm_cd_desc IS NOT NULL GROUP BY 1, 2),
l AS (SELECT crm_cd, arg_min(crm_cd_desc, (-n, crm_cd_desc)) AS crm_cd_desc FROM d GROUP BY 1)
SELECT area, rank, k.crm_cd, l.crm_cd_desc, reports FROM k LEFT JOIN l USING (crm_cd) WHERE rank <= 5"""


def crime_reporting_delay(spark: SparkSession, root: str) -> DataFrame:
    """Per area: reports, mean and greatest days from occurrence to report, and negative delays."""
    df = current_reports(spark, root, ["area", "date_occ", "date_rptd"])
    delay = F.datediff(F.to_date("date_rptd"), F.to_date("date_occ"))
    return df.withColumn("delay", delay).groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.avg("delay").alias("avg_delay_days"),
        F.max("delay").cast("int").alias("max_delay_days"),
        F.count(F.when(F.col("delay") < 0, 1)).alias("negative_delays"),
    )


REPORTING_DELAY_PER_AREA_SQL = f"""WITH {LATEST_REPORTS},
d AS (SELECT area, CAST(date_diff('day', {utc_date('date_occ')}, {utc_date('date_rptd')}) AS INTEGER) AS delay FROM latest)
SELECT area, count(*) AS reports, avg(delay) AS avg_delay_days, max(delay) AS max_delay_days,
       count(*) FILTER (WHERE delay < 0) AS negative_delays
FROM d GROUP BY area"""


def invalid_positions_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Per area: reports, and those with a NULL, a (0, 0) or an out-of-range position."""
    df = current_reports(spark, root, ["area", "lat", "lon"])
    lat, lon = F.col("lat"), F.col("lon")
    null_pos = lat.isNull() | lon.isNull()
    zero_pos = (lat == 0) & (lon == 0)
    out = ~null_pos & ~zero_pos & (~lat.between(-90, 90) | ~lon.between(-180, 180))
    return df.groupBy("area").agg(
        F.count(F.lit(1)).alias("reports"),
        F.count(F.when(null_pos, 1)).alias("null_position"),
        F.count(F.when(~null_pos & zero_pos, 1)).alias("zero_position"),
        F.count(F.when(out, 1)).alias("out_of_range"),
    )


POSITION_DEFECTS_PER_AREA_SQL = f"""WITH {LATEST_REPORTS}
SELECT area, count(*) AS reports,
  count(*) FILTER (WHERE lat IS NULL OR lon IS NULL) AS null_position,
  count(*) FILTER (WHERE lat = 0 AND lon = 0) AS zero_position,
  count(*) FILTER (WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
                   AND (lat NOT BETWEEN -90 AND 90 OR lon NOT BETWEEN -180 AND 180)) AS out_of_range
FROM latest GROUP BY area"""


# --- victims ---------------------------------------------------------------------

def victims_by_sex(spark: SparkSession, root: str) -> DataFrame:
    """Reports and share per recorded victim sex ('unknown' for NULL or blank)."""
    return agg.victims_by_sex(current_reports(spark, root, ["vict_sex"]))


VICTIM_SEX_SHARE_SQL = f"""WITH {LATEST_REPORTS},
c AS (SELECT {SEX_GROUP} AS vict_sex, count(*) AS reports FROM latest GROUP BY 1)
SELECT vict_sex, reports, reports / sum(reports) OVER () AS share FROM c"""


def victim_age_bands(spark: SparkSession, root: str) -> DataFrame:
    """Reports per recorded victim sex and age band."""
    df = current_reports(spark, root, ["vict_sex", "vict_age"])
    return agg.count_by(
        df, [sex_group(F.col("vict_sex")).alias("vict_sex"), age_band(F.col("vict_age")).alias("age_band")]
    )


VICTIM_SEX_AGE_BANDS_SQL = f"""WITH {LATEST_REPORTS}
SELECT {SEX_GROUP} AS vict_sex,
  CASE WHEN vict_age IS NULL OR vict_age < 1 THEN 'unknown' WHEN vict_age <= 17 THEN '1-17'
       WHEN vict_age <= 34 THEN '18-34' WHEN vict_age <= 54 THEN '35-54'
       WHEN vict_age <= 99 THEN '55-99' ELSE '100+' END AS age_band,
  count(*) AS reports
FROM latest GROUP BY 1, 2"""


def mocode_counts(spark: SparkSession, root: str) -> DataFrame:
    """Number of reports holding each modus-operandi code."""
    df = current_reports(spark, root, ["mocodes"]).where(F.col("mocodes").isNotNull())
    codes = F.array_distinct(F.split(strip_unicode(F.col("mocodes")), r"(?U)\s+"))
    exploded = df.select(F.explode(codes).alias("mocode")).where(F.col("mocode") != "")
    return agg.count_by(exploded, ["mocode"])


REPORTS_PER_MOCODE_SQL = f"""WITH {LATEST_REPORTS},
codes AS (SELECT DISTINCT dr_no, unnest(regexp_split_to_array(mocodes, '[\\s\\p{{Z}}]+')) AS mocode
          FROM latest WHERE mocodes IS NOT NULL)
SELECT mocode, count(*) AS reports FROM codes WHERE mocode <> '' GROUP BY mocode"""


# --- maps --------------------------------------------------------------------------

def crime_map_points(spark: SparkSession, root: str) -> DataFrame:
    """Reports per area and exact valid position."""
    return agg.map_points(current_reports(spark, root, ["area", "lat", "lon"]), "area", "lat", "lon")


REPORTS_PER_AREA_POSITION_SQL = f"""WITH {LATEST_REPORTS}
SELECT area, lat, lon, count(*) AS reports FROM latest WHERE {VALID_CRIME_POSITION} GROUP BY 1, 2, 3"""


def crime_heat_grid(spark: SparkSession, root: str, cell_deg: float = 0.01) -> DataFrame:
    """Reports per square grid cell of ``cell_deg`` degrees."""
    return agg.heat_grid(current_reports(spark, root, ["lat", "lon"]), "lat", "lon", cell_deg)


def _heat_sql(source: str, where: str) -> str:
    return f"""SELECT CAST(floor(CAST(lat AS DOUBLE) / 0.01) AS BIGINT) AS cell_lat,
       CAST(floor(CAST(lon AS DOUBLE) / 0.01) AS BIGINT) AS cell_lon, count(*) AS reports
FROM {source} WHERE {VALID_CRIME_POSITION}{where} GROUP BY 1, 2"""


REPORTS_PER_CELL_SQL = f"WITH {LATEST_REPORTS}\n" + _heat_sql("latest", "")


# --- last 24 hours and latest day ------------------------------------------------------

def crime_last24h_hourly(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Hourly reports over the 24 hours up to ``as_of`` (default: the latest report)."""
    df = _with_occurred_at(current_reports(spark, root, ["date_occ", "time_occ"]))
    return agg.recent_trend(df, "occurred_at", as_of)


def crime_last24h_by_area(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Reports per area over the 24 hours up to ``as_of`` (default: the latest report)."""
    df = _with_occurred_at(current_reports(spark, root, ["date_occ", "time_occ", "area"]))
    return agg.recent_by_place(df, "occurred_at", "area", as_of)


_RECENT = f"""WITH {LATEST_REPORTS},
o AS (SELECT *, {OCCURRED_AT} AS occurred_at FROM latest),
r AS (SELECT * FROM o WHERE occurred_at > (SELECT max(occurred_at) FROM o) - INTERVAL 24 HOUR
                        AND occurred_at <= (SELECT max(occurred_at) FROM o))"""

HOURLY_REPORTS_LAST_24H_SQL = f"""{_RECENT}
SELECT {utc_trunc('hour', 'occurred_at')} AS hour_start, count(*) AS reports FROM r GROUP BY 1"""

REPORTS_PER_AREA_LAST_24H_SQL = f"""{_RECENT}
SELECT area, count(*) AS reports FROM r GROUP BY 1"""


def crime_latest_day(spark: SparkSession, root: str, day=None) -> DataFrame:
    """All current reports of one calendar day of occurrence, by default the latest."""
    return latest_day(current_reports(spark, root, CRIME_COLUMNS), "date_occ", day).select(*CRIME_COLUMNS)


REPORTS_OF_LATEST_DAY_SQL = f"""WITH {LATEST_REPORTS}
SELECT {', '.join(CRIME_COLUMNS)} FROM latest
WHERE {utc_date('date_occ')} = (SELECT max({utc_date('date_occ')}) FROM latest)"""


# --- dashboard controls ----------------------------------------------------------------

def crime_time_area_filter(spark, root, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS) -> DataFrame:
    """Reports with ``start <= occurred_at < end`` in the chosen areas."""
    return controlled_reports(spark, root, [], start, end, areas).select("dr_no", "occurred_at", "area")


def dashboard_filtered_trend(spark, root, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS) -> DataFrame:
    """Reports per day of occurrence under the time and area controls."""
    df = controlled_reports(spark, root, [], start, end, areas)
    return agg.trend(df, "occurred_at", "day")


def dashboard_filtered_by_area(spark, root, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Reports per area under the time control."""
    df = controlled_reports(spark, root, [], start, end, None)
    return agg.count_by(df, ["area"])


def dashboard_filtered_victims(spark, root, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS) -> DataFrame:
    """Count and share per recorded victim sex under the time and area controls."""
    return agg.victims_by_sex(controlled_reports(spark, root, ["vict_sex"], start, end, areas))


def dashboard_filtered_heat(spark, root, start=DEFAULT_START, end=DEFAULT_END, areas=DEFAULT_AREAS, cell_deg: float = 0.01) -> DataFrame:
    """Reports per grid cell under the time and area controls."""
    df = controlled_reports(spark, root, ["lat", "lon"], start, end, areas)
    return agg.heat_grid(df, "lat", "lon", cell_deg)


_CONTROLLED = f"""WITH {LATEST_REPORTS},
o AS (SELECT *, {OCCURRED_AT} AS occurred_at FROM latest),
k AS (SELECT * FROM o WHERE occurred_at >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
                        AND occurred_at < TIMESTAMPTZ '2024-04-01 00:00:00+00'"""

REPORTS_IN_TIME_AND_AREAS_SQL = f"""{_CONTROLLED} AND area IN ('01', '07'))
SELECT dr_no, occurred_at, area FROM k"""

DAILY_REPORTS_IN_TIME_AND_AREAS_SQL = f"""{_CONTROLLED} AND area IN ('01', '07'))
SELECT {utc_date('occurred_at')} AS day, count(*) AS reports FROM k GROUP BY 1"""

REPORTS_PER_AREA_IN_TIME_SQL = f"""{_CONTROLLED})
SELECT area, count(*) AS reports FROM k GROUP BY 1"""

VICTIM_SEX_SHARE_IN_TIME_AND_AREAS_SQL = f"""{_CONTROLLED} AND area IN ('01', '07')),
c AS (SELECT {SEX_GROUP} AS vict_sex, count(*) AS reports FROM k GROUP BY 1)
SELECT vict_sex, reports, reports / sum(reports) OVER () AS share FROM c"""

CELLS_IN_TIME_AND_AREAS_SQL = f"{_CONTROLLED} AND area IN ('01', '07'))\n" + _heat_sql("k", "")


# --- event time -------------------------------------------------------------------------------

def crime_occurred_at(spark: SparkSession, root: str) -> DataFrame:
    """Every landed crime row with its event time (day plus HHMM clock time)."""
    df = crime_reports(spark, root).select("dr_no", "batch_id", "date_occ", "time_occ")
    return _with_occurred_at(df)


EVENT_TIME_PER_ROW_SQL = f"SELECT dr_no, batch_id, date_occ, time_occ, {OCCURRED_AT} AS occurred_at FROM crime_reports"
