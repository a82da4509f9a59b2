"""Watching crime reports: where they happen, and days with unusually many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.operators.aggregates import count_by
from eventlake.operators.versions import latest_reports
from eventlake.plans.sql_parts import LATEST_REPORTS, utc_date
from eventlake.sources.tables import crime_reports


def crime_premises_by_area(spark: SparkSession, root: str) -> DataFrame:
    """Current reports per area and type of premises.

    A code has one description everywhere: its most frequent one over all
    areas, ties to the smallest.  Reports without a code form a group per area.
    """
    columns = ["area", "premis_cd", "premis_desc"]
    counts = count_by(latest_reports(crime_reports(spark, root), columns), columns)
    described = counts.where("premis_cd IS NOT NULL AND premis_desc IS NOT NULL")
    uses = described.groupBy("premis_cd", "premis_desc").agg(F.sum("reports").alias("uses"))
    labels = uses.groupBy("premis_cd").agg(
        F.min_by("premis_desc", F.struct(-F.col("uses"), "premis_desc")).alias("premis_desc")
    )
    per_code = counts.groupBy("area", "premis_cd").agg(F.sum("reports").alias("reports"))
    return per_code.join(labels, "premis_cd", "left").select("area", "premis_cd", "premis_desc", "reports")


REPORTS_PER_AREA_AND_PREMISES_SQL = f"""WITH {LATEST_REPORTS},
d AS (SELECT premis_cd, premis_desc, count(*) AS n FROM latest
      WHERE premis_cd IS NOT NULL AND premis_desc IS NOT NULL GROUP BY 1, 2),
l AS (SELECT premis_cd, arg_min(premis_desc, (-n, premis_desc)) AS premis_desc FROM d GROUP BY 1),
c AS (SELECT area, premis_cd, count(*) AS reports FROM latest GROUP BY 1, 2)
SELECT area, c.premis_cd, l.premis_desc, reports FROM c LEFT JOIN l ON c.premis_cd = l.premis_cd"""


def spikes(reports: DataFrame, baseline_days: int = 28, deviations: int = 3) -> DataFrame:
    """Days on which an area has far more reports than on the days before, from (area, day) rows.

    The count must exceed the mean of the ``baseline_days`` before by more than
    ``deviations`` population standard deviations; days without reports count
    as zero, and days with a shorter past are not judged.  Rows without a day
    are ignored; those without an area only widen the range of days.  The
    comparison is made on whole numbers, so equality is no spike.
    """
    daily = count_by(reports.where("day IS NOT NULL"), ["area", "day"])
    span = F.explode(F.sequence(F.min("day"), F.max("day")))
    calendar = daily.agg(span.alias("day"))
    areas = daily.where("area IS NOT NULL").groupBy("area").agg(F.count("*").alias("active_days"))
    # Both sides are small whatever the input: one row per area, one per day.
    grid = areas.join(F.broadcast(calendar), F.col("active_days") > 0).select("area", "day")
    past = Window.partitionBy("area").orderBy("day").rowsBetween(-baseline_days, -1)
    counts = grid.join(daily, ["area", "day"], "left").select("area", "day", F.coalesce("reports", F.lit(0)).alias("reports"))
    judged = counts.select(
        "*",
        F.count("*").over(past).alias("days"),
        F.sum("reports").over(past).alias("total"),
        F.sum(F.col("reports") * F.col("reports")).over(past).alias("squares"),
    ).where(F.col("days") == baseline_days)
    above = baseline_days * F.col("reports") - F.col("total")
    spread = baseline_days * F.col("squares") - F.col("total") * F.col("total")
    return judged.where((above > 0) & (above * above > deviations**2 * spread)).select(
        "area",
        "day",
        "reports",
        (F.col("total") / baseline_days).alias("baseline_mean"),
        (F.sqrt(spread) / baseline_days).alias("baseline_stddev"),
    )


def crime_area_spikes(spark: SparkSession, root: str) -> DataFrame:
    """Days on which an area had far more current reports than in the four weeks before."""
    reports = latest_reports(crime_reports(spark, root), ["area", "date_occ"])
    return spikes(reports.select("area", F.to_date("date_occ").alias("day")))


DAYS_ABOVE_FOUR_WEEKS_SQL = f"""WITH {LATEST_REPORTS},
r AS (SELECT area, {utc_date('date_occ')} AS day FROM latest WHERE date_occ IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM r),
grid AS (SELECT area, day FROM (SELECT DISTINCT area FROM r WHERE area IS NOT NULL), days),
c AS (SELECT grid.area, grid.day, count(r.day) AS reports
      FROM grid LEFT JOIN r ON r.area = grid.area AND r.day = grid.day GROUP BY 1, 2),
b AS (SELECT *, count(*) OVER w AS n, sum(reports) OVER w AS s, sum(reports * reports) OVER w AS q
      FROM c WINDOW w AS (PARTITION BY area ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT area, day, reports, s / 28 AS baseline_mean, sqrt(28 * q - s * s) / 28 AS baseline_stddev
FROM b WHERE n = 28 AND 28 * reports > s AND (28 * reports - s) * (28 * reports - s) > 9 * (28 * q - s * s)"""
