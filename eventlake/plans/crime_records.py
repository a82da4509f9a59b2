"""How far crime records can be trusted: late reports, changed coding, missing positions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.geo import valid_position
from eventlake.operators.versions import earliest_by, latest_reports
from eventlake.plans.sql_parts import LATEST_REPORTS, VALID_CRIME_POSITION
from eventlake.sources.tables import crime_reports

CODED_COLUMNS = ["area", "area_name", "part_1_2", "crm_cd", "vict_sex", "vict_descent", "premis_cd", "weapon_used_cd", "status"]


def crime_count_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Reports per day of occurrence, and how many to expect once late ones have landed.

    Older days show by how much a day's count grows from one day of age to the
    next; a recent day is multiplied by the growth still ahead of it.
    """
    reports = crime_reports(spark, root)
    first = earliest_by(reports, "dr_no", ["landed_at", "batch_id"], ["date_occ", "landed_at"])
    latest = reports.agg(F.max(F.to_date("landed_at")).alias("latest"))
    day = F.to_date("date_occ")
    lag = F.greatest(F.datediff(F.to_date("landed_at"), day), F.lit(0))
    counts = first.groupBy(day.alias("day"), lag.alias("lag")).agg(F.count("*").alias("n")).crossJoin(F.broadcast(latest))
    counts = counts.withColumn("age", F.greatest(F.datediff("latest", "day"), F.lit(0)))

    # A report landed at most at its day's age.  So of all reports landed up to age k, those of days
    # younger than k are all reports of such days, and two running sums give each growth.
    ends = F.array(F.struct(F.col("lag").alias("k"), F.col("n").alias("landed"), F.lit(0).cast("long").alias("young")),
                   F.struct((F.col("age") + 1).alias("k"), F.lit(0).cast("long").alias("landed"), F.col("n").alias("young")))
    by_age = counts.select(F.inline(ends)).groupBy("k").agg(F.sum("landed").alias("landed"), F.sum("young").alias("young"))
    # At most one row per day of the calendar from here on.
    up_to = Window.orderBy("k")
    landed, young = F.sum("landed").over(up_to), F.sum("young").over(up_to)
    before = landed - F.col("landed") - young
    growth = by_age.select("k", F.when(before > 0, (landed - young) / before).otherwise(1.0).alias("growth"), F.max("k").over(Window.partitionBy()).alias("last"))
    growth = growth.where("k BETWEEN 1 AND last - 1")
    ahead = Window.orderBy(F.desc("k"))
    growth = growth.select("k", F.product("growth").over(ahead).alias("ahead"))
    days = counts.groupBy("day", "age").agg(F.sum("n").alias("reported"))
    # Ages at which nothing landed have no row: the next one that has gives the growth still ahead.
    steps = growth.select(F.col("k").alias("age"), "ahead", F.lit(None).cast("date").alias("day"), F.lit(None).cast("long").alias("reported"))
    lined = days.select("age", F.lit(None).cast("double").alias("ahead"), "day", "reported").unionByName(steps)
    later = Window.orderBy(F.desc("age")).rangeBetween(Window.unboundedPreceding, -1)
    expected = F.col("reported") * F.coalesce(F.last("ahead", ignorenulls=True).over(later), F.lit(1.0))
    return lined.select("day", "reported", expected.alias("expected")).where("day IS NOT NULL")


GROWTH_BY_AGE_SQL = """WITH f AS (
  SELECT * FROM crime_reports QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY landed_at, batch_id) = 1),
l AS (SELECT max(landed_at::DATE) AS latest FROM crime_reports),
r AS (SELECT date_occ::DATE AS day, greatest(landed_at::DATE - date_occ::DATE, 0) AS lag, greatest(latest - date_occ::DATE, 0) AS age FROM f, l),
g AS (SELECT k, CASE WHEN count(*) FILTER (lag < k) = 0 THEN 1 ELSE count(*) FILTER (lag <= k) / count(*) FILTER (lag < k) END AS growth
      FROM range(1, (SELECT max(age) + 1 FROM r)) t(k) JOIN r ON age >= k GROUP BY k),
d AS (SELECT day, age, count(*) AS reported FROM r GROUP BY 1, 2)
SELECT day, any_value(reported) AS reported, any_value(reported) * coalesce(product(growth), 1) AS expected
FROM d LEFT JOIN g ON k > age GROUP BY day"""


def crime_code_drift(spark: SparkSession, root: str) -> DataFrame:
    """Per month of landing and coded column: share of NULL, new values, and how much the mix of values shifted."""
    records = crime_reports(spark, root).withColumn("month", F.trunc(F.to_date("landed_at"), "month"))
    records = records.dropDuplicates(["dr_no", "batch_id"])
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in CODED_COLUMNS])
    counts = records.select("month", F.inline(values)).groupBy("month", "column_name", "value").agg(F.count("*").alias("n"))
    months = counts.where(F.col("column_name") == CODED_COLUMNS[0]).groupBy("month").agg(F.sum("n").alias("records"))
    # One row per month.
    months = months.withColumn("next", F.lead("month").over(Window.orderBy("month")))
    shares = counts.join(F.broadcast(months), "month").withColumn("share", F.col("n") / F.col("records"))

    first = F.min("month").over(Window.partitionBy("column_name", "value"))
    shares = shares.withColumn("is_new", F.col("value").isNotNull() & (F.col("month") == first))
    figures = shares.groupBy("month", "column_name").agg(
        F.max("records").alias("records"),
        F.coalesce(F.max(F.when(F.col("value").isNull(), F.col("share"))), F.lit(0.0)).alias("null_share"),
        F.count_if("is_new").alias("new_values"),
    )
    # A month's shares count against those of the month after it.
    sides = F.array(F.struct(F.col("month"), F.col("share")), F.struct(F.col("next").alias("month"), (-F.col("share")).alias("share")))
    moved = shares.select("column_name", "value", F.inline(sides)).where("month IS NOT NULL")
    moved = moved.groupBy("month", "column_name", "value").agg(F.abs(F.sum("share")).alias("moved"))
    shift = moved.groupBy("month", "column_name").agg((F.sum("moved") / 2).alias("shift"))
    start = F.min("month").over(Window.partitionBy("column_name"))
    return figures.join(shift, ["month", "column_name"]).select(
        "month", "column_name", "records", "null_share", "new_values", F.when(F.col("month") > start, F.col("shift")).alias("shift")
    )


VALUE_MIX_BY_MONTH_SQL = f"""WITH r AS (
  SELECT DISTINCT ON (dr_no, batch_id) *, date_trunc('month', landed_at)::DATE AS month FROM crime_reports),
v AS ({' UNION ALL '.join(f"SELECT month, '{c}' AS column_name, {c}::VARCHAR AS value FROM r" for c in CODED_COLUMNS)}),
m AS (SELECT month, count(*) AS records, lag(month) OVER (ORDER BY month) AS previous FROM r GROUP BY month),
s AS (SELECT v.month, column_name, value, count(*) / any_value(records) AS share FROM v JOIN m USING (month) GROUP BY ALL),
n AS (SELECT column_name, value, min(month) AS month, 1 AS is_new FROM s WHERE value IS NOT NULL GROUP BY ALL),
d AS (SELECT coalesce(a.month, m.month) AS month, coalesce(a.column_name, b.column_name) AS column_name,
             sum(abs(coalesce(a.share, 0) - coalesce(b.share, 0))) / 2 AS shift
      FROM (SELECT s.*, previous FROM s JOIN m USING (month)) a
      FULL JOIN (SELECT s.*, m.month AS next FROM s JOIN m ON m.previous = s.month) b
        ON a.previous = b.month AND a.column_name = b.column_name AND a.value IS NOT DISTINCT FROM b.value
      LEFT JOIN m ON m.month = b.next GROUP BY ALL)
SELECT s.month, s.column_name, any_value(records) AS records, coalesce(max(share) FILTER (s.value IS NULL), 0) AS null_share,
       count(is_new) AS new_values, CASE WHEN any_value(previous) IS NOT NULL THEN any_value(shift) END AS shift
FROM s JOIN m USING (month) JOIN d USING (month, column_name)
LEFT JOIN n ON n.month = s.month AND n.column_name = s.column_name AND n.value = s.value GROUP BY 1, 2"""


def _same_spelling(text: str) -> Column:
    """``text`` without case and without differences in white space; NULL as ''."""
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), r"(?U)\s+", " ")
    return F.trim(plain)


def crime_position_repair(spark: SparkSession, root: str) -> DataFrame:
    """Reports without a usable position, with the one most other reports at their address have."""
    reports = latest_reports(crime_reports(spark, root), ["lat", "lon", "location", "cross_street"])
    usable = F.coalesce(valid_position(F.col("lat"), F.col("lon")) & ~((F.col("lat") == 0) & (F.col("lon") == 0)), F.lit(False))
    reports = reports.select(
        "dr_no", "lat", "lon", usable.alias("usable"), _same_spelling("location").alias("street"), _same_spelling("cross_street").alias("cross")
    )
    known = reports.where("usable AND street != ''").groupBy("street", "cross", "lat", "lon").agg(F.count("*").alias("support"))
    best = known.groupBy("street", "cross").agg(F.min(F.struct(-F.col("support"), "lat", "lon", "support")).alias("best"))
    found = reports.where("NOT usable").select("dr_no", "street", "cross").join(best, ["street", "cross"], "left")
    return found.select("dr_no", "best.lat", "best.lon", F.coalesce("best.support", F.lit(0).cast("long")).alias("support"))


_SPELLING = "trim(regexp_replace(lower(coalesce({0}, '')), '[\\s\\p{{Z}}]+', ' ', 'g'))"
COMMONEST_POSITION_PER_ADDRESS_SQL = f"""WITH {LATEST_REPORTS},
r AS (SELECT dr_no, lat, lon, coalesce({VALID_CRIME_POSITION}, false) AS usable,
             {_SPELLING.format('location')} AS street, {_SPELLING.format('cross_street')} AS crossing FROM latest),
k AS (SELECT street, crossing, lat, lon, count(*) AS support FROM r WHERE usable AND street != '' GROUP BY street, crossing, lat, lon
      QUALIFY row_number() OVER (PARTITION BY street, crossing ORDER BY count(*) DESC, lat, lon) = 1)
SELECT r.dr_no, k.lat, k.lon, coalesce(k.support, 0) AS support FROM r LEFT JOIN k USING (street, crossing) WHERE NOT usable"""
