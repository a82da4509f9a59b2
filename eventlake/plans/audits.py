"""Data-quality and landing audits over both feeds and the landing log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.functions.text import strip_unicode
from eventlake.operators.filters import apply_retention
from eventlake.plans.sql_parts import utc_date
from eventlake.schemas import CRIME_COLUMNS, QUAKE_COLUMNS
from eventlake.session import new_run_folder
from eventlake.sources.tables import crime_reports, feed_batches, quake_events

# --- crime record rules -----------------------------------------------------------

# Rule names, in the order they are checked.
QUALITY_RULES = [
    "time_occ_invalid",
    "reported_before_occurred",
    "age_out_of_range",
    "position_missing",
    "sex_code_unknown",
]


def broken_rules(df: DataFrame) -> DataFrame:
    """Add ``rules``: the array of accuracy rules each crime row breaks."""
    t, age, lat, lon, sex = (F.col(c) for c in ("time_occ", "vict_age", "lat", "lon", "vict_sex"))
    checks = [
        t.isNull() | (t > 2359) | (t % 100 >= 60),
        F.col("date_rptd") < F.col("date_occ"),
        (age < 0) | (age > 120),
        lat.isNull() | lon.isNull() | ((lat == 0) & (lon == 0)),
        sex.isNotNull() & ~strip_unicode(sex).isin("M", "F", "X", ""),
    ]
    flags = [F.when(c, F.lit(name)) for name, c in zip(QUALITY_RULES, checks)]
    return df.withColumn("rules", F.filter(F.array(*flags), lambda x: x.isNotNull()))


def crime_quality_checks(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """One row per landed crime record (dr_no, batch_id) and rule it breaks.

    The failing records, with their content and the rule, are written to a
    quarantine table partitioned by rule; the job returns its keys.
    """
    quarantine = quarantine or new_run_folder(spark, "crime_quality_quarantine")
    rows = broken_rules(crime_reports(spark, root)).where(F.size("rules") > 0)
    records = rows.dropDuplicates(["dr_no", "batch_id"])
    failing = records.select(*CRIME_COLUMNS, "batch_id", "landed_at", F.explode("rules").alias("rule"))
    failing.write.mode("overwrite").partitionBy("rule").parquet(quarantine)
    return spark.read.parquet(quarantine).select("dr_no", "batch_id", "rule")


BROKEN_RULES_PER_RECORD_SQL = """WITH r AS (SELECT DISTINCT dr_no, batch_id, time_occ, date_rptd, date_occ, vict_age, lat, lon, vict_sex FROM crime_reports),
f AS (
  SELECT dr_no, batch_id, 'time_occ_invalid' AS rule FROM r WHERE time_occ IS NULL OR time_occ > 2359 OR time_occ % 100 >= 60
  UNION SELECT dr_no, batch_id, 'reported_before_occurred' FROM r WHERE date_rptd < date_occ
  UNION SELECT dr_no, batch_id, 'age_out_of_range' FROM r WHERE vict_age < 0 OR vict_age > 120
  UNION SELECT dr_no, batch_id, 'position_missing' FROM r WHERE lat IS NULL OR lon IS NULL OR (lat = 0 AND lon = 0)
  UNION SELECT dr_no, batch_id, 'sex_code_unknown' FROM r
        WHERE vict_sex IS NOT NULL AND regexp_replace(vict_sex, '^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') NOT IN ('M', 'F', 'X', '')
)
SELECT dr_no, batch_id, rule FROM f"""


def area_code_name_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per (area, area_name) for area codes written with two or more names."""
    pairs = crime_reports(spark, root).groupBy("area", "area_name").agg(F.count(F.lit(1)).alias("rows"))
    names = F.count(F.lit(1)).over(Window.partitionBy("area"))
    return pairs.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


AREA_NAME_CONFLICTS_SQL = """WITH p AS (SELECT area, area_name, count(*) AS rows FROM crime_reports GROUP BY 1, 2)
SELECT area, area_name, rows FROM p WHERE area IN (SELECT area FROM p GROUP BY area HAVING count(*) >= 2)"""


# --- both feeds ------------------------------------------------------------------------

def _feed_rows(spark, root, crime_cols, quake_cols):
    crime = crime_reports(spark, root).select(F.lit("crime").alias("feed"), *crime_cols)
    quake = quake_events(spark, root).select(F.lit("quake").alias("feed"), *quake_cols)
    return crime, quake


def _duplicates(df: DataFrame, feed: str, key: str, columns) -> DataFrame:
    content = [c for c in columns if c not in ("batch_id", "landed_at")]
    distinct_rows = df.where(F.col(key).isNotNull()).groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = distinct_rows.groupBy(key).agg(
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("_distinct"),
        F.countDistinct("batch_id").alias("files"),
        F.countDistinct(F.struct(*content)).alias("versions"),
    )
    return per_key.where(F.col("rows") >= 2).select(
        F.lit(feed).alias("feed"),
        F.col(key).alias("record_key"),
        F.col("rows").cast("bigint"),
        "files",
        "versions",
        (F.col("rows") - F.col("_distinct")).cast("bigint").alias("exact_repeats"),
    )


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Keys landed more than once: rows, files, distinct versions and exact repeats."""
    crime_cols = CRIME_COLUMNS + ["batch_id", "landed_at"]
    quake_cols = QUAKE_COLUMNS + ["batch_id", "landed_at"]
    crime = _duplicates(crime_reports(spark, root), "crime", "dr_no", crime_cols)
    quake = _duplicates(quake_events(spark, root), "quake", "id", quake_cols)
    return crime.unionByName(quake)


def _dup_sql(feed: str, table: str, key: str, columns) -> str:
    content = [c for c in columns if c not in ("batch_id", "landed_at")]
    cols = ", ".join(columns)
    return f"""SELECT '{feed}' AS feed, {key} AS record_key, CAST(sum(n) AS BIGINT) AS rows,
       count(DISTINCT batch_id) AS files, count(DISTINCT ({', '.join(content)})) AS versions,
       CAST(sum(n) - count(*) AS BIGINT) AS exact_repeats
FROM (SELECT {cols}, count(*) AS n FROM {table} WHERE {key} IS NOT NULL GROUP BY ALL)
GROUP BY {key} HAVING sum(n) >= 2"""


REPEATED_KEYS_SQL = (
    _dup_sql("crime", "crime_reports", "dr_no", CRIME_COLUMNS + ["batch_id", "landed_at"])
    + "\nUNION ALL\n"
    + _dup_sql("quake", "quake_events", "id", QUAKE_COLUMNS + ["batch_id", "landed_at"])
)


def late_rows_by_batch(spark: SparkSession, root: str, late_days: int = 7) -> DataFrame:
    """Per landed file: rows, rows more than ``late_days`` days late, event days touched, oldest event."""
    crime = crime_reports(spark, root).select(
        "batch_id", F.lit("crime").alias("feed"), F.col("date_occ").alias("event_time"), "landed_at"
    )
    quake = quake_events(spark, root).select(
        "batch_id", F.lit("quake").alias("feed"), F.col("time").alias("event_time"), "landed_at"
    )
    rows = crime.unionByName(quake)
    late = F.col("event_time") < F.col("landed_at") - F.expr(f"INTERVAL {int(late_days)} DAYS")
    return rows.groupBy("batch_id", "feed").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(late, 1)).alias("late_rows"),
        F.countDistinct(F.to_date("event_time")).alias("event_days"),
        F.min("event_time").alias("oldest_event"),
    )


LATE_ROWS_PER_FILE_SQL = f"""WITH r AS (
  SELECT batch_id, 'crime' AS feed, date_occ AS event_time, landed_at FROM crime_reports
  UNION ALL SELECT batch_id, 'quake', time, landed_at FROM quake_events)
SELECT batch_id, feed, count(*) AS rows,
       count(*) FILTER (WHERE event_time < landed_at - INTERVAL 7 DAY) AS late_rows,
       count(DISTINCT {utc_date('event_time')}) AS event_days, min(event_time) AS oldest_event
FROM r GROUP BY 1, 2"""


def _new_keys(df: DataFrame, feed: str, key: str) -> DataFrame:
    keyed = df.where(F.col(key).isNotNull()).select(key, "batch_id", "landed_at").distinct()
    first_file = keyed.groupBy(key).agg(F.min_by("batch_id", F.struct("landed_at", "batch_id")).alias("batch_id"))
    new_keys = first_file.groupBy("batch_id").agg(F.count(F.lit(1)).alias("new_keys"))
    keys = keyed.groupBy("batch_id").agg(F.count(F.lit(1)).alias("keys"))
    rows = df.groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return (
        rows.join(keys, "batch_id", "left")
        .join(new_keys, "batch_id", "left")
        .select(
            "batch_id",
            F.lit(feed).alias("feed"),
            "rows",
            F.coalesce("keys", F.lit(0)).cast("bigint").alias("keys"),
            F.coalesce("new_keys", F.lit(0)).cast("bigint").alias("new_keys"),
        )
    )


def batch_new_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: rows, distinct keys, and keys no earlier file of its feed held."""
    crime = _new_keys(crime_reports(spark, root).select("dr_no", "batch_id", "landed_at"), "crime", "dr_no")
    quake = _new_keys(quake_events(spark, root).select("id", "batch_id", "landed_at"), "quake", "id")
    return crime.unionByName(quake)


def _new_keys_sql(feed, table, key):
    return f"""SELECT r.batch_id, '{feed}' AS feed, r.rows, coalesce(k.keys, 0) AS keys, coalesce(n.new_keys, 0) AS new_keys
FROM (SELECT batch_id, count(*) AS rows FROM {table} GROUP BY 1) r
LEFT JOIN (SELECT batch_id, count(DISTINCT {key}) AS keys FROM {table} GROUP BY 1) k USING (batch_id)
LEFT JOIN (SELECT b AS batch_id, count(*) AS new_keys FROM (
     SELECT {key}, arg_min(batch_id, (landed_at, batch_id)) AS b FROM {table} WHERE {key} IS NOT NULL GROUP BY 1)
   GROUP BY 1) n USING (batch_id)"""


NEW_KEYS_PER_FILE_SQL = (
    _new_keys_sql("crime", "crime_reports", "dr_no") + "\nUNION ALL\n" + _new_keys_sql("quake", "quake_events", "id")
)


# --- landing log ---------------------------------------------------------------------------

def landing_retention(spark: SparkSession, root: str, as_of=None, days: int = 30) -> DataFrame:
    """Landed files still inside the retention window ending at ``as_of`` (default: latest landing)."""
    batches = feed_batches(spark, root).select("batch_id", "feed", "file_path", "landed_at")
    return apply_retention(batches, "landed_at", as_of, days)


FILES_IN_RETENTION_SQL = """SELECT batch_id, feed, file_path, landed_at FROM feed_batches
WHERE landed_at > (SELECT max(landed_at) FROM feed_batches) - INTERVAL 30 DAY
  AND landed_at <= (SELECT max(landed_at) FROM feed_batches)"""


def rewritten_landing_files(spark: SparkSession, root: str) -> DataFrame:
    """File names landed by two or more batches, and the batch the store kept."""
    return (
        feed_batches(spark, root)
        .groupBy("file_path")
        .agg(
            F.count(F.lit(1)).alias("landings"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
            F.max_by("batch_id", F.struct("landed_at", "batch_id")).alias("kept_batch_id"),
        )
        .where(F.col("landings") >= 2)
    )


REWRITTEN_FILES_SQL = """SELECT file_path, count(*) AS landings, min(landed_at) AS first_landed,
       max(landed_at) AS last_landed, arg_max(batch_id, (landed_at, batch_id)) AS kept_batch_id
FROM feed_batches GROUP BY file_path HAVING count(*) >= 2"""
