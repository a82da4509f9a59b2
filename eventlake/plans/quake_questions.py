"""Questions in SQL over the stored quake table, with the answer kept as a named table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.projection import conform, derive_city
from eventlake.operators.versions import newest_events
from eventlake.plans.sql_parts import CITY, NEWEST_EVENTS, utc_date
from eventlake.schemas import QUAKE_CITY_SCHEMA, QUAKE_COLUMNS
from eventlake.session import new_run_folder
from eventlake.sinks.files import save_named_table
from eventlake.sources.catalog import query_table
from eventlake.sources.tables import quake_events

# Events per city and month, and how many more than in the month before.
MONTHLY_CHANGE = """WITH months AS (
  SELECT city, CAST(trunc(time, 'MONTH') AS DATE) AS month, count(*) AS events FROM quake_current GROUP BY 1, 2),
neighbours AS (
  SELECT *, lag(month) OVER w AS last_month, lag(events) OVER w AS last_events
  FROM months WINDOW w AS (PARTITION BY city ORDER BY month)),
compared AS (
  SELECT city, month, events,
         CASE WHEN last_month = add_months(month, -1) THEN last_events ELSE CAST(0 AS BIGINT) END AS previous_events
  FROM neighbours)
SELECT *, events - previous_events AS change FROM compared"""


def quake_monthly_change(
    spark: SparkSession,
    root: str,
    question: str = MONTHLY_CHANGE,
    events_table: str = "quake_current",
    result_table: str = "quake_monthly_change",
) -> DataFrame:
    """Store current quake events as ``events_table``, ask ``question``, keep the answer as ``result_table``.

    The question is Spark SQL over stored tables by name.  Both tables are
    replaced if they exist; their files lie in a folder of this run.  The
    answer needs a ``city`` column, by which it is clustered.
    """
    run = new_run_folder(spark, "quake_monthly_change")
    events = derive_city(newest_events(quake_events(spark, root), QUAKE_COLUMNS))
    save_named_table(conform(events, QUAKE_CITY_SCHEMA), events_table, f"{run}/events", ["city"])
    save_named_table(query_table(spark, question), result_table, f"{run}/answer", ["city"])
    return spark.table(result_table)


EVENTS_PER_CITY_AGAINST_LAST_MONTH_SQL = f"""WITH {NEWEST_EVENTS},
m AS (SELECT {CITY} AS city, CAST(date_trunc('month', {utc_date('time')}) AS DATE) AS month, count(*) AS events
      FROM newest GROUP BY 1, 2)
SELECT m.city, m.month, m.events, coalesce(p.events, 0) AS previous_events, m.events - coalesce(p.events, 0) AS change
FROM m LEFT JOIN m AS p ON m.city IS NOT DISTINCT FROM p.city AND p.month = m.month - INTERVAL 1 MONTH"""
