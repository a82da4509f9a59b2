"""SQL fragments (DuckDB dialect) shared by the statements that state the jobs' results."""

# Each crime report once, in the row of its latest landed file.
LATEST_REPORTS = """latest AS (
  SELECT * FROM crime_reports WHERE dr_no IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY dr_no ORDER BY landed_at DESC, batch_id DESC) = 1
)"""

# Each earthquake once, in its newest version.
NEWEST_EVENTS = """newest AS (
  SELECT * FROM quake_events WHERE id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated DESC, landed_at DESC, batch_id DESC) = 1
)"""

# Event time of a crime report: day plus HHMM clock time when it is one.
OCCURRED_AT = (
    "CASE WHEN time_occ BETWEEN 0 AND 2359 AND time_occ % 100 < 60 "
    "THEN date_occ + to_minutes(CAST(time_occ // 100 * 60 + time_occ % 100 AS BIGINT)) "
    "ELSE date_occ END"
)

# City of a quake place text.
CITY = (
    "CASE WHEN place LIKE '%,%' THEN regexp_replace(split_part(place, ',', -1), "
    "'^[\\s\\p{Z}]+|[\\s\\p{Z}]+$', '', 'g') ELSE place END"
)

# Recorded sex with NULL and blank as 'unknown'.
SEX_GROUP = (
    "CASE WHEN vict_sex IS NULL OR regexp_replace(vict_sex, '[\\s\\p{Z}]', '', 'g') = '' "
    "THEN 'unknown' ELSE vict_sex END"
)

VALID_CRIME_POSITION = (
    "lat IS NOT NULL AND lon IS NOT NULL AND lat BETWEEN -90 AND 90 "
    "AND lon BETWEEN -180 AND 180 AND NOT (lat = 0 AND lon = 0)"
)


def utc_date(expr: str) -> str:
    """The UTC calendar date of a TIMESTAMPTZ expression."""
    return f"CAST(timezone('UTC', {expr}) AS DATE)"


def utc_trunc(unit: str, expr: str) -> str:
    """A TIMESTAMPTZ truncated to ``unit`` in UTC, whatever the session zone."""
    return f"timezone('UTC', date_trunc('{unit}', timezone('UTC', {expr})))"
