"""Row filters behind the dashboard controls and the retention rule.

Bounds given as arguments become literals, so Catalyst pushes them into the
scan (and prunes day partitions of stored tables).  A bound that defaults to
the data ("the latest day", "24 hours before the latest event") is computed
as a one-row aggregate that is broadcast into the same plan; the shuffle that
produced the input is reused, not run twice.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def _hours(n: int) -> Column:
    return F.expr(f"INTERVAL {int(n)} HOURS")


def _ts(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        value = value.astimezone(dt.timezone.utc)
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(value).cast("timestamp")


def filter_time(df: DataFrame, time_col: str, start=None, end=None) -> DataFrame:
    """Keep rows with ``start <= time < end``; an absent bound is open."""
    t = F.col(time_col)
    if start is not None:
        df = df.where(t >= _ts(start))
    if end is not None:
        df = df.where(t < _ts(end))
    return df


def filter_area(df: DataFrame, area_col: str, areas: Iterable[str] | None) -> DataFrame:
    """Keep rows whose area is one of ``areas`` (exact text); None keeps all."""
    if areas is None:
        return df
    return df.where(F.col(area_col).isin(list(areas)))


def _within_data_bound(df: DataFrame, bound: Column, name: str, keep) -> DataFrame:
    """Rows of ``df`` meeting ``keep(bound)``, where the bound is an aggregate of ``df``.

    The one-row aggregate is broadcast and applied as the join condition.
    """
    one_row = df.agg(bound.alias(name))
    return df.join(F.broadcast(one_row), keep(F.col(name)), "inner").drop(name)


def latest_day(df: DataFrame, time_col: str, day=None) -> DataFrame:
    """Keep one calendar day (UTC) of ``time_col``; by default the latest day present."""
    d = F.to_date(F.col(time_col))
    if day is not None:
        return df.where(d == F.lit(str(day)).cast("date"))
    return _within_data_bound(df, F.max(d), "_day", lambda b: d == b)


def last_24_hours(df: DataFrame, time_col: str, as_of=None) -> DataFrame:
    """Keep rows with time in ``(as_of - 24 h, as_of]``; as_of defaults to the latest time."""
    t = F.col(time_col)
    if as_of is not None:
        end = _ts(as_of)
        return df.where((t > end - _hours(24)) & (t <= end))
    return _within_data_bound(df, F.max(t), "_as_of", lambda b: (t > b - _hours(24)) & (t <= b))


def apply_retention(df: DataFrame, landed_col: str, as_of=None, days: int = 30) -> DataFrame:
    """Keep rows landed less than ``days`` days before ``as_of`` (and not after it).

    Age runs from landing, not from the event.  ``as_of`` defaults to the latest
    landing.  Nothing is deleted; the survivors are returned.
    """
    t = F.col(landed_col)
    window = F.expr(f"INTERVAL {int(days)} DAYS")
    if as_of is not None:
        end = _ts(as_of)
        return df.where((t > end - window) & (t <= end))
    return _within_data_bound(df, F.max(t), "_as_of", lambda b: (t > b - window) & (t <= b))
