"""Time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def valid_clock_time(hhmm: Column) -> Column:
    """True when an HHMM integer is a clock time: 0-2359 with minutes below 60."""
    return hhmm.between(0, 2359) & (hhmm % 100 < 60)


def occurred_at(date_occ: Column, time_occ: Column) -> Column:
    """The event time of a crime report: its day plus its HHMM clock time.

    A NULL or impossible clock time (2400, 1275, 99 ...) leaves the day at
    midnight, so the result is NULL only when the day is.
    """
    minutes = F.floor(time_occ / 100) * 60 + time_occ % 100
    return F.when(
        valid_clock_time(time_occ), F.timestamp_add("MINUTE", minutes, date_occ)
    ).otherwise(date_occ)
