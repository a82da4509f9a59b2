"""Grouped aggregates: the daily summary and the tables behind the dashboard charts.

All of them are plain ``groupBy`` aggregates, which Spark computes partially
on the map side before the shuffle; a hot group (one area holding a large
share of the rows) therefore costs one partial row per map task.  Shares are
computed over the already aggregated rows, which are few.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.codes import sex_group
from eventlake.functions.geo import valid_position
from eventlake.operators.filters import last_24_hours


def daily_summary(
    df: DataFrame,
    time_col: str,
    place_col: str,
    measures: Sequence[str] = ("depth", "mag"),
    count_name: str = "earthquakes_total_count",
) -> DataFrame:
    """Per UTC day and place: the row count, and the maximum and mean of each measure.

    ``_year``, ``_month`` and ``_day`` are the time truncated to year, month
    and day.  NULL day and NULL place are groups of their own.  Maxima keep
    the measure's type; means are doubles; both skip NULLs.
    """
    t = F.col(time_col)
    aggs = [F.count(F.lit(1)).alias(count_name)]
    aggs += [F.max(m).alias(f"max_{m}") for m in measures]
    aggs += [F.avg(m).alias(f"avg_{m}") for m in measures]
    return (
        df.groupBy(
            F.date_trunc("year", t).alias("_year"),
            F.date_trunc("month", t).alias("_month"),
            F.date_trunc("day", t).alias("_day"),
            F.col(place_col),
        )
        .agg(*aggs)
    )


def period_start(t: Column, grain: str) -> Column:
    """The first day (a DATE) of the day, month or year holding ``t``."""
    d = F.to_date(t)
    if grain == "day":
        return d
    if grain in ("month", "year"):
        return F.trunc(d, grain)
    raise ValueError(f"grain must be day, month or year, not {grain!r}")


def trend(df: DataFrame, time_col: str, grain: str = "day", name: str | None = None, count_name: str = "reports") -> DataFrame:
    """Row count per day, month or year; periods without rows are absent."""
    return df.groupBy(period_start(F.col(time_col), grain).alias(name or grain)).agg(
        F.count(F.lit(1)).alias(count_name)
    )


def count_by(df: DataFrame, cols: Sequence[str | Column], count_name: str = "reports") -> DataFrame:
    """Row count per group."""
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name))


def with_share(counts: DataFrame, count_col: str, within: Sequence[str] = (), name: str = "share") -> DataFrame:
    """Add each group's share of the total count, overall or within ``within``.

    Runs over aggregated rows only, so the window holds one row per group.
    """
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    return counts.withColumn(name, F.col(count_col) / F.sum(count_col).over(w))


def most_frequent(df: DataFrame, keys: Sequence[str], value_col: str, name: str | None = None) -> DataFrame:
    """Per key, the value held by most rows; ties go to the smallest value.

    Strings compare by code point.  NULL values are not candidates.
    """
    pairs = df.where(F.col(value_col).isNotNull()).groupBy(*keys, value_col).agg(F.count(F.lit(1)).alias("_n"))
    return pairs.groupBy(*keys).agg(
        F.min_by(F.col(value_col), F.struct(-F.col("_n"), F.col(value_col))).alias(name or value_col)
    )


def victims_by_sex(df: DataFrame, sex_col: str = "vict_sex", count_name: str = "reports") -> DataFrame:
    """Count and share per recorded sex; NULL, '' and blank text form 'unknown'."""
    counts = count_by(df, [sex_group(F.col(sex_col)).alias(sex_col)], count_name)
    return with_share(counts, count_name)


def map_points(df: DataFrame, area_col: str, lat_col: str, lon_col: str, drop_zero: bool = True, count_name: str = "reports") -> DataFrame:
    """Row count per area and exact valid position."""
    valid = df.where(valid_position(F.col(lat_col), F.col(lon_col), drop_zero))
    return count_by(valid, [area_col, lat_col, lon_col], count_name)


def grid_cell(c: Column, cell_deg: float) -> Column:
    """Grid index of a coordinate: floor of the widened value over the cell size."""
    return F.floor(c.cast("double") / F.lit(float(cell_deg))).cast("bigint")


def heat_grid(df: DataFrame, lat_col: str, lon_col: str, cell_deg: float, drop_zero: bool = True, count_name: str = "reports") -> DataFrame:
    """Row count per square grid cell of valid positions."""
    valid = df.where(valid_position(F.col(lat_col), F.col(lon_col), drop_zero))
    return count_by(
        valid,
        [grid_cell(F.col(lat_col), cell_deg).alias("cell_lat"), grid_cell(F.col(lon_col), cell_deg).alias("cell_lon")],
        count_name,
    )


def recent_trend(df: DataFrame, time_col: str, as_of=None, count_name: str = "reports") -> DataFrame:
    """Hourly counts over the 24 hours before ``as_of`` (default: the latest time)."""
    recent = last_24_hours(df, time_col, as_of)
    return count_by(recent, [F.date_trunc("hour", F.col(time_col)).alias("hour_start")], count_name)


def recent_by_place(df: DataFrame, time_col: str, place_col: str, as_of=None, count_name: str = "reports") -> DataFrame:
    """Count per place over the 24 hours before ``as_of`` (default: the latest time)."""
    return count_by(last_24_hours(df, time_col, as_of), [place_col], count_name)


def count_by_area(df: DataFrame, area_cols: Sequence[str], count_name: str = "reports") -> DataFrame:
    """Row count per area (one or more area columns, e.g. code and name)."""
    return count_by(df, list(area_cols), count_name)


def recent_by_city(df: DataFrame, time_col: str, place_col: str = "city", as_of=None, count_name: str = "events") -> DataFrame:
    """Count per city over the 24 hours before ``as_of`` (default: the latest time)."""
    return recent_by_place(df, time_col, place_col, as_of, count_name)
