"""Picking one version per record key.

Both feeds land a record more than once.  These operators keep one row per
key with a grouped ``max_by``/``min_by`` rather than a window: the aggregate
is combined map-side before the shuffle, so a key that lands very often (even
a third of all rows) still sends one row per map task, not all its rows to
one task.  Only the columns the caller needs travel through the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None, newest: bool) -> DataFrame:
    cols = [c for c in (columns if columns is not None else df.columns) if c != key]
    value = F.struct(*[F.col(c) for c in cols]) if cols else F.lit(None)
    ordering = F.struct(*[F.col(c) for c in order])
    chooser = F.max_by if newest else F.min_by
    picked = (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(chooser(value, ordering).alias("_v"))
    )
    return picked.select(key, *[F.col(f"_v.{c}").alias(c) for c in cols])


def latest_by(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the row greatest in ``order``.

    Rows tied in ``order`` for a key must be copies of each other.
    """
    return _pick(df, key, order, columns, newest=True)


def earliest_by(df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str] | None = None) -> DataFrame:
    """One row per non-NULL key: the row least in ``order``."""
    return _pick(df, key, order, columns, newest=False)


def latest_reports(reports: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each crime report once, in its latest landed version.

    The latest version is the row of the file with the greatest ``landed_at``,
    then ``batch_id``; within one file a report has one content.
    """
    return latest_by(reports, "dr_no", ["landed_at", "batch_id"], columns)


def newest_events(quakes: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Each earthquake once, in its newest version (greatest ``updated``).

    Rows tied on ``updated`` should be copies; if they are not, the one
    landed last (``landed_at``, then ``batch_id``) is taken, so the result
    never depends on the order of rows.
    """
    return latest_by(quakes, "id", ["updated", "landed_at", "batch_id"], columns)
