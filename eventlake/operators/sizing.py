"""Broadcasting only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, rows: int, limit: int) -> DataFrame:
    """Mark ``df`` for broadcast only when its counted row number is within ``limit``.

    Beyond the limit the join is left to the planner (a shuffle join, which
    adaptive execution can split when keys are skewed).
    """
    return F.broadcast(df) if rows <= limit else df
