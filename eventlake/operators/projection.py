"""Projections: conforming to a schema, deriving the city, previewing rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import city_from_place


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns, in its order, cast to its types.

    Columns the frame lacks are added as NULL of the declared type.
    """
    present = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def derive_city(df: DataFrame, place_col: str = "place", city_col: str = "city") -> DataFrame:
    """Add the city: the stripped text after the last comma of the place text."""
    return df.withColumn(city_col, city_from_place(F.col(place_col)))


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; with a unique ``order_by`` the rows are always the same.

    An ordered preview runs as a per-partition top-n and a merge, not a full sort.
    """
    if order_by:
        df = df.orderBy(*[F.col(c).asc_nulls_first() for c in order_by])
    return df.limit(n)
