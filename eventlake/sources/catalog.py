"""SQL over the stored tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from eventlake.sources.tables import read_table

STORED_TABLES = ("crime_reports", "quake_events", "feed_batches", "feed_lines", "places")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a DataFrame to SQL under ``name`` for this session; returns it unchanged."""
    df.createOrReplaceTempView(name)
    return df


def register_tables(spark: SparkSession, root: str, names: Iterable[str] = STORED_TABLES) -> list[str]:
    """Register each stored table of a data folder as a view named after it."""
    for name in names:
        register_view(read_table(spark, root, name), name)
    return list(names)


def query_table(spark: SparkSession, sql: str) -> DataFrame:
    """Run SQL over registered views and tables; the result is a lazy DataFrame."""
    return spark.sql(sql)
