"""Reading the stored landing tables.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``:
``crime_reports``, ``quake_events``, ``feed_batches``, ``feed_lines`` and
``places``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.session import use_utc


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One stored table of a data folder; the session is pinned to UTC."""
    use_utc(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def crime_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crime_reports")


def quake_events(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quake_events")


def feed_batches(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_batches")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def places(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "places")
