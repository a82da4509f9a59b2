"""What the loads need to know about each feed.

A feed load reads one landed CSV folder into typed rows with its derived
column (quake ``city``, crime ``occurred_at``), and turns stored rows into
summary rows.  The stored tables of a feed live under one warehouse folder.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import city_from_place
from eventlake.operators.aggregates import daily_summary
from eventlake.schemas import CRIME_COLUMNS, QUAKE_COLUMNS, QUAKE_SCHEMA
from eventlake.sinks.files import CSV_TIMESTAMP_FORMAT
from eventlake.sources.csv import read_incidents, read_typed_csv


# Files below a common folder carry their number in the folder name.
FILE_NUMBER = T.StructType([T.StructField("batch_id", T.LongType())])


def _read_quake(spark: SparkSession, path: str | list[str], base: str | None = None) -> DataFrame:
    number = FILE_NUMBER if base else None
    rows = read_typed_csv(spark, path, QUAKE_SCHEMA, extra=number, base_path=base)
    rows = rows.select(*QUAKE_COLUMNS, *(number or T.StructType()).names)
    return rows.withColumn("city", city_from_place(F.col("place")))


def _read_crime(spark: SparkSession, path: str | list[str], base: str | None = None) -> DataFrame:
    number = FILE_NUMBER if base else None
    # Files landed by this library carry ISO-8601 timestamps with offset.
    rows = read_incidents(spark, path, time_format=CSV_TIMESTAMP_FORMAT, extra=number, base_path=base)
    return rows.select(*CRIME_COLUMNS, "occurred_at", *(number or T.StructType()).names)


def _quake_summary(rows: DataFrame) -> DataFrame:
    return daily_summary(rows, "time", "city")


def _crime_summary(rows: DataFrame) -> DataFrame:
    return daily_summary(rows, "occurred_at", "area", measures=(), count_name="crimes_total_count")


@dataclass(frozen=True)
class FeedLoad:
    """A feed as the loads see it.

    columns: the landed CSV columns, in file order; stored: the stored event
    columns; key: the record key; version: the column whose greater value
    makes a landing newer within a file (None when a file holds one content
    per key); event_time: the column days are taken from; place: the column
    the summary and the file layout group by; read: typed rows of landed files,
    with their batch_id if the folder above them is given.
    """

    name: str
    columns: list[str]
    stored: list[str]
    key: str
    version: str | None
    event_time: str
    place: str
    read: Callable[..., DataFrame]
    summarize: Callable[[DataFrame], DataFrame]

    @property
    def summary_columns(self) -> list[str]:
        if self.name == "quake":
            return ["_year", "_month", "_day", "city", "earthquakes_total_count",
                    "max_depth", "max_mag", "avg_depth", "avg_mag"]
        return ["_year", "_month", "_day", "area", "crimes_total_count"]


QUAKE_LOAD = FeedLoad(
    name="quake",
    columns=QUAKE_COLUMNS,
    stored=QUAKE_COLUMNS + ["city"],
    key="id",
    version="updated",
    event_time="time",
    place="city",
    read=_read_quake,
    summarize=_quake_summary,
)

CRIME_LOAD = FeedLoad(
    name="crime",
    columns=CRIME_COLUMNS,
    stored=CRIME_COLUMNS + ["occurred_at"],
    key="dr_no",
    version=None,
    event_time="occurred_at",
    place="area",
    read=_read_crime,
    summarize=_crime_summary,
)


@dataclass(frozen=True)
class Warehouse:
    """The stored tables of one feed under a root folder.

    ``summary_by_day`` partitions the summary by day, which loads that
    refresh single days need; loads that always rebuild the whole summary
    store it as one table sorted by place.
    """

    root: str
    summary_by_day: bool = True

    @property
    def events(self) -> str:
        """Event rows partitioned by UTC day of the event time, sorted by place."""
        return f"{self.root}/events"

    @property
    def flat(self) -> str:
        """The same rows, unpartitioned."""
        return f"{self.root}/events_flat"

    @property
    def summary(self) -> str:
        """The daily summary, partitioned by day."""
        return f"{self.root}/daily_summary"

    @property
    def rejects(self) -> str:
        """Rows refused by keyed loads (NULL key)."""
        return f"{self.root}/rejects"

    @property
    def unrefreshed(self) -> str:
        """Days whose summary a merge still has to refresh."""
        return f"{self.root}/unrefreshed_days"
