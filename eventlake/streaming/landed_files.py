"""Landing large files in several parts, and streaming them whole.

A file's parts are written first, by as many tasks as it needs.  A mark then
names the folder that holds them.  Streams follow the marks, in the order in
which files were completed, so they never see a file of which parts are missing;
a file that lands again has a new folder, and whatever an interrupted landing
left is never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.loads.feeds import FeedLoad
from eventlake.sinks.files import PARTITION_COL, land_batches
from eventlake.sinks.store import TableStore
from eventlake.streaming.jobs import run_available

MARK = "batch_id long, landed_at timestamp, run string"
EVENTS, TAKEN = "events", "taken_files"


def land_parts(table: DataFrame, landing: str, columns: Sequence[str], part_rows: int) -> str:
    """Write the parts of every file (``batch_id``) of ``table``, at most ``part_rows`` records each; returns their run."""
    run = f"run-{uuid.uuid4().hex}"
    land_batches(table, f"{landing}/parts/{run}", columns, part_rows=part_rows)
    return run


def complete_files(table: DataFrame, landing: str, run: str) -> None:
    """Let readers see the files of ``table``, whose parts are all written in ``run``."""
    files = table.select("batch_id", "landed_at").distinct().withColumn("run", F.lit(run))
    # One file, which appears whole; rows in landing order.
    files.coalesce(1).sortWithinPartitions("landed_at", "batch_id").write.mode("append").parquet(f"{landing}/complete")


def take_files(marks: DataFrame, landing: str, store: TableStore, feed: FeedLoad) -> None:
    """Append the records of newly completed files to the event table, each file once."""
    spark, taken = marks.sparkSession, store.read(TAKEN)
    if taken is not None:
        marks = marks.join(taken.select("batch_id"), "batch_id", "left_anti")
    # One row per file; of a file that landed again before it was taken, the later parts count.
    files = {row["batch_id"]: row for row in marks.orderBy("landed_at", "run").collect()}
    added = []
    for run in sorted({row["run"] for row in files.values()}):
        base = f"{landing}/parts/{run}"
        paths = [f"{base}/batch_id={batch}" for batch, row in files.items() if row["run"] == run]
        rows = feed.read(spark, paths, base)
        added += store.write(EVENTS, rows.withColumn(PARTITION_COL, F.to_date(feed.event_time)), part=F.col("batch_id"))
        # Only names are read here, no content.
        parts = spark.read.format("binaryFile").load(paths).select(
            F.regexp_extract("path", "batch_id=([0-9]+)", 1).cast("long").alias("batch_id")
        )
        added += store.write(TAKEN, parts.groupBy("batch_id").agg(F.count("*").alias("parts")))
    if added:
        store.commit(added)


def follow_files(spark: SparkSession, landing: str, store: TableStore, feed: FeedLoad, checkpoint: str) -> None:
    """Take every file completed since the last run; a restart takes none twice."""
    marks = spark.readStream.schema(MARK).parquet(f"{landing}/complete")
    run_available(marks, checkpoint, lambda df, epoch: take_files(df, landing, store, feed))
