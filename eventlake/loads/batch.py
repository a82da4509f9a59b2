"""Batch loads: backfill, the recurring per-file load, keyed loads and summary refresh.

Plain Parquet has no transactions, so every step is written to be repeatable
instead: keyed appends anti-join the stored keys first, and summary days are
rewritten whole with dynamic partition overwrite.  A keyed load that dies half
way is completed by running it again.  A backfill or a recurring load is not:
they append rows as they are, so start a backfill anew in an empty folder.
Tables kept in a ``TableStore`` can be repaired with ``loads.repair``.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from eventlake.loads.feeds import FeedLoad, Warehouse
from eventlake.operators.sizing import broadcast_if_small
from eventlake.operators.versions import earliest_by, latest_by
from eventlake.sinks.files import (
    PARTITION_COL,
    append_partitioned,
    append_table,
    overwrite_days,
)

# Keys of one landed file above which they are not broadcast to probe the store.
KEY_BROADCAST_LIMIT = 5_000_000
# Keys of one landed file up to which the scan of the store looks for each of them.
KEY_LOOKUP_LIMIT = 20_000
# Tasks per core that write the days of one landed file.
TASKS_PER_CORE = 3


def holds_rows(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table exists at ``path`` and has at least one row."""
    try:
        return spark.read.parquet(path).limit(1).count() > 0
    except AnalysisException:
        return False


def read_stored(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when there is none yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def rows_with_keys(stored: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The stored rows whose ``key`` is among ``keys`` (one row per key).

    A small file's keys become a filter of the scan, which skips every row
    group whose statistics or key filter rule them out.  More keys than
    ``KEY_LOOKUP_LIMIT`` would meet most row groups anyway and are joined.
    """
    wanted = keys.select(key).limit(KEY_LOOKUP_LIMIT + 1).collect()
    if len(wanted) <= KEY_LOOKUP_LIMIT:
        return stored.where(F.col(key).isin([r[0] for r in wanted]))
    return stored.join(broadcast_if_small(keys.select(key), keys.count(), KEY_BROADCAST_LIMIT), key, "left_semi")


def event_day(feed: FeedLoad) -> Column:
    return F.to_date(F.col(feed.event_time))


def summary_rows(events: DataFrame, feed: FeedLoad) -> DataFrame:
    """Summary rows of stored events, with the ``event_date`` they are filed under."""
    return feed.summarize(events).select(*feed.summary_columns).withColumn(PARTITION_COL, F.to_date("_day"))


def _by_day(summary: DataFrame, feed: FeedLoad) -> DataFrame:
    """Summary rows of a day together, sorted by place.

    A day holds one summary row per place, so hashing on the day is balanced.
    """
    return summary.repartition(PARTITION_COL).sortWithinPartitions(PARTITION_COL, feed.place)


def write_summary(summary: DataFrame, target: str, feed: FeedLoad, by_day: bool = True) -> None:
    """Replace the whole summary table, sorted by place; partitioned by day if ``by_day``."""
    if not by_day:
        summary.drop(PARTITION_COL).orderBy(feed.place, "_day").write.mode("overwrite").parquet(target)
        return
    (
        _by_day(summary, feed)
        .write.mode("overwrite")
        .partitionBy(PARTITION_COL)
        .parquet(target)
    )


def read_summary(spark: SparkSession, wh: Warehouse, feed: FeedLoad) -> DataFrame:
    return spark.read.parquet(wh.summary).select(*feed.summary_columns)


def _day_filter(days: Sequence) -> Column:
    known = [d for d in days if d is not None]
    cond = F.col(PARTITION_COL).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(PARTITION_COL).isNull()
    return cond


def touched_days(rows: DataFrame, feed: FeedLoad) -> list:
    """The UTC event days (NULL included) that rows fall on; a short list per file."""
    return [r[0] for r in rows.select(event_day(feed).alias("d")).distinct().collect()]


def empty_days(table: str, spark: SparkSession, days: Sequence) -> None:
    """Leave the partitions of ``days`` without rows.

    An overwrite by partition only replaces days that new rows fall on, so a
    day that lost its last row needs an empty partition written in its place.
    """
    schema = spark.read.parquet(table).drop(PARTITION_COL).schema
    for day in days:
        name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{table}/{PARTITION_COL}={name}")


def refresh_summary(spark: SparkSession, wh: Warehouse, feed: FeedLoad, days: Sequence | None = None) -> None:
    """Recompute the summary from stored events: all of it, or only ``days``.

    All of it is computed from the flat table, which has the same rows in far
    fewer files than the one with a folder per day.
    With ``days`` only those day partitions are rewritten (dynamic partition
    overwrite), so other days' files stay as they are, and the event scan
    reads only those day partitions.  A refreshed day without any event is
    left without summary rows.
    """
    if days is None:
        write_summary(summary_rows(spark.read.parquet(wh.flat), feed), wh.summary, feed, wh.summary_by_day)
        return
    if not days:
        return
    if not wh.summary_by_day:
        raise ValueError("refreshing single days needs a summary partitioned by day")
    staging = f"{wh.root}/_staging/{uuid.uuid4().hex}"
    summary_rows(spark.read.parquet(wh.events).where(_day_filter(days)), feed).write.parquet(staging)
    fresh = spark.read.parquet(staging)
    emptied = set(days) - {r[0] for r in fresh.select(PARTITION_COL).distinct().collect()}
    if emptied and read_stored(spark, wh.summary) is not None:
        empty_days(wh.summary, spark, emptied)
    (
        _by_day(fresh, feed)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL)
        .parquet(wh.summary)
    )


# --- L1: backfill ---------------------------------------------------------------------

def backfill(spark: SparkSession, landing: str, wh: Warehouse, feed: FeedLoad) -> None:
    """Load the whole landed history once into empty event tables and the summary.

    Refuses to run if any target already holds rows.  The CSV is parsed once,
    into the partitioned table; the flat table and the summary are then read
    from that Parquet copy instead of parsing the CSV again.
    """
    for target in (wh.events, wh.flat, wh.summary):
        if holds_rows(spark, target):
            raise RuntimeError(f"backfill needs empty targets; {target} holds rows")
    rows = feed.read(spark, landing).select(*feed.stored)
    append_partitioned(rows, wh.events, feed.event_time, [feed.place], feed.key)
    stored = spark.read.parquet(wh.events).select(*feed.stored)
    append_table(stored, wh.flat, key=feed.key)
    refresh_summary(spark, wh, feed)


# --- the recurring per-file load ------------------------------------------------------------

def hourly_load(spark: SparkSession, file_path: str, wh: Warehouse, feed: FeedLoad) -> None:
    """One run of the recurring load for one landed file.

    Appends its rows as they are (repeats kept) to both event tables, then
    replaces the summary from all stored rows.  The day-partitioned table is
    written meanwhile, as the summary needs the flat one only.
    """
    rows = feed.read(spark, file_path).select(*feed.stored)
    tasks = TASKS_PER_CORE * spark.sparkContext.defaultParallelism

    @inheritable_thread_target(spark)
    def append_by_day() -> None:
        append_partitioned(rows, wh.events, feed.event_time, [feed.place], feed.key, tasks)

    with ThreadPoolExecutor(1) as pool:
        by_day = pool.submit(append_by_day)
        append_table(rows, wh.flat, key=feed.key)
        refresh_summary(spark, wh, feed)
        by_day.result()


# --- L2: keyed, repeatable loads --------------------------------------------------------------

def split_rejects(rows: DataFrame, wh: Warehouse, feed: FeedLoad) -> DataFrame:
    """Write NULL-key rows to the rejects table; return the others.

    Each ``source`` (a landed file or a micro-batch) has its own part of the
    table, so loading it again replaces its rejects instead of repeating them.
    """
    rejected = rows.where(F.col(feed.key).isNull()).select(*feed.stored, "source")
    # Without any reject the table still has its columns.
    rejected.limit(0).write.mode("overwrite").parquet(f"{wh.rejects}/part=none")
    part = F.concat(F.lit("p"), F.substring(F.sha2("source", 256), 1, 16))
    (
        rejected.withColumn("part", part)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("part")
        .parquet(wh.rejects)
    )
    return rows.where(F.col(feed.key).isNotNull())


def read_landed(spark: SparkSession, files: str | Sequence[str], feed: FeedLoad) -> DataFrame:
    """Typed rows of one landed file or of several, with their ``source`` and its place ``turn`` in the landing order.

    Several files are given in landing order and lie in ``batch_id=...`` folders below a common one.
    """
    if isinstance(files, str):
        return feed.read(spark, files).withColumns({"source": F.lit(files), "turn": F.lit(0)})
    base = files[0].rpartition("/")[0]
    turns = [(int(file.rpartition("=")[2]), file, turn) for turn, file in enumerate(files)]
    order = spark.createDataFrame(turns, "batch_id long, source string, turn int")
    return feed.read(spark, list(files), base).join(F.broadcast(order), "batch_id").drop("batch_id")


def first_landed(rows: DataFrame, feed: FeedLoad) -> DataFrame:
    """One row per key: from the first file that holds it, its newest version there."""
    order = ["turn"] if feed.version is None else ["turn", "_newest_first"]
    newest_first = F.lit(0) if feed.version is None else -F.unix_micros(F.col(feed.version))
    return earliest_by(rows.withColumn("_newest_first", newest_first), feed.key, order, feed.stored)


def last_landed(rows: DataFrame, feed: FeedLoad) -> DataFrame:
    """One row per key: its newest version, or without versions its content in the last file that holds it."""
    return latest_by(rows, feed.key, ["turn"] if feed.version is None else [feed.version, "turn"], feed.stored)


def insert_new_keys(spark: SparkSession, batch: DataFrame, wh: Warehouse, feed: FeedLoad) -> None:
    """Append the rows of ``batch`` (one per key) whose key is not stored yet.

    Each event table is anti-joined on its own, so a run that stopped after
    the first append is completed, not doubled, by running it again.
    """
    for target, write in ((wh.events, "partitioned"), (wh.flat, "flat")):
        stored = read_stored(spark, target)
        new = batch
        if stored is not None:
            known = rows_with_keys(stored, batch, feed.key).select(feed.key)
            new = batch.join(known, feed.key, "left_anti")
        new = new.select(*feed.stored)
        if write == "partitioned":
            append_partitioned(new, target, feed.event_time, [feed.place], feed.key)
        else:
            append_table(new, target, key=feed.key)


def incremental_load(spark: SparkSession, files: str | Sequence[str], wh: Warehouse, feed: FeedLoad) -> None:
    """Append only the keys not stored yet; loading the same files again changes nothing.

    ``files`` is one landed file, or all that landed since the last load, in
    landing order; the tables are then as if they had been loaded one by one.
    The summary days are taken from the incoming rows before known keys are
    dropped, so a rerun after a crash between append and refresh still
    repairs the summary.
    """
    rows = split_rejects(read_landed(spark, files, feed), wh, feed)
    staging = f"{wh.root}/_staging/{uuid.uuid4().hex}"
    first_landed(rows, feed).write.parquet(staging)
    batch = spark.read.parquet(staging)
    days = touched_days(batch, feed)
    insert_new_keys(spark, batch, wh, feed)
    refresh_summary(spark, wh, feed, days)


# --- upsert: every key holds its newest version -------------------------------------------------

def unrefreshed_days(spark: SparkSession, wh: Warehouse) -> set:
    """Days whose events a merge has changed but whose summary it has not refreshed yet."""
    noted = read_stored(spark, wh.unrefreshed)
    return set() if noted is None else {r["day"] for r in noted.collect()}


def note_unrefreshed(spark: SparkSession, wh: Warehouse, days: set) -> None:
    spark.createDataFrame([(d,) for d in days], "day date").coalesce(1).write.mode("overwrite").parquet(wh.unrefreshed)


def refresh_noted(spark: SparkSession, wh: Warehouse, feed: FeedLoad) -> None:
    """Refresh the summary of the days noted before the event table was changed."""
    days = unrefreshed_days(spark, wh)
    if days:
        refresh_summary(spark, wh, feed, list(days))
        note_unrefreshed(spark, wh, set())


def merge_newest(
    spark: SparkSession, batch: DataFrame, wh: Warehouse, feed: FeedLoad, newer_wins: bool = True, refresh: bool = True
) -> None:
    """Merge rows (one per key) into the keyed, day-partitioned event table.

    With ``newer_wins`` a stored row is replaced only by a greater version;
    otherwise the incoming row always replaces it.  New keys are inserted.
    Only the day partitions holding replaced or new rows are rewritten, and
    the summary days of both the old and the new versions are refreshed.
    Those days are noted before any event is written, so a merge that stopped
    half way is completed by merging the same rows again.  Otherwise merging
    the same rows again changes nothing.
    """
    staging = f"{wh.root}/_staging/{uuid.uuid4().hex}"
    stored = read_stored(spark, wh.events)
    if stored is None:
        if refresh:
            note_unrefreshed(spark, wh, set(touched_days(batch, feed)))
        append_partitioned(batch.select(*feed.stored), wh.events, feed.event_time, [feed.place], feed.key)
        if refresh:
            refresh_noted(spark, wh, feed)
        return
    old = rows_with_keys(stored, batch, feed.key)
    if newer_wins and feed.version is not None:
        # A merge that stopped half way can leave a key with its old and its new version.
        prev = old.groupBy(feed.key).agg(F.min(feed.version).alias("_prev"))
        winners = batch.join(prev, feed.key, "left").where(
            F.col("_prev").isNull() | (F.col(feed.version) > F.col("_prev"))
        ).drop("_prev")
    else:
        winners = batch
    winners.select(*feed.stored).write.parquet(f"{staging}/winners")
    winners = spark.read.parquet(f"{staging}/winners")
    replaced = old.join(winners.select(feed.key), feed.key, "left_semi")
    days = sorted(set(touched_days(winners, feed)) | set(touched_days(replaced, feed)), key=lambda d: (d is None, d))
    if not days:
        if refresh:
            refresh_noted(spark, wh, feed)
        return
    if refresh:
        note_unrefreshed(spark, wh, unrefreshed_days(spark, wh) | set(days))
    kept = stored.where(_day_filter(days)).join(winners.select(feed.key), feed.key, "left_anti")
    kept.select(*feed.stored).unionByName(winners).write.parquet(f"{staging}/days")
    merged = spark.read.parquet(f"{staging}/days")
    overwrite_days(merged, wh.events, feed.event_time, [feed.place], feed.key)
    empty_days(wh.events, spark, set(days) - set(touched_days(merged, feed)))
    if refresh:
        refresh_noted(spark, wh, feed)


def upsert_load(
    spark: SparkSession, files: str | Sequence[str], wh: Warehouse, feed: FeedLoad, refresh: bool = True
) -> None:
    """Merge landed files into the keyed event table (see :func:`merge_newest`).

    ``files`` is one landed file, or all that landed since the last merge, in
    landing order.  For a feed with versions the newest version wins; for a
    feed without, the later file wins, so files must be merged in landing
    order.  Without ``refresh`` no summary is kept.
    """
    rows = split_rejects(read_landed(spark, files, feed), wh, feed)
    staging = f"{wh.root}/_staging/{uuid.uuid4().hex}"
    last_landed(rows, feed).write.parquet(staging)
    merge_newest(spark, spark.read.parquet(staging), wh, feed, refresh=refresh)


def read_events(spark: SparkSession, wh: Warehouse, feed: FeedLoad) -> DataFrame:
    return spark.read.parquet(wh.events).select(*feed.stored)
