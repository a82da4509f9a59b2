"""Loading landed CSV text end to end, with every line accounted for.

Files with a wrong header are rejected before any row is stored, bad lines go to
quarantine with their text, and each new key is stored once, from the first file
that holds it.  A report says for each file where its lines went.  All tables
change in one commit together with the report, so a load that stops has stored
nothing, and files in the report are never loaded again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.text import city_from_place
from eventlake.functions.time import occurred_at
from eventlake.loads.feeds import CRIME_LOAD, QUAKE_LOAD, FeedLoad
from eventlake.session import computed_once
from eventlake.sinks.files import PARTITION_COL
from eventlake.sinks.store import TableStore
from eventlake.sources.feed_text import FEEDS, bad_value, clean_line, field_count, header_check, split_fields, typed_columns

REJECTED, QUARANTINE, REPORT = "rejected_files", "quarantined_lines", "load_report"
REPORT_COLUMNS = ["batch_id", "feed", "header_ok", "data_lines", "quarantined", "stored", "repeated"]


def events_table(feed: FeedLoad) -> str:
    return f"{feed.name}_events"


def judged_lines(lines: DataFrame, feed: FeedLoad) -> DataFrame:
    """Data lines with the feed's typed columns, and the ``reason`` why a line cannot be stored."""
    fields, parse_time = FEEDS[feed.name]
    parsed = lines.select(
        "batch_id", "landed_at", "line_no", "line", field_count(F.col("line")).alias("_n"), split_fields(F.col("line"), len(fields)).alias("_f")
    )
    key = F.col("_f")[f"_c{[name for name, _ in fields].index(feed.key)}"]
    reason = (
        F.when(F.col("_n") < len(fields), "too_few_fields")
        .when(F.col("_n") > len(fields), "too_many_fields")
        .when(key.isNull() | (key == ""), "empty_key")
        .when(bad_value(F.col("_f"), fields, parse_time), "bad_value")
    )
    typed = parsed.select("batch_id", "landed_at", "line_no", "line", reason.alias("reason"), *typed_columns(F.col("_f"), fields, parse_time))
    if feed.name == "crime":
        return typed.withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))
    return typed.withColumn("city", city_from_place(F.col("place")))


def first_of_each_key(rows: DataFrame, feed: FeedLoad) -> DataFrame:
    """One row per key: from the file that landed first, there the newest version, then the first line."""
    newest = -F.unix_micros(feed.version) if feed.version else F.lit(0)
    order = F.struct("landed_at", "batch_id", newest, "line_no")
    kept = [c for c in [*feed.stored, "batch_id"] if c != feed.key]
    # Combined in the tasks, so a key that lands very often sends one row from each.
    return rows.groupBy(feed.key).agg(F.min_by(F.struct(*kept), order).alias("_row")).select(feed.key, "_row.*")


def load_text(store: TableStore, lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Load the files of ``lines`` that the store's report does not hold yet; returns the whole report.

    ``lines`` has ``batch_id``, ``line_no`` and ``line``; ``batches`` the
    ``feed`` and ``landed_at`` of each file.  The report has one row per file:
    ``data_lines`` after the header are ``quarantined``, ``stored`` or
    ``repeated``, that is valid but of a key that is stored already.  In a
    rejected file these three are 0.
    """
    reported = store.read(REPORT)
    if reported is not None:
        lines = lines.join(reported.select("batch_id"), "batch_id", "left_anti")
    files = header_check(lines, batches).join(batches.select("batch_id", "landed_at"), "batch_id", "left")
    files = computed_once(files)
    if files.isEmpty():
        return lines.sparkSession.createDataFrame([], _report_schema(lines)) if reported is None else reported
    data = lines.where("line_no > 1").withColumn("line", clean_line(F.col("line"))).where("line != ''")
    data = data.join(files, "batch_id")

    added, counts, quarantined = [], [data.groupBy("batch_id").agg(F.count("*").alias("data_lines"))], []
    for feed in (QUAKE_LOAD, CRIME_LOAD):
        good = (F.col("feed") == feed.name) & F.col("header_ok")
        judged = computed_once(judged_lines(data.where(good), feed))
        valid = judged.where("reason IS NULL")
        new, earlier = first_of_each_key(valid, feed), store.read(events_table(feed))
        if earlier is not None:
            new = new.join(earlier.select(feed.key), feed.key, "left_anti")
        new = computed_once(new.withColumn(PARTITION_COL, F.to_date(feed.event_time)))
        added += store.write(events_table(feed), new, PARTITION_COL, order=[feed.place])
        bad = judged.where("reason IS NOT NULL")
        quarantined.append(bad.select("batch_id", "line_no", "reason", "line"))
        counts += [
            bad.groupBy("batch_id").agg(F.count("*").alias("quarantined")),
            valid.groupBy("batch_id").agg(F.count("*").alias("valid")),
            new.groupBy("batch_id").agg(F.count("*").alias("stored")),
        ]

    named, none = ["data_lines", "quarantined", "valid", "stored"], F.lit(0).cast("long")
    lined = [c.select("batch_id", *[F.col(n) if n in c.columns else none.alias(n) for n in named]) for c in counts]
    totals = reduce(DataFrame.unionByName, lined).groupBy("batch_id").agg(*[F.sum(n).alias(n) for n in named])
    report = files.join(totals, "batch_id", "left").fillna(0, named).withColumn("repeated", F.col("valid") - F.col("stored"))
    added += store.write(REPORT, report.select(*REPORT_COLUMNS).coalesce(1))
    added += store.write(QUARANTINE, reduce(DataFrame.unionByName, quarantined))
    added += store.write(REJECTED, files.where("NOT header_ok").select("batch_id", "feed"))
    store.commit(added)
    return store.read(REPORT)


def _report_schema(lines: DataFrame) -> str:
    kind = lines.schema["batch_id"].dataType.simpleString()
    return f"batch_id {kind}, feed string, header_ok boolean, data_lines long, quarantined long, stored long, repeated long"
