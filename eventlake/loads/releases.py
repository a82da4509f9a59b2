"""Publishing event tables and their summary as releases that readers see whole.

A release is a labelled commit of the table store.  It adds only what is new
since the one before, so rows that did not change are stored once, and every
earlier release stays readable as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.loads.feeds import FeedLoad
from eventlake.loads.repair import EVENTS, FLAT, SUMMARY, summary_of
from eventlake.session import computed_once
from eventlake.sinks.files import PARTITION_COL
from eventlake.sinks.store import TableStore, day_folders

TABLES = (EVENTS, FLAT, SUMMARY)


def publish(store: TableStore, new_rows: DataFrame, feed: FeedLoad, label: str) -> None:
    """Add ``new_rows`` to both event tables, refresh the summary of their days, and release all three as ``label``.

    ``new_rows`` has the feed's stored columns and ``event_date``.  A label that
    is published already is left as it is.  A run that stops before its end
    leaves the last release in place, and is completed by running it again.
    """
    if label in store.labels():
        return
    rows = new_rows.select(*feed.stored, PARTITION_COL)
    per_day = rows.groupBy(PARTITION_COL).agg(F.count("*").alias("n")).collect()
    days = [row[PARTITION_COL] for row in per_day]
    added = store.write(EVENTS, rows, PARTITION_COL, order=[feed.place], held=sum(row["n"] for row in per_day))
    added += store.write(FLAT, rows)
    stored = store.read_days(EVENTS, PARTITION_COL, days)
    events = rows if stored is None else stored.unionByName(rows)
    # Stored, as dealing the rows out by day looks at them twice.
    summary = computed_once(summary_of(events, feed))
    added += store.write(SUMMARY, summary, PARTITION_COL, order=[feed.place], held=summary.count())
    store.commit(added, day_folders(store.folders(SUMMARY), PARTITION_COL, days), label)


def open_release(store: TableStore, label: str | None = None, prefix: str = "") -> dict[str, DataFrame]:
    """The tables of a release, by default the newest, also registered as session views for SQL."""
    labels = store.labels()
    if not labels or (label is not None and label not in labels):
        raise LookupError(f"no release {label or ''} in {store.root}")
    number = labels[label] if label is not None else list(labels.values())[-1]
    tables = {name: store.read(name, number) for name in TABLES}
    for name, rows in tables.items():
        rows.createOrReplaceTempView(prefix + name)
    return tables


def go_back(store: TableStore, label: str) -> None:
    """Make an earlier release the newest again; the ones after it stay readable by their label."""
    store.go_back(store.labels()[label], label)
