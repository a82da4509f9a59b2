"""Adding addresses to landed rows from stored answers of a slow lookup.

Each position is asked about once, whatever number of files hold it, and the
answer is stored, also when no place was found.  Answers are committed before
anything is done with them, so a load that stops later has not asked in vain.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.geo import valid_position
from eventlake.schemas import ADDRESS_FIELDS
from eventlake.session import computed_once
from eventlake.sinks.store import TableStore

ANSWERS, REPORT = "answers", "address_report"
Lookup = Callable[[DataFrame], DataFrame]


def ask_new_positions(store: TableStore, rows: DataFrame, lookup: Lookup, lat: str, lon: str) -> DataFrame:
    """Ask ``lookup`` about positions without a stored answer; returns all stored answers.

    ``asked_by`` of an answer is the file that first held its position.
    """
    first = F.min(F.struct("landed_at", "batch_id")).alias("_first")
    positions = rows.where(valid_position(F.col(lat), F.col(lon))).groupBy(lat, lon).agg(first)
    known = store.read(ANSWERS)
    if known is not None:
        positions = positions.join(known.select(lat, lon), [lat, lon], "left_anti")
    positions = computed_once(positions.select(lat, lon, F.col("_first.batch_id").alias("asked_by")))
    if known is None or not positions.isEmpty():
        answered = lookup(positions.select(lat, lon)).select(lat, lon, "place_id", *ADDRESS_FIELDS)
        store.commit(store.write(ANSWERS, positions.join(answered, [lat, lon], "left")))
    return store.read(ANSWERS)


def add_addresses(
    store: TableStore, rows: DataFrame, lookup: Lookup, output: str, lat: str = "latitude", lon: str = "longitude"
) -> DataFrame:
    """Append the rows of new files, with their address, to the store's table ``output``; returns a report on all files.

    ``rows`` has ``batch_id`` and ``landed_at``.  ``lookup`` takes distinct
    positions and returns those it can place, each once, with ``place_id`` and
    the address fields.  Unknown fields are ''.  Files loaded before are left
    alone.  Per file the report has its distinct ``positions``, how many of them
    no earlier file held (``asked``) and how many have a place (``placed``).
    """
    reported = store.read(REPORT)
    if reported is not None:
        rows = rows.join(reported.select("batch_id"), "batch_id", "left_anti")
        if rows.isEmpty():
            return reported
    answers = ask_new_positions(store, rows, lookup, lat, lon)
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in ADDRESS_FIELDS]
    widened = rows.join(answers.drop("place_id", "asked_by"), [lat, lon], "left").select(*rows.columns, *blank)
    held = rows.select("batch_id", lat, lon).distinct().join(answers.select(lat, lon, "place_id", "asked_by"), [lat, lon], "left")
    answered = F.col("asked_by").isNotNull()
    report = held.groupBy("batch_id").agg(
        F.count_if(answered).alias("positions"),
        F.count_if(answered & (F.col("asked_by") == F.col("batch_id"))).alias("asked"),
        F.count_if(F.col("place_id").isNotNull()).alias("placed"),
    )
    store.commit(store.write(output, widened) + store.write(REPORT, report))
    return store.read(REPORT)
