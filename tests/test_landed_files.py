"""Records with line breaks and files in several parts, in batch and stream; rows are made up."""

import datetime as dt

from pyspark.sql import functions as F

from eventlake.loads.feeds import CRIME_LOAD, QUAKE_LOAD
from eventlake.schemas import CRIME_COLUMNS, CRIME_SCHEMA, QUAKE_COLUMNS
from eventlake.sinks.files import land_batches

TEXTS = ["one\ntwo", 'a "b"\n\n,c', "\r\n x ", "", None, "  padded  ", "\n", 'q"']


def reports(spark, batches):
    table = spark.createDataFrame(
        [(f"{b}-{n}", text, b, dt.datetime(2024, 1, b)) for b in batches for n, text in enumerate(TEXTS)],
        "dr_no string, location string, batch_id long, landed_at timestamp",
    )
    others = [F.lit(None).cast(f.dataType).alias(f.name) for f in CRIME_SCHEMA if f.name not in table.columns]
    return table.select("*", *others)


def texts(rows):
    return sorted((r.dr_no, r.location is None, r.location or "") for r in rows.select("dr_no", "location").collect())


def test_batch_reads_records_with_line_breaks(spark, scratch):
    table = reports(spark, [1, 2])
    land_batches(table, scratch, CRIME_COLUMNS, part_rows=3)
    assert texts(CRIME_LOAD.read(spark, scratch)) == texts(table)
    assert CRIME_LOAD.read(spark, [f"{scratch}/batch_id=2"], scratch).select("batch_id").distinct().first()[0] == 2


def test_numbers_with_a_letter_are_no_numbers(spark, scratch):
    fields = dict.fromkeys(QUAKE_COLUMNS, "") | {"id": "a", "mag": "2d", "depth": "1.5"}
    lines = [(",".join(QUAKE_COLUMNS),), (",".join(fields.values()),)]
    spark.createDataFrame(lines, "value string").coalesce(1).write.text(f"{scratch}/file")
    assert tuple(QUAKE_LOAD.read(spark, f"{scratch}/file").select("id", "mag", "depth").first()) == ("a", None, 1.5)
