"""The landed-file stream: new CSV files under a landing folder, line by line.

Files are read as text lines so that every file's header can be checked
before any of its rows is used, with the same JVM-side CSV parsing as the
batch reader of landed text.  The batch id comes from the ``batch_id=<id>``
folder a file was landed in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import city_from_place
from eventlake.functions.time import occurred_at
from eventlake.sources import feed_text

HEADER_CHECKS = {"quake": feed_text.quake_header_ok, "crime": feed_text.crime_header_ok}


def landed_lines(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming (batch_id, line) rows of files as they land under ``landing``."""
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(landing)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"batch_id=([0-9]+)", 1).cast("bigint")
    return lines.select(batch.alias("batch_id"), F.col("value").alias("line"))


def _text(line: Column) -> Column:
    return F.regexp_replace(feed_text.clean_line(line), f"^{feed_text.BOM}", "")


def is_header(line: Column, feed: str) -> Column:
    return HEADER_CHECKS[feed](line)


def parse_rows(lines: DataFrame, feed: str) -> DataFrame:
    """Typed rows of the non-header, non-empty lines, with the feed's derived column.

    Works on a stream or a batch of lines; header lines are recognised by
    their content.
    """
    fields, time_parser = feed_text.FEEDS[feed]
    text = _text(F.col("line"))
    data = lines.where(~is_header(F.col("line"), feed) & (text != ""))
    parsed = data.select("batch_id", feed_text.split_fields(text, len(fields), quoted_empty_is_text=True).alias("_f"))
    rows = parsed.select("batch_id", *feed_text.typed_columns(F.col("_f"), fields, time_parser))
    if feed == "crime":
        return rows.withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))
    return rows.withColumn("city", city_from_place(F.col("place")))


def checked_files(lines: DataFrame, feed: str) -> tuple[DataFrame, DataFrame]:
    """Of a batch of lines: (batch ids whose header passed, batch ids without one)."""
    files = lines.select("batch_id").distinct()
    ok = lines.where(is_header(F.col("line"), feed)).select("batch_id").distinct()
    return ok, files.join(ok, "batch_id", "left_anti")
