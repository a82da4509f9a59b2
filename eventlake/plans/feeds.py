"""Jobs over landed CSV text: header checks, typed reads, quarantine, inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.loads.text_load import load_text
from eventlake.session import new_run_folder
from eventlake.sources import feed_text
from eventlake.sources.csv import read_inferred_csv
from eventlake.sources.tables import feed_batches, feed_lines
from eventlake.sinks.files import land_text_files
from eventlake.sinks.store import TableStore


def feed_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Whether each landed file's header matches its feed's schema."""
    return feed_text.header_check(feed_lines(spark, root), feed_batches(spark, root))


def _read_checked(spark, root, feed: str, rejects: str | None) -> DataFrame:
    lines, batches = feed_lines(spark, root), feed_batches(spark, root)
    checked = feed_text.header_check(lines, batches)
    rejects = rejects or new_run_folder(spark, f"{feed}_rejected_files")
    checked.where((F.col("feed") == feed) & ~F.col("header_ok")).write.mode("overwrite").parquet(rejects)
    return feed_text.read_feed_text(lines, batches, feed)


def quake_feed_parse(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Quake files with a passing header, read with the fixed 22-column schema.

    Files whose header fails are skipped and listed in the ``rejects`` table.
    """
    return _read_checked(spark, root, "quake", rejects)


def crime_typed_read(spark: SparkSession, root: str, rejects: str | None = None) -> DataFrame:
    """Crime files with a passing header, read into the 28 typed columns plus occurred_at."""
    return _read_checked(spark, root, "crime", rejects)


def feed_malformed_lines(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Data lines with a wrong field count or a value that does not fit its type.

    The lines, with their text and reason, are written to a quarantine table;
    the job returns batch_id, line_no and reason.
    """
    quarantine = quarantine or new_run_folder(spark, "feed_line_quarantine")
    bad = feed_text.malformed_lines(feed_lines(spark, root), feed_batches(spark, root))
    bad.write.mode("overwrite").parquet(quarantine)
    return spark.read.parquet(quarantine).select("batch_id", "line_no", "reason")


def feed_schema_inference(spark: SparkSession, root: str, feed: str = "quake", landing: str | None = None) -> DataFrame:
    """Land the ``feed`` files whose header passes as CSV text, then read them back
    taking names from the header and types inferred from the data.
    """
    lines, batches = feed_lines(spark, root), feed_batches(spark, root)
    good = feed_text.header_check(lines, batches).where((F.col("feed") == feed) & F.col("header_ok"))
    landing = landing or new_run_folder(spark, f"{feed}_text_landing")
    text = lines.join(good.select("batch_id"), "batch_id", "left_semi").withColumn(
        "line", F.regexp_replace(feed_text.clean_line(F.col("line")), f"^{feed_text.BOM}", "")
    )
    land_text_files(text, landing)
    return read_inferred_csv(spark, landing)


def _names_list(names) -> str:
    return "[" + ", ".join(f"'{n.lower()}'" for n in names) + "]"


# Header verdict per landed file, splitting the header line on commas.
HEADER_VERDICT_SQL = f"""WITH f AS (SELECT DISTINCT batch_id FROM feed_lines),
h AS (SELECT batch_id, regexp_replace(regexp_replace(line, '\\r$', ''), '^\\x{{FEFF}}', '') AS line
      FROM feed_lines WHERE line_no = 1)
SELECT f.batch_id, b.feed, coalesce(CASE b.feed
    WHEN 'quake' THEN list_transform(string_split(h.line, ','), lambda x: lower(trim(x))) = {_names_list(feed_text.QUAKE_NAMES)}
    WHEN 'crime' THEN list_transform(string_split(h.line, ','), lambda x: regexp_replace(lower(trim(x)), '[ -]+', '_', 'g'))
                      = {_names_list(feed_text.CRIME_NAMES)}
  END, false) AS header_ok
FROM f LEFT JOIN feed_batches b USING (batch_id) LEFT JOIN h USING (batch_id)"""


def landed_text_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load all landed text files into typed event tables; returns where each file's lines went.

    Give ``store_root`` to keep the tables between runs: files that were loaded
    before are then left alone.
    """
    store = TableStore(spark, store_root or new_run_folder(spark, "landed_text_load"))
    return load_text(store, feed_lines(spark, root), feed_batches(spark, root))
