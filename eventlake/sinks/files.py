"""Writing landed files and stored tables.

Tables are Parquet folders addressed by path.  Event tables are partitioned
by the UTC day of the event (``event_date``) and sorted by place inside each
file, so day filters prune folders and place filters skip row groups by their
statistics.  Rows are range-partitioned on (day, place) before writing, so a
very busy day is split over several tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

# CSV options that make a write and a later read give back the same rows:
# microsecond timestamps with their offset, white space kept, quotes doubled,
# NULL as an empty field and '' as a quoted empty field.
CSV_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
LOSSLESS_CSV = {
    "header": "true",
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "escape": '"',
    "quote": '"',
}
# On read, an unquoted empty field is NULL and a quoted empty field is ''.
# The parser reports an unquoted empty field as the null marker, so the
# marker must be a text that never occurs in data for '' to stay ''.
# A quoted field may hold line breaks, so records are told apart by the parser and
# each file is read by one task; files land in parts for that reason.
CSV_READ = dict(LOSSLESS_CSV, nullValue="\u0000", multiLine="true")

# Records in one part of a landed file.
PART_ROWS = 1_000_000

PARTITION_COL = "event_date"

# Share of foreign keys that a file's key filter lets through.
KEY_FILTER_ERROR = 0.0001


def land_batches(
    table: DataFrame,
    root: str,
    columns: Sequence[str],
    compression: str = "gzip",
    timestamp_format: str = CSV_TIMESTAMP_FORMAT,
    part_rows: int | None = PART_ROWS,
) -> str:
    """Land every batch of a feed table at once: one ``batch_id=<id>`` folder of
    header CSV per batch, in parts of at most ``part_rows`` records.

    Large batches are spread over several tasks.  With ``part_rows=None`` each
    batch is one file, written by one task.

    Landing a batch again replaces only that batch's folder.  Returns
    ``root``; reading it back yields ``batch_id`` from the folder names.
    """
    rows = table.select(*columns, "batch_id")
    if part_rows is None:
        rows = rows.repartition("batch_id")
    else:
        # Ranges hold equally many rows, so a large batch gets several of them.
        spread = rows.withColumn("_spread", F.xxhash64(*columns))
        rows = spread.repartitionByRange("batch_id", "_spread").drop("_spread")
    writer = (
        rows.write.mode("overwrite")
        .option("maxRecordsPerFile", part_rows or 0)
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .options(**LOSSLESS_CSV)
        .option("timestampFormat", timestamp_format)
    )
    if compression and compression != "none":
        writer = writer.option("compression", compression)
    writer.csv(root)
    return root


def cluster_rows(df: DataFrame, cluster_cols: Sequence[str], partition_col: str | None = None) -> DataFrame:
    """Lay rows out so that equal places (within a day) sit together, sorted.

    Range partitioning samples the keys, so partitions are balanced even when
    one day or one place holds a large share of the rows.
    """
    keys = ([partition_col] if partition_col else []) + list(cluster_cols)
    if not keys:
        return df
    return df.repartitionByRange(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)


def with_event_date(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(PARTITION_COL, F.to_date(F.col(time_col)))


def with_key_filter(writer: DataFrameWriter, key: str | None) -> DataFrameWriter:
    """Store a Bloom filter of column ``key`` with every row group, sized to its keys.

    A scan for given keys then skips the row groups that hold none of them.
    """
    if key is None:
        return writer
    return (
        writer.option(f"parquet.bloom.filter.enabled#{key}", "true")
        .option(f"parquet.bloom.filter.fpp#{key}", str(KEY_FILTER_ERROR))
        .option("parquet.bloom.filter.adaptive.enabled", "true")
        .option(f"parquet.bloom.filter.candidates.number#{key}", "12")
    )


def append_partitioned(
    df: DataFrame, target: str, time_col: str, cluster_cols: Sequence[str], key: str | None = None, tasks: int | None = None
) -> None:
    """Append rows to a table partitioned by the UTC day of ``time_col``, findable by ``key``.

    Few rows on many days take long for their files, not for their bytes.  With
    ``tasks`` the days are mixed over that many tasks, so that one does not
    open the files of all quiet days.
    """
    dated = with_event_date(df, time_col)
    if tasks is None:
        clustered = cluster_rows(dated, cluster_cols, PARTITION_COL)
    else:
        keys = [PARTITION_COL, *cluster_cols]
        clustered = dated.repartitionByRange(tasks, F.xxhash64(PARTITION_COL), *keys).sortWithinPartitions(*keys)
    with_key_filter(clustered.write.mode("append").partitionBy(PARTITION_COL), key).parquet(target)


def append_table(df: DataFrame, target: str, fmt: str = "parquet", key: str | None = None) -> None:
    """Append rows to a flat table, findable by ``key``; repeated rows stay."""
    with_key_filter(df.write.mode("append").format(fmt), key).save(target)


def save_named_table(df: DataFrame, name: str, path: str, cluster_cols: Sequence[str] = ()) -> None:
    """Replace the catalog table ``name`` with ``df``, clustered, its files under ``path``."""
    cluster_rows(df, cluster_cols).write.mode("overwrite").option("path", path).saveAsTable(name)


def overwrite_days(
    df: DataFrame, target: str, time_col: str, cluster_cols: Sequence[str] = (), key: str | None = None
) -> None:
    """Replace only the day partitions present in ``df`` (NULL day included).

    Other days' files are left as they are.  An empty ``df`` changes nothing.
    """
    dated = with_event_date(df, time_col)
    writer = (
        cluster_rows(dated, cluster_cols, PARTITION_COL)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COL)
    )
    with_key_filter(writer, key).parquet(target)


def export_parquet(df: DataFrame, path: str) -> None:
    """Write rows to a Parquet folder, replacing whatever it held."""
    df.write.mode("overwrite").parquet(path)


def land_text_files(lines: DataFrame, root: str) -> None:
    """Write text lines back as files, one folder per ``batch_id``, lines in ``line_no`` order.

    Each batch's lines are kept in one task so that its file keeps the header
    first; files are independent, so batches spread over all tasks.
    """
    (
        lines.repartition("batch_id")
        .sortWithinPartitions("batch_id", "line_no")
        .select("batch_id", "line")
        .write.mode("overwrite")
        .partitionBy("batch_id")
        .text(root)
    )
