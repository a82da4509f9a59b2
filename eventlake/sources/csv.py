"""Reading landed CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.time import occurred_at
from eventlake.schemas import CRIME_FIELDS
from eventlake.session import use_utc
from eventlake.sinks.files import CSV_READ
from eventlake.sources.feed_text import CRIME_TIME_FORMAT, parse_float, parse_whole_int


def read_typed_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: T.StructType,
    check_header: bool = True,
    extra: T.StructType | None = None,
    base_path: str | None = None,
) -> DataFrame:
    """Read header CSV (plain or gzip) with a fixed schema.

    Unparsable and missing fields become NULL and extra fields are dropped.
    With ``check_header`` the header names must match the schema (case
    ignored), so a file of another feed fails instead of being read by
    position.  ``extra`` appends columns found in the folder names
    (``batch_id=...``) below ``base_path``.
    """
    use_utc(spark)
    # Decimal numbers are read as text, because the reader's own parsing takes "2d" for one.
    numbers = {f.name for f in schema if isinstance(f.dataType, T.FloatType)}
    texts = [T.StructField(f.name, T.StringType()) if f.name in numbers else f for f in schema]
    full = T.StructType(texts + (extra.fields if extra else []))
    reader = (
        spark.read.schema(full)
        .options(**CSV_READ)
        .option("enforceSchema", str(not check_header).lower())
        .option("mode", "PERMISSIVE")
    )
    rows = (reader.option("basePath", base_path) if base_path else reader).csv(path)
    return rows.withColumns({name: parse_float(F.col(name)) for name in numbers})


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read header CSV taking names from the header and types from the data."""
    use_utc(spark)
    options = {"header": "true", "inferSchema": "true", "escape": '"', "multiLine": "true"}
    return spark.read.options(**options).csv(path)


def read_incidents(
    spark: SparkSession,
    path: str | list[str],
    time_format: str = CRIME_TIME_FORMAT,
    extra: T.StructType | None = None,
    check_header: bool = True,
    base_path: str | None = None,
) -> DataFrame:
    """Load landed crime CSV into the 28 documented columns plus ``occurred_at``.

    Columns are read as text and typed here: timestamps with ``time_format``,
    integers allowing a zero fraction (998.0), codes kept as text ('01').
    The header is checked against the documented names in the same spelling
    rules the landing check uses.  With ``check_header`` a file whose header
    names differ from the documented ones (case ignored) makes the read fail.
    """
    use_utc(spark)
    text_schema = T.StructType([T.StructField(n, T.StringType()) for n, _ in CRIME_FIELDS] + (extra.fields if extra else []))
    reader = spark.read.schema(text_schema).options(**CSV_READ).option("enforceSchema", str(not check_header).lower())
    raw = (reader.option("basePath", base_path) if base_path else reader).csv(path)
    cols = []
    for name, dtype in CRIME_FIELDS:
        c = F.col(name)
        if isinstance(dtype, T.TimestampType):
            c = F.try_to_timestamp(c, F.lit(time_format))
        elif isinstance(dtype, T.IntegerType):
            c = parse_whole_int(c)
        elif isinstance(dtype, T.FloatType):
            c = parse_float(c)
        cols.append(c.cast(dtype).alias(name))
    extra_cols = [F.col(f.name) for f in extra.fields] if extra else []
    typed = raw.select(*cols, *extra_cols)
    return typed.withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))


__all__ = ["read_incidents", "read_inferred_csv", "read_typed_csv"]
