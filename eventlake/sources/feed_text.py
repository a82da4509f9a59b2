"""Reading landed CSV files kept as text lines (one row per line).

A file is the lines of one ``batch_id`` in ``line_no`` order.  Fields follow
CSV rules (comma separated, double-quoted fields may hold commas, a doubled
quote stands for one quote); a trailing carriage return is not part of the
line.  Parsing runs in the JVM with ``from_csv`` and the ``try_*`` casts, so
no row leaves for Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.text import strip_unicode
from eventlake.functions.time import occurred_at
from eventlake.operators.sizing import broadcast_if_small
from eventlake.schemas import CRIME_FIELDS, QUAKE_FIELDS

BOM = "\ufeff"

# Date-time layouts of the two feeds' text.
QUAKE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm[:ss[.SSSSSSSSS]]XXX"
CRIME_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"

# Landed files whose ids are broadcast when picking their lines.
FILE_BROADCAST_LIMIT = 1_000_000

QUAKE_NAMES = [n for n, _ in QUAKE_FIELDS]
CRIME_NAMES = [n for n, _ in CRIME_FIELDS]

# A decimal number, with or without an exponent; Java's float syntax would also take "2d" and "NaN".
_DECIMAL = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# A quoted stretch of a CSV line; a doubled quote inside a field ends one and starts the next.
_QUOTED = r'"[^"]*"'


def clean_line(line: Column) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(line, "\r$", "")


def field_count(line: Column) -> Column:
    """Number of CSV fields in a line: unquoted commas plus one."""
    bare = F.regexp_replace(line, _QUOTED, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def split_fields(line: Column, n: int, quoted_empty_is_text: bool = False) -> Column:
    """The first ``n`` CSV fields of a line as a struct ``_c0 .. _c{n-1}``.

    Missing fields and empty fields are NULL; fields beyond ``n`` are dropped.
    With ``quoted_empty_is_text`` a quoted empty field ("") is '' rather than
    NULL, as files landed by this library write ''.
    """
    schema = ", ".join(f"_c{i} STRING" for i in range(n))
    options = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "escape": '"', "mode": "PERMISSIVE"}
    if quoted_empty_is_text:
        options["nullValue"] = "\u0000"
    return F.from_csv(line, schema, options)


def _quake_name(field: Column) -> Column:
    return F.lower(strip_unicode(field))


def _crime_name(field: Column) -> Column:
    return F.regexp_replace(F.lower(strip_unicode(field)), "[ -]+", "_")


def header_matches(line: Column, names: Sequence[str], normalise) -> Column:
    """True when a header line (BOM removed) holds exactly ``names`` after ``normalise``.

    Header fields are names, so the line is split on commas and a field's
    surrounding quotes are dropped; the fields are compared as one array.
    """
    text = F.regexp_replace(clean_line(line), f"^{BOM}", "")
    parts = F.split(text, ",", -1)
    normed = F.transform(parts, lambda f: normalise(F.regexp_replace(f, r'^\s*"(.*)"\s*$', "$1")))
    expected = F.array(*[F.lit(name.lower()) for name in names])
    return (F.size(parts) == len(names)) & (normed == expected)


def quake_header_ok(line: Column) -> Column:
    return header_matches(line, QUAKE_NAMES, _quake_name)


def crime_header_ok(line: Column) -> Column:
    return header_matches(line, CRIME_NAMES, _crime_name)


def header_check(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """One row per file present in ``lines``: ``batch_id``, ``feed``, ``header_ok``.

    A file passes when its line 1 matches its own feed's column names; a file
    without a header or with the other feed's header fails.
    """
    files = lines.select("batch_id").distinct()
    firsts = lines.where(F.col("line_no") == 1).select("batch_id", F.col("line").alias("_header"))
    tagged = files.join(batches.select("batch_id", "feed"), "batch_id", "left").join(firsts, "batch_id", "left")
    ok = (
        F.when(F.col("feed") == "quake", quake_header_ok(F.col("_header")))
        .when(F.col("feed") == "crime", crime_header_ok(F.col("_header")))
        .otherwise(F.lit(False))
    )
    return tagged.select("batch_id", "feed", F.coalesce(ok, F.lit(False)).alias("header_ok"))


# --- typed values ---------------------------------------------------------------

def parse_float(field: Column) -> Column:
    return F.when(field.rlike(_DECIMAL), field.try_cast(T.FloatType()))


def parse_whole_int(field: Column) -> Column:
    """An integer written as a whole number; a zero fraction is allowed (998.0 gives 998)."""
    text = F.trim(field)
    whole = text.rlike(r"^[+-]?[0-9]+(\.0*)?$")
    return F.when(whole, F.regexp_replace(text, r"\.0*$", "").try_cast(T.IntegerType()))


def parse_quake_time(field: Column) -> Column:
    return F.try_to_timestamp(field, F.lit(QUAKE_TIME_FORMAT))


def parse_crime_time(field: Column) -> Column:
    return F.try_to_timestamp(field, F.lit(CRIME_TIME_FORMAT))


def _parser(dtype: T.DataType, time_parser):
    if isinstance(dtype, T.TimestampType):
        return time_parser
    if isinstance(dtype, T.FloatType):
        return parse_float
    if isinstance(dtype, T.IntegerType):
        return parse_whole_int
    return lambda f: f


def typed_columns(fields_col: Column, fields, time_parser) -> list[Column]:
    """The typed value of each field; unparsable values are NULL."""
    return [
        _parser(dtype, time_parser)(fields_col[f"_c{i}"]).cast(dtype).alias(name)
        for i, (name, dtype) in enumerate(fields)
    ]


def bad_value(fields_col: Column, fields, time_parser) -> Column:
    """True when some non-empty field does not parse as its column type."""
    checks = []
    for i, (name, dtype) in enumerate(fields):
        if isinstance(dtype, T.StringType):
            continue
        raw = fields_col[f"_c{i}"]
        parsed = _parser(dtype, time_parser)(raw)
        checks.append(raw.isNotNull() & (raw != "") & parsed.isNull())
    out = F.lit(False)
    for c in checks:
        out = out | c
    return out


FEEDS = {
    "quake": (QUAKE_FIELDS, parse_quake_time),
    "crime": (CRIME_FIELDS, parse_crime_time),
}


def data_lines(lines: DataFrame, checked: DataFrame, feed: str) -> DataFrame:
    """Non-empty lines after the header of the ``feed`` files whose header passed."""
    good = checked.where((F.col("feed") == feed) & F.col("header_ok")).select("batch_id")
    # One id per landed file: broadcast the passing ids when there are not too many.
    good = broadcast_if_small(good, good.count(), FILE_BROADCAST_LIMIT)
    return (
        lines.join(good, "batch_id", "left_semi")
        .where(F.col("line_no") > 1)
        .withColumn("line", clean_line(F.col("line")))
        .where(F.col("line") != "")
    )


def read_feed_text(lines: DataFrame, batches: DataFrame, feed: str) -> DataFrame:
    """Rows of the ``feed`` files whose header passes: batch_id, line_no, typed columns.

    Missing trailing fields are NULL, extra fields are dropped, empty or
    unparsable fields are NULL while the row is kept; strings stay exact.
    """
    fields, time_parser = FEEDS[feed]
    rows = data_lines(lines, header_check(lines, batches), feed)
    parsed = rows.select("batch_id", "line_no", split_fields(F.col("line"), len(fields)).alias("_f"))
    out = parsed.select("batch_id", "line_no", *typed_columns(F.col("_f"), fields, time_parser))
    if feed == "crime":
        out = out.withColumn("occurred_at", occurred_at(F.col("date_occ"), F.col("time_occ")))
    return out


def malformed_lines(lines: DataFrame, batches: DataFrame) -> DataFrame:
    """Data lines of header-passing files with a wrong field count or a bad value.

    Returns batch_id, line_no, reason ('too_few_fields', 'too_many_fields' or
    'bad_value') and the line text.
    """
    checked = header_check(lines, batches)
    parts = []
    for feed, (fields, time_parser) in FEEDS.items():
        rows = data_lines(lines, checked, feed).select(
            "batch_id", "line_no", "line",
            field_count(F.col("line")).alias("_n"),
            split_fields(F.col("line"), len(fields)).alias("_f"),
        )
        n = F.col("_n")
        reason = (
            F.when(n < len(fields), F.lit("too_few_fields"))
            .when(n > len(fields), F.lit("too_many_fields"))
            .when(bad_value(F.col("_f"), fields, time_parser), F.lit("bad_value"))
        )
        parts.append(rows.select("batch_id", "line_no", reason.alias("reason"), "line"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("reason").isNotNull())
