"""Text expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (Java regex, Unicode character classes).
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL.

    Spark's ``trim`` removes only the space character, so tabs and other
    white space need a pattern.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def city_from_place(place: Column) -> Column:
    """The city of a feed ``place`` text.

    NULL gives NULL.  Text holding a comma gives the text after its last comma,
    stripped of Unicode white space (a trailing comma gives '').  Text without a
    comma is returned unchanged and unstripped.
    """
    return F.when(
        place.contains(","), strip_unicode(F.substring_index(place, ",", -1))
    ).otherwise(place)
