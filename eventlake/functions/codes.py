"""Victim code expressions used by the demographic charts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlake.functions.text import strip_unicode


def sex_group(vict_sex: Column) -> Column:
    """The recorded sex code, case kept; NULL, '' and blank text become 'unknown'."""
    return F.when(
        vict_sex.isNull() | (strip_unicode(vict_sex) == ""), F.lit("unknown")
    ).otherwise(vict_sex)


def age_band(vict_age: Column) -> Column:
    """Age band of a victim: 'unknown' for NULL or below 1, then 1-17 ... 100+."""
    return (
        F.when(vict_age.isNull() | (vict_age < 1), F.lit("unknown"))
        .when(vict_age <= 17, F.lit("1-17"))
        .when(vict_age <= 34, F.lit("18-34"))
        .when(vict_age <= 54, F.lit("35-54"))
        .when(vict_age <= 99, F.lit("55-99"))
        .otherwise(F.lit("100+"))
    )
