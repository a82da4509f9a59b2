"""Column expressions shared by the operators: text, time, codes and positions."""

from eventlake.functions.codes import age_band, sex_group
from eventlake.functions.text import city_from_place, strip_unicode
from eventlake.functions.time import occurred_at, valid_clock_time

__all__ = [
    "age_band",
    "city_from_place",
    "occurred_at",
    "sex_group",
    "strip_unicode",
    "valid_clock_time",
]
