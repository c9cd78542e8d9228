"""Column expressions shared by the table operators."""

from civiclake.functions.numeric import ratio_half_away, ratio_half_even, mean_cents_half_away
from civiclake.functions.text import clean_text, clean_city_code, fit_length, pad_digits, strip_unicode
from civiclake.functions.time import add_business_days, parse_iso_instant, utc_day, days_between_fractional

__all__ = [
    "add_business_days",
    "clean_city_code",
    "clean_text",
    "days_between_fractional",
    "fit_length",
    "mean_cents_half_away",
    "pad_digits",
    "parse_iso_instant",
    "ratio_half_away",
    "ratio_half_even",
    "strip_unicode",
    "utc_day",
]
