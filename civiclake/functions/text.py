"""Text clean-up expressions: Unicode trimming, fallbacks, code padding, truncation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's UNICODE_CHARACTER_CLASS makes \s match every Unicode white-space character
# (tabs, no-break spaces, ideographic spaces), which plain trim() leaves in place.
_EDGE_SPACE = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def clean_text(c, fallback: str = "unknown") -> Column:
    """Trimmed text, or `fallback` when the value is null or blank. Case is kept."""
    stripped = strip_unicode(c)
    return F.coalesce(F.nullif(stripped, F.lit("")), F.lit(fallback))


def pad_digits(c, width: int) -> Column:
    """Left-pad an all-digit value with zeros to `width`; never cuts longer values."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$") & (F.length(c) < width), F.lpad(c, width, "0")).otherwise(c)


def clean_city_code(c) -> Column:
    """City code for gold grains: blank gives '00000'; trimmed; cut to 5; short digit codes zero-padded."""
    stripped = strip_unicode(c)
    cut = F.substring(stripped, 1, 5)
    return F.when(stripped.isNull() | (stripped == ""), F.lit("00000")).otherwise(pad_digits(cut, 5))


def fit_length(c, n: int) -> Column:
    """Null-preserving truncation to `n` characters."""
    return F.substring(_col(c), 1, n)


def blank_to_null(c) -> Column:
    """Null when the value is null or blank after Unicode trimming, else the trimmed value."""
    return F.nullif(strip_unicode(c), F.lit(""))
