"""Word normalisation for keyword rules: lower case, accents dropped, symbols to spaces."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Precomposed Latin letters and their base letters (after lower-casing); other accents
# arrive decomposed and are removed as combining marks.
ACCENTED = "áàâäãåāéèêëēíìîïīóòôöõøōúùûüūñçýÿ"
BASE = "aaaaaaaeeeeeiiiiiooooooouuuuuncyy"


def _bare(c: Column) -> Column:
    """Lower case without accents."""
    return F.regexp_replace(F.translate(F.lower(c), ACCENTED, BASE), r"\p{M}+", "")


def normalise_text(c: Column) -> Column:
    """Lower-case, drop accents, turn every non-alphanumeric run into one space, trim."""
    return F.trim(F.regexp_replace(_bare(c), r"[^\p{L}\p{N}]+", " "))


def plain_name(c: Column | str) -> Column:
    """A name to compare by: lower case, no accents, single spaces, none at the ends; null for a blank one."""
    name = F.regexp_replace(_bare(F.col(c) if isinstance(c, str) else c), r"(?U)\s+", " ")
    return F.nullif(F.trim(name), F.lit(""))


def tokens(c: Column) -> Column:
    """Normalised words of a text; an empty text gives an empty array."""
    n = normalise_text(F.coalesce(c, F.lit("")))
    return F.when(n == "", F.array().cast("array<string>")).otherwise(F.split(n, " "))


def normalise_word(w: str) -> str:
    """The same normalisation for a keyword, in Python."""
    decomposed = unicodedata.normalize("NFD", w.lower())
    bare = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return " ".join("".join(ch if ch.isalnum() else " " for ch in bare).split())
