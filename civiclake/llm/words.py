"""Words and bytes of a text, shared by the document operators.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return. `bytes.split()` splits on exactly these, and lower-casing bytes changes A-Z alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Number of words; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def values(column: pa.Array, at_a_time: int = 256) -> Iterator:
    """A column's values as Python objects, few of which exist at a time."""
    for at in range(0, len(column), at_a_time):
        yield from column.slice(at, at_a_time).to_pylist()


def as_bytes(texts: pa.Array) -> Iterator[bytes]:
    """UTF-8 bytes of each text, few of which exist at a time; a null text is empty."""
    for at in range(0, len(texts), 256):
        yield from (x or b"" for x in texts.slice(at, 256).cast(pa.large_binary()).to_pylist())


def char_count(data: bytes) -> int:
    """Code points of UTF-8 data."""
    return len(data.decode("utf-8", "replace")) if not data.isascii() else len(data)
