"""Time expressions: strict ISO-8601 parsing, UTC days, business-day arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time carrying Z or a numeric offset, optionally with fractional seconds.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"
# The same, with the zone optional (zone-less values are read as UTC).
ISO_ANY_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})?$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(c, require_zone: bool = True) -> Column:
    """Parse ISO-8601 text to a timestamp instant; null when blank or unparsable."""
    c = _col(c)
    if require_zone:
        return F.when(c.rlike(ISO_WITH_ZONE), F.try_to_timestamp(c))
    no_zone = ~c.rlike(r"(Z|[+-]\d{2}:?\d{2})$")
    return F.when(c.rlike(ISO_ANY_ZONE), F.try_to_timestamp(F.when(no_zone, F.concat(c, F.lit("+00:00"))).otherwise(c)))


def utc_day(c) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(c))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def days_between_fractional(later, earlier) -> Column:
    """(later - earlier) in days of 86,400 s, as a double."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MICROS_PER_DAY)


def hours_between(later, earlier) -> Column:
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(MICROS_PER_HOUR)


def add_business_days(ts, n) -> Column:
    """Move `ts` forward `n` Monday-to-Friday days, keeping the time of day; n <= 0 is the identity.

    Each step lands on the next weekday, so a weekend start first rolls to Monday's
    count. With w the UTC weekday (Monday 0), the calendar offset is
    n + 2 * ((min(w, 4) + n) div 5) - max(w - 4, 0).
    """
    ts = _col(ts)
    n = _col(n) if not isinstance(n, int) else F.lit(n)
    day = utc_day(ts)
    w = F.pmod(F.datediff(day, F.lit("1970-01-05").cast("date")), F.lit(7))  # 1970-01-05 was a Monday
    offset = n + F.lit(2) * F.floor((F.least(w, F.lit(4)) + n) / F.lit(5)) - F.greatest(w - F.lit(4), F.lit(0))
    moved = F.timestamp_micros(F.unix_micros(ts) + offset.cast("bigint") * F.lit(MICROS_PER_DAY))
    return F.when(n > 0, moved).otherwise(ts)
