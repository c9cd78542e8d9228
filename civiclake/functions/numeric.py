"""Exact rounding of ratios.

KPI percentages are rounded from the exact integer ratio, never from a float, so
that results do not depend on summation order or on binary representation. Gold
tables round half to even; dashboard views round half away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WIDE = "decimal(38,0)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else (c if isinstance(c, Column) else F.lit(c))


def _rounded_units(num: Column, den: Column, scale: int, half_even: bool, wide: bool) -> Column:
    """round(num / den * 10**scale) as an exact integer; den must be positive.

    Uses 64-bit integers unless `wide` asks for 38-digit decimals (large sums of microseconds).
    """
    typ = _WIDE if wide else "bigint"
    n = num.cast(typ) * F.lit(10**scale).cast(typ)
    d = den.cast(typ)
    a = F.abs(n)
    r = F.pmod(a, d).cast(typ)
    q = ((a - r) / d).cast(typ)
    twice = r * 2
    if half_even:
        up = (twice > d) | ((twice == d) & (F.pmod(q, F.lit(2)) == 1))
    else:
        up = twice >= d
    mag = q + F.when(up, 1).otherwise(0)
    return F.when(n < 0, -mag).otherwise(mag)


def ratio_half_even(num, den, scale: int = 2, wide: bool = False) -> Column:
    """num / den rounded half to even at `scale` decimals; null when den is 0 or null."""
    num, den = _col(num), _col(den)
    units = _rounded_units(num, den, scale, True, wide)
    return F.when(den > 0, (units / F.lit(10**scale)).cast("double"))


def ratio_half_away(num, den, scale: int = 2, wide: bool = False) -> Column:
    """num / den rounded half away from zero at `scale` decimals; null when den is 0 or null."""
    num, den = _col(num), _col(den)
    units = _rounded_units(num, den, scale, False, wide)
    return F.when(den > 0, (units / F.lit(10**scale)).cast("double"))


def to_cents(c) -> Column:
    """A two-decimal double as an exact integer count of hundredths."""
    return F.round(_col(c).cast("decimal(38,2)") * 100).cast("bigint")


def mean_cents_half_away(sum_cents, count) -> Column:
    """Mean of two-decimal values given their summed hundredths, half away from zero to 2 decimals."""
    return ratio_half_away(_col(sum_cents), _col(count), 0) / 100
