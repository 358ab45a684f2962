"""Exact decimal arithmetic for money.

Spark's decimal division keeps as few as six fractional digits, so a mean
that lands near a half cent can round the wrong way. These helpers work on
unscaled integers instead: ``round(a / b, s)`` half up is
``sign(a b) * ((2 |a| 10^s + |b|) div (2 |b|))``, which is exact.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(18, 2)
WIDE_MONEY = DecimalType(38, 2)

# Inputs are assumed to carry at most this many fractional digits.
_IN_SCALE = 12


def _unscaled(c: Column) -> Column:
    """The value times 10^12 as an exact integer decimal."""
    return (c.cast(DecimalType(38, _IN_SCALE)) * F.lit(10**_IN_SCALE)).cast(DecimalType(38, 0))


def _scale_down(unscaled: Column, scale: int) -> Column:
    """Turn an integer count of 10^-scale units back into decimal(38, scale)."""
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(DecimalType(scale + 1, scale))
    return (unscaled.cast(DecimalType(38, 0)) * unit).cast(DecimalType(38, scale))


def ratio_half_up(num: Column, den: Column, scale: int = 2, factor: int = 1) -> Column:
    """``round(num * factor / den, scale)`` rounded half up, exactly.

    NULL when either side is NULL or ``den`` is zero. ``factor`` is a whole
    multiplier such as 100 for percentages.
    """
    a = _unscaled(num) * F.lit(factor * 10**scale)
    b = _unscaled(den)
    twice_b = (F.abs(b) * F.lit(2)).cast(DecimalType(38, 0))
    q = (F.abs(a) * F.lit(2) + F.abs(b)).cast(DecimalType(38, 0))
    # q - q % m is a multiple of m, so this division is exact.
    whole = ((q - q % twice_b) / twice_b).cast(DecimalType(38, 0))
    signed = F.when((a < 0) != (b < 0), -whole).otherwise(whole)
    return F.when(b != 0, _scale_down(signed, scale))


def mean_half_up(total: Column, count: Column, scale: int = 2) -> Column:
    """Mean from a sum and a count, rounded half up; NULL when the count is 0."""
    return ratio_half_up(total, count, scale)


def round_half_up(c: Column, scale: int = 2) -> Column:
    """Round a decimal half up to ``scale`` places as decimal(38, scale)."""
    return F.round(c.cast(DecimalType(38, _IN_SCALE)), scale).cast(DecimalType(38, scale))


def money(c: Column) -> Column:
    """A money value widened for sums and outputs: decimal(38,2)."""
    return c.cast(WIDE_MONEY)


def to_double(c: Column) -> Column:
    return c.cast("double")
