"""Exact decimal arithmetic for money.

Ratios are rounded half away from zero on integers (unscaled cents), never through binary
floating point: round(10^k * n / d) = sign * ((2 * 10^k * |n| + |d|) div (2 * |d|)).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
WIDE = "decimal(38,0)"


def unscaled(amount: Column, scale: int = 2) -> Column:
    """Integer count of 10^-scale units of a decimal amount (cents for scale 2)."""
    return (amount * F.lit(10 ** scale)).cast(WIDE)


def _wide(value) -> Column:
    return (value if isinstance(value, Column) else F.lit(value)).cast(WIDE)


def int_div(a: Column, b: Column) -> Column:
    """Exact floor division of non-negative wide integers: (a - a mod b) / b."""
    a, b = _wide(a), _wide(b)
    return F.when(b != 0, ((a - a % b).cast(WIDE) / b).cast("long"))


def rounded_ratio_units(n: Column, d: Column, k: int) -> Column:
    """round(10^k * n / d) half away from zero, as a long; null when d is 0 or either side is null."""
    abs_n, abs_d = F.abs(_wide(n)), F.abs(_wide(d))
    numerator = (_wide(2 * 10 ** k) * abs_n + abs_d).cast(WIDE)
    quotient = int_div(numerator, (_wide(2) * abs_d).cast(WIDE))
    negative = (_wide(n) < 0) != (_wide(d) < 0)
    return F.when(_wide(d) == 0, F.lit(None).cast("long")).when(negative, -quotient).otherwise(quotient)


def ratio_to_decimal(n: Column, d: Column, scale: int, out: str) -> Column:
    """round(n / d, scale) as the decimal type ``out``, exact."""
    units = rounded_ratio_units(n, d, scale)
    return (units.cast(WIDE) / _wide(10 ** scale)).cast(out)


def ratio_to_double(n: Column, d: Column, scale: int) -> Column:
    """round(n / d, scale) as the double nearest to the exact rounded decimal."""
    units = rounded_ratio_units(n, d, scale)
    return (units.cast(WIDE) / _wide(10 ** scale)).cast("double")


def share_rounded(n: Column, d: Column, places: int = 4) -> Column:
    """Count ratio rounded half up to ``places`` decimals, as a double; 0 when d is 0."""
    return F.coalesce(ratio_to_double(n, d, places), F.lit(0.0))
