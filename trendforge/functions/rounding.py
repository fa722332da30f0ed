"""Half-away-from-zero rounding.

``round_ratio`` rounds the exact quotient of two integer columns, so a mean
or a percentage is never nudged across a half by binary floating point. It
works in ``decimal(38, 0)``, whose integral division (``div``) is exact, and
casts the rounded result back to double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def round_ratio(numerator: Column, denominator: Column, scale: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``scale`` decimals.

    Both inputs are integral. A null or zero denominator gives null.
    """
    num = numerator.cast(_EXACT)
    den = denominator.cast(_EXACT)
    factor = F.lit(10**scale).cast(_EXACT)
    two = F.lit(2).cast(_EXACT)
    # floor((2|n|·10^s + |d|) / (2|d|)) is |n/d|·10^s rounded half up.
    steps = F.call_function("div", F.abs(num) * factor * two + F.abs(den), two * F.abs(den))
    signed = F.when((num < 0) != (den < 0), -steps).otherwise(steps)
    # Divide in decimal, then convert once: the double is the one nearest the
    # exact rounded value even where it no longer fits in 53 bits.
    value = (signed.cast(_EXACT) / factor).cast("double")
    return F.when(den.isNotNull() & (den != 0), value)


def round_half_up(value: Column, scale: int) -> Column:
    """A double rounded half away from zero to ``scale`` decimals (Spark's ``round``)."""
    return F.round(value, scale)
