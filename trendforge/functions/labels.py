"""Short display labels for large counts (1.2M, 3.4K)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EXACT = "decimal(38,0)"


def _tenths(value: Column, unit: int) -> Column:
    """value / unit in tenths, rounded half away from zero, as an exact integer."""
    v = value.cast(_EXACT)
    den = F.lit(2 * unit).cast(_EXACT)
    magnitude = F.call_function("div", F.abs(v) * F.lit(20).cast(_EXACT) + F.lit(unit).cast(_EXACT), den)
    return F.when(v < 0, -magnitude).otherwise(magnitude).cast("bigint")


def _one_decimal(tenths: Column, suffix: str) -> Column:
    sign = F.when(tenths < 0, F.lit("-")).otherwise(F.lit(""))
    whole = F.call_function("div", F.abs(tenths), F.lit(10).cast("bigint"))
    return F.concat(
        sign,
        whole.cast("string"),
        F.lit("."),
        F.pmod(F.abs(tenths), F.lit(10)).cast("string"),
        F.lit(suffix),
    )


def compact_number(value: Column) -> Column:
    """Label a count: >= 1e6 as ``x.yM``, >= 1e3 as ``x.yK``, else the plain integer.

    The unit is picked before rounding, so 999,999 is ``1000.0K``. Null stays null.
    """
    return (
        F.when(value.isNull(), F.lit(None).cast("string"))
        .when(value >= F.lit(1_000_000), _one_decimal(_tenths(value, 1_000_000), "M"))
        .when(value >= F.lit(1_000), _one_decimal(_tenths(value, 1_000), "K"))
        .otherwise(value.cast("bigint").cast("string"))
    )
