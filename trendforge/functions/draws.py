"""Seeded pseudo-random draws that depend only on (seed, salt, key).

``rand(seed)`` changes with partitioning; a hash of the row key does not, so
a synthetic column is the same however the table is split or re-run.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_32 = float(2**32)


def uniform_of_text(text: Column) -> Column:
    """A uniform draw in [0, 1): the first 8 hex digits of md5(text) over 2^32."""
    first_word = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
    return first_word.cast("double") / F.lit(_TWO_POW_32)


def hashed_uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from md5('seed:salt:key')."""
    return uniform_of_text(F.concat(F.lit(f"{seed}:{salt}:"), key.cast("string")))


def hashed_normal(seed: int, salt: str, key: Column, uniform=None) -> Column:
    """A standard normal draw by Box-Muller over two hashed uniforms (md5 unless ``uniform`` is given)."""
    draw = uniform or hashed_uniform
    u1 = draw(seed, f"{salt}:n1", key)
    u2 = draw(seed, f"{salt}:n2", key)
    return F.sqrt(F.lit(-2.0) * F.log(F.lit(1.0) - u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


_TWO_POW_53 = float(2**53)


def fast_uniform(seed: int, salt: str, key: Column) -> Column:
    """A uniform draw in [0, 1) from the top 53 bits of xxhash64(seed, salt, key).

    Several times cheaper than ``hashed_uniform`` and equally independent of
    partitioning; use it where no particular digest is required.
    """
    h = F.xxhash64(F.lit(seed), F.lit(salt), key.cast("string"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_function(hashing: str):
    """The uniform-draw function for a hashing choice: ``"md5"`` or ``"xxhash64"``."""
    if hashing == "md5":
        return hashed_uniform
    if hashing == "xxhash64":
        return fast_uniform
    raise ValueError(f"hashing must be 'md5' or 'xxhash64', not {hashing!r}")
