"""Exact decimal helpers: shifting by powers of ten without float or rounding.

Spark's decimal division rounds its result to a fixed scale, so a truncation
written as ``floor(x / 10^d)`` can round 1.999... up to 2. These helpers work on
the decimal text instead, which is exact for any non-negative integral value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _lit(d: Column | int) -> Column:
    return F.lit(d) if isinstance(d, int) else d


def drop_digits(x: Column, digits: Column | int) -> Column:
    """``floor(x / 10^digits)`` for a non-negative integral decimal, as decimal(38,0)."""
    d = _lit(digits)
    s = x.cast("decimal(38,0)").cast("string")
    n = F.length(s)
    return F.when(n <= d, F.lit(0).cast("decimal(38,0)")).otherwise(
        F.left(s, n - d).cast("decimal(38,0)")
    )


def shift_point(x: Column, digits: Column | int, scale: int = 18) -> Column:
    """``x / 10^digits`` exactly, for a non-negative integral decimal (digits <= scale)."""
    d = _lit(digits)
    t = x.cast("decimal(38,0)").cast("string")
    padded = F.lpad(t, F.greatest(F.length(t), d + 1), "0")
    int_part = F.left(padded, F.length(padded) - d)
    frac = F.right(padded, d)
    text = F.when(d == 0, t).otherwise(F.concat(int_part, F.lit("."), frac))
    return text.cast(f"decimal(38,{scale})")
