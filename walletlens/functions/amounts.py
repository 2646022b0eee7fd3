"""Exact 256-bit amount arithmetic on Spark columns.

Token amounts and NFT ids are unsigned 256-bit integers stored as decimal text
(up to 78 digits). Spark decimals stop at 38 digits, so a signed sum of such
values is kept as three ``DecimalType(38,0)`` limbs of 26 digits each::

    value = hi * 10^52 + mid * 10^26 + lo

Each limb of one value is below 10^26, so a group can sum up to 10^12 legs
before a limb overflows 38 digits. After the sum, one carry pass puts ``mid``
and ``lo`` back into ``[0, 10^26)`` and the result is printed as decimal text.
All of it is built-in expressions, so it stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

LIMB_DIGITS = 26
WIDTH = 3 * LIMB_DIGITS  # 78 digits hold any unsigned 256-bit value
LIMB = DecimalType(38, 0)
_BASE = 10**LIMB_DIGITS


def _base() -> Column:
    return F.lit(str(_BASE)).cast(LIMB)


def limbs(text: Column, sign: int | Column = 1) -> tuple[Column, Column, Column]:
    """Split unsigned decimal text into (hi, mid, lo) limbs, times ``sign``."""
    padded = F.lpad(text, WIDTH, "0")
    parts = []
    for i in range(3):
        part = F.substring(padded, 1 + i * LIMB_DIGITS, LIMB_DIGITS).cast(LIMB)
        if isinstance(sign, int):
            parts.append(part if sign == 1 else -part)
        else:
            parts.append(part * sign.cast(LIMB))
    return parts[0], parts[1], parts[2]


def _carry(hi: Column, mid: Column, lo: Column) -> tuple[Column, Column, Column]:
    base = _base()
    lo_n = F.pmod(lo, base)
    mid_c = mid + ((lo - lo_n) / base).cast(LIMB)
    mid_n = F.pmod(mid_c, base)
    hi_n = hi + ((mid_c - mid_n) / base).cast(LIMB)
    return hi_n, mid_n, lo_n


def _digits(hi: Column, mid: Column, lo: Column) -> Column:
    """Text of a non-negative normalised limb triple, without leading zeros."""
    raw = F.concat(
        hi.cast("string"),
        F.lpad(mid.cast("string"), LIMB_DIGITS, "0"),
        F.lpad(lo.cast("string"), LIMB_DIGITS, "0"),
    )
    stripped = F.regexp_replace(raw, r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def normalized(hi: Column, mid: Column, lo: Column) -> tuple[Column, Column, Column]:
    """Carry summed limbs so that mid and lo lie in [0, 10^26)."""
    return _carry(hi, mid, lo)


def to_text(hi: Column, mid: Column, lo: Column) -> Column:
    """Signed decimal text of summed limbs: '-' for negatives, '0' for zero."""
    h, m, lo_ = _carry(hi, mid, lo)
    nh, nm, nl = _carry(-hi, -mid, -lo)
    return F.when(h < 0, F.concat(F.lit("-"), _digits(nh, nm, nl))).otherwise(_digits(h, m, lo_))


def sign_of(hi: Column, mid: Column, lo: Column) -> Column:
    """-1, 0 or 1 for summed limbs."""
    h, m, lo_ = _carry(hi, mid, lo)
    return (
        F.when(h < 0, F.lit(-1))
        .when((h > 0) | (m > 0) | (lo_ > 0), F.lit(1))
        .otherwise(F.lit(0))
    )


def signed_sum_columns(prefix: str = "_l") -> list[Column]:
    """Aggregate expressions summing the limb columns ``{prefix}0..2``."""
    return [F.sum(f"{prefix}{i}").alias(f"{prefix}{i}") for i in range(3)]


def with_limbs(df, text_col: str, sign_col: str | None = None, prefix: str = "_l"):
    """Add limb columns for ``text_col``, optionally multiplied by ``sign_col``."""
    sign = F.col(sign_col) if sign_col else 1
    parts = limbs(F.col(text_col), sign)
    return df.withColumns({f"{prefix}{i}": parts[i] for i in range(3)})


def limb_cols(prefix: str = "_l") -> tuple[Column, Column, Column]:
    return F.col(f"{prefix}0"), F.col(f"{prefix}1"), F.col(f"{prefix}2")


def canonical_u256(text: Column) -> Column:
    """Decimal text without leading zeros ('0' stays '0')."""
    stripped = F.regexp_replace(text, r"^0+", "")
    return F.when(stripped == "", F.lit("0")).otherwise(stripped)


def hex_to_decimal_text(hex_digits: Column) -> Column:
    """Unsigned big-endian hex (up to 64 digits, no 0x) as decimal text.

    The hex is cut into eight 32-bit words w_0..w_7, so value = sum w_i * 2^(32*(7-i)).
    Each power of two is written in base-10^26 limbs, and each limb of the value is
    the linear combination sum w_i * limb_j(2^(32*(7-i))), which stays below 38
    digits. One carry pass then normalises the limbs. Exact for all 256-bit values.
    """
    padded = F.lpad(F.lower(hex_digits), 64, "0")
    acc = [F.lit(0).cast(LIMB), F.lit(0).cast(LIMB), F.lit(0).cast(LIMB)]
    for i in range(8):
        word = F.conv(F.substring(padded, 1 + 8 * i, 8), 16, 10).cast(LIMB)
        power = 2 ** (32 * (7 - i))
        for j in range(3):  # j = 0 is hi
            digit = (power // _BASE ** (2 - j)) % _BASE
            if digit:
                acc[j] = acc[j] + word * F.lit(str(digit)).cast(LIMB)
    return _digits(*_carry(acc[0], acc[1], acc[2]))
