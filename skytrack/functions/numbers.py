"""Rounding and number formatting with Python's semantics, as JVM expressions.

Python rounds the exact binary value of a double, ties to even. Spark's
``bround`` rounds the shortest decimal text of the double instead. The two
agree except when that text is itself a tie (``0.15`` prints as a tie but is
stored slightly below it). ``py_round`` detects that case and settles it by
comparing the double's exact binary value with the printed tie in decimal
integer arithmetic.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)
_TWO_53 = float(2**53)


def _exponent(ax: Column) -> Column:
    """floor(log2(ax)) for positive ax, corrected for rounding of log2."""
    e0 = F.floor(F.log2(ax))
    m0 = ax * F.pow(F.lit(2.0), F.lit(52) - e0)
    return F.when(m0 >= _TWO_53, e0 + 1).when(m0 < _TWO_52, e0 - 1).otherwise(e0)


def py_round(c: Column, digits: int) -> Column:
    """Python's ``round(x, digits)`` for a double column; null stays null."""
    plain = F.bround(c, digits)
    if digits <= 0:
        return plain
    ax = F.abs(c)
    m = digits + 1
    # The shortest decimal text of |x| scaled so a printed tie ends in ...5 at the units digit.
    # Magnitudes from 1e15 up have no fraction left, so they never tie and skip the cast.
    shortest = F.when((ax > 0) & (ax < 1e15), ax).cast("decimal(38,18)")
    scaled = shortest * F.lit(10**m).cast("decimal(20,0)")
    k = F.floor(scaled)
    tie = (scaled == k) & (F.pmod(k, F.lit(10)) == 5)
    e = _exponent(ax)
    scale = F.lit(52) - e
    in_range = (scale >= 0) & (scale <= 120)
    # |x| = mantissa * 2^-scale exactly; the printed tie is k / 10^m. Compare in decimal integers.
    power = F.when(in_range, F.pow(F.lit(2.0), scale))
    mantissa = (ax * power).cast("long").cast("decimal(38,0)")
    lhs = mantissa * F.lit(10**m).cast("decimal(20,0)")
    # 2^scale as an exact decimal: two integer shifts of at most 62 bits each.
    one = F.lit(1).cast("long")
    low = F.call_function("shiftleft", one, F.least(scale, F.lit(62)).cast("int")).cast("decimal(38,0)")
    high = F.call_function("shiftleft", one, F.greatest(scale - 62, F.lit(0)).cast("int")).cast("decimal(38,0)")
    rhs = k.cast("decimal(38,0)") * low * high
    below = F.floor(k / 10)
    magnitude = F.when(lhs < rhs, below).when(lhs > rhs, below + 1)
    settled = F.signum(c) * magnitude.cast("double") / float(10**digits)
    return F.when(F.coalesce(tie & in_range & (lhs != rhs), F.lit(False)), settled).otherwise(plain)


def fixed(c: Column, digits: int) -> Column:
    """Python's ``f"{x:.{digits}f}"``; null gives null."""
    rounded = py_round(c, digits)
    text = F.format_string(f"%.{digits}f", rounded)
    # Python keeps the sign of a negative value that rounds to zero.
    return F.when((c < 0) & (rounded == 0), F.concat(F.lit("-"), text)).otherwise(text)


def grouped_int(c: Column) -> Column:
    """Python's ``f"{n:,}"`` for an integer column."""
    return F.format_string("%,d", c.cast("long"))
