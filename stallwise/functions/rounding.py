"""Rounding that matches Python's ``round`` on doubles, inside the JVM.

Python rounds half to even on the exact binary value, so ``round(6.35, 1)`` is
6.3 (6.35 is stored as 6.3499999...).  Spark's ``bround`` rounds the shortest
decimal text of the double instead and gives 6.4.  ``py_round`` scales with an
error-free product (Dekker/Veltkamp): ``x * 10**d == p + e`` exactly, so a tie
in ``p`` is broken by the sign of ``e`` and the result is the exact one.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from stallwise.functions.lambdas import let

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves


def _split_const(a: float) -> tuple[float, float]:
    t = _SPLITTER * a
    hi = t - (t - a)
    return hi, a - hi


def py_round(c: Column, digits: int, bind: bool = False) -> Column:
    """Round a double half to even on its exact value, like Python's ``round``.

    Inside a lambda pass ``bind=True`` so the input is evaluated only once.
    """
    if bind:
        return let(c.cast("double"), lambda v: py_round(v, digits))
    a = c.cast("double")
    if digits == 0:
        return F.bround(a, 0)
    s = float(10 ** digits)
    s_hi, s_lo = _split_const(s)
    p = a * F.lit(s)
    t = a * F.lit(_SPLITTER)
    a_hi = t - (t - a)
    a_lo = a - a_hi
    err = ((a_hi * F.lit(s_hi) - p) + a_hi * F.lit(s_lo) + a_lo * F.lit(s_hi)) + a_lo * F.lit(s_lo)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    k = (F.when(tie & (err > 0), fl + 1.0)
         .when(tie & (err < 0), fl)
         .otherwise(F.bround(p, 0)))
    return k / F.lit(s)


def round_int(c: Column) -> Column:
    """Round half to even to a whole number, as a bigint."""
    return F.bround(c.cast("double"), 0).cast("bigint")
