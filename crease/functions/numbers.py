"""Exact rate arithmetic.

Rates are reported to two places, rounded half up from the exact quotient of two
integers. Rounding a double quotient is not exact (23/40 is 0.575 exactly but
0.57499... as a double), so the rounding happens in integer arithmetic and only the
final value becomes a double.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _floor_div(a: Column, b: Column) -> Column:
    """Exact integer division of non-negative longs: the remainder is removed first, so
    the division itself is exact."""
    return ((a - a % b) / b).cast("long")


def ratio_half_up(numerator, denominator, places: int = 2, scale: int = 1) -> Column:
    """``round(scale * numerator / denominator, places)``, halves away from zero,
    exact for integer inputs. NULL when the denominator is 0, negative or NULL; callers
    that report 0 instead wrap it in ``F.when``."""
    n = _as_col(numerator).cast("long") * F.lit(scale).cast("long")
    d = _as_col(denominator).cast("long")
    unit = 10 ** places
    # round(|n|/d * unit) half up == floor((2*unit*|n| + d) / (2*d))
    q = _floor_div(F.abs(n) * F.lit(2 * unit) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    return F.when(d > 0, signed.cast("double") / F.lit(float(unit)))


def overs_notation(balls) -> Column:
    """Completed six-ball overs, then the balls of the next one after the point:
    20 balls is 3.2. It is a notation, not a number to add up."""
    b = _as_col(balls).cast("long")
    return ((_floor_div(b, F.lit(6)) * 10 + b % 6).cast("double") / F.lit(10.0))
