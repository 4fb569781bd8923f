"""Exact decimal helpers.

Percentages are computed by exact integral division of the scaled operands, so a
value such as 12.345 is always rounded half away from zero to 12.35 and never
suffers a second rounding of an already rounded quotient.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, divisor: Column, scale: int = 2) -> Column:
    """``numerator / divisor * 100`` rounded half away from zero to ``scale`` places.

    NULL when either side is NULL or the divisor is zero. For operands of scale at most
    six, ``(|n| * 200 * 10^scale + |d|) div (2 |d|)`` is the rounded magnitude in units
    of ``10^-scale``; ``div`` on decimals is exact.
    """
    n = numerator.cast("decimal(24,6)")
    d = divisor.cast("decimal(24,6)")
    doubled = F.lit(2 * 100 * 10**scale).cast("decimal(12,0)")
    magnitude = F.call_function(
        "div", F.abs(n) * doubled + F.abs(d), F.abs(d) * F.lit(2).cast("decimal(1,0)")
    )
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    unit = F.lit(Decimal(1).scaleb(-scale)).cast(f"decimal({scale + 1},{scale})")
    value = (signed.cast("decimal(20,0)") * unit).cast(f"decimal(20,{scale})")
    return F.when(n.isNotNull() & d.isNotNull() & (d != 0), value)


def round_to(x: Column, scale: int, precision: int = 20) -> Column:
    """Round a decimal half away from zero and narrow it to ``decimal(precision, scale)``."""
    return F.round(x, scale).cast(f"decimal({precision},{scale})")


def ratio(numerator: Column, divisor: Column) -> Column:
    """Double-precision quotient; NULL when the divisor is NULL or zero."""
    return F.try_divide(numerator.cast("double"), divisor.cast("double"))
