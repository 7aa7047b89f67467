"""The line revenue formula: list price, quantity, discount and season."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seasonal_factor(month: Column | str, amplitude: float = 0.4, peak_shift: int = 3) -> Column:
    """``1 + amplitude * sin((month - peak_shift) * pi / 6)``.

    With the defaults the factor is 1.4 in June and 0.6 in December.
    """
    angle = (_col(month) - F.lit(peak_shift)) * F.lit(math.pi) / F.lit(6)
    return F.lit(1.0) + F.lit(amplitude) * F.sin(angle)


def line_revenue(
    base_price: Column | str,
    quantity: Column | str,
    discount_pct: Column | str,
    factor: Column,
    unit: float = 1000.0,
) -> Column:
    """``price * quantity * (1 - discount) * factor``, rounded to a multiple of ``unit``.

    Evaluated in double precision from left to right; the rounding goes half
    to even on the exact double value (``rint``).
    """
    amount = _col(base_price).cast("double") * _col(quantity) * (F.lit(1.0) - _col(discount_pct)) * factor
    return F.lit(unit) * F.rint(amount / F.lit(unit))
