"""Display labels for numbers: money in rupiah, counts and percentages.

Numbers are rounded half to even on their exact double value, as Java's
``DecimalFormat`` behind Spark's ``format_number`` does. A null number gives a
null label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENCY = "Rp "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed_label(x: Column | str, digits: int) -> Column:
    """``x`` with exactly ``digits`` decimals and no digit grouping ('1234.5')."""
    pattern = "0" if digits == 0 else "0." + "0" * digits
    # Adding 0.0 turns -0.0 into 0.0 so that zero never prints with a sign.
    return F.call_function("format_number", _col(x).cast("double") + F.lit(0.0), F.lit(pattern))


def grouped_label(x: Column | str, digits: int = 0) -> Column:
    """``x`` with comma thousands separators ('15,000')."""
    return F.format_number(_col(x), digits)


def money_label(x: Column | str, unit: float, digits: int, suffix: str, prefix: str = CURRENCY) -> Column:
    """``x / unit`` as money: 'Rp 1.25B', 'Rp 12.3M', 'Rp 350K'."""
    return F.concat(F.lit(prefix), fixed_label(_col(x) / F.lit(float(unit)), digits), F.lit(suffix))


def percent_label(x: Column | str, digits: int = 1, signed: bool = False) -> Column:
    """``x`` as a percentage with ``digits`` decimals ('16.7%').

    With ``signed`` a non-negative value gets a leading '+' ('+3.2%').
    """
    x = _col(x)
    body = F.concat(fixed_label(x, digits), F.lit("%"))
    if not signed:
        return body
    return F.concat(F.when(x >= 0, F.lit("+")).otherwise(F.lit("")), body)
