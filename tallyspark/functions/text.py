"""Text forms of ids and dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def padded_id(prefix: str, n: Column | str, width: int = 5) -> Column:
    """``prefix`` and ``n`` zero-padded to ``width`` digits or more ('TXN00001', 'CUST1203456789')."""
    return F.format_string(f"{prefix}%0{width}d", _col(n).cast("bigint"))


def iso_date(d: Column | str) -> Column:
    """A date as 'yyyy-MM-dd' text."""
    return F.date_format(_col(d), "yyyy-MM-dd")
