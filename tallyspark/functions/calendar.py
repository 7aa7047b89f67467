"""Calendar parts of a date, as cleaning appends them and panels group by them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.schema import MONTHS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_label(month: Column | str) -> Column:
    """Month number 1 to 12 to its abbreviation, 'Jan' to 'Dec'."""
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS]), _col(month).cast("int"))


def day_name(d: Column | str) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(_col(d), "EEEE")


def day_abbr(d: Column | str) -> Column:
    """Three-letter English weekday name, 'Mon' to 'Sun'."""
    return F.date_format(_col(d), "EEE")


def day_position(d: Column | str) -> Column:
    """Weekday as 1 (Monday) to 7 (Sunday)."""
    return F.weekday(_col(d)) + F.lit(1)


def is_weekend(d: Column | str) -> Column:
    """True on Saturday and Sunday, false otherwise and for a missing date."""
    return F.coalesce(F.weekday(_col(d)) >= 5, F.lit(False))


def calendar_columns(d: Column | str = "date") -> dict[str, Column]:
    """The six calendar columns cleaning appends, keyed by their names."""
    d = _col(d)
    return {
        "year": F.year(d),
        "month": F.month(d),
        "month_name": F.date_format(d, "MMM"),
        "quarter": F.quarter(d),
        "day_of_week": day_name(d),
        "is_weekend": is_weekend(d),
    }
