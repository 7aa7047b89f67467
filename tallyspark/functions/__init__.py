"""Column expressions used across the operators."""

from tallyspark.functions.calendar import (
    calendar_columns,
    day_abbr,
    day_name,
    day_position,
    is_weekend,
    month_label,
)
from tallyspark.functions.hashing import keyed_uniform, weighted_pick
from tallyspark.functions.labels import fixed_label, grouped_label, money_label, percent_label
from tallyspark.functions.pricing import line_revenue, seasonal_factor
from tallyspark.functions.text import iso_date, padded_id

__all__ = [
    "calendar_columns",
    "day_abbr",
    "day_name",
    "day_position",
    "fixed_label",
    "grouped_label",
    "is_weekend",
    "iso_date",
    "keyed_uniform",
    "line_revenue",
    "money_label",
    "padded_id",
    "month_label",
    "percent_label",
    "seasonal_factor",
    "weighted_pick",
]
