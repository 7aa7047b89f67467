"""Declared schemas and ordered domains of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve business columns of a transaction line, in delivery order.
RAW_COLUMNS = [
    "transaction_id",
    "date",
    "customer_id",
    "product_name",
    "category",
    "quantity",
    "base_price",
    "discount_pct",
    "revenue",
    "city",
    "customer_segment",
    "channel",
]

# Calendar and margin columns that cleaning appends.
ENRICHED_COLUMNS = [
    "year",
    "month",
    "month_name",
    "quarter",
    "day_of_week",
    "is_weekend",
    "margin_est",
]

CLEAN_COLUMNS = RAW_COLUMNS + ENRICHED_COLUMNS

RAW_SCHEMA = T.StructType(
    [
        T.StructField("transaction_id", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("base_price", T.LongType()),
        T.StructField("discount_pct", T.DoubleType()),
        T.StructField("revenue", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("customer_segment", T.StringType()),
        T.StructField("channel", T.StringType()),
    ]
)

# The loader adds these two columns to every delivered line.
LOADED_RAW_SCHEMA = T.StructType(
    RAW_SCHEMA.fields
    + [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

# Typed rows of the clean table: the raw columns with quantity narrowed to
# 8 bits, plus the enrichment columns.
CLEAN_SCHEMA = T.StructType(
    [
        f if f.name != "quantity" else T.StructField("quantity", T.ByteType())
        for f in RAW_SCHEMA.fields
    ]
    + [
        T.StructField("year", T.IntegerType()),
        T.StructField("month", T.IntegerType()),
        T.StructField("month_name", T.StringType()),
        T.StructField("quarter", T.IntegerType()),
        T.StructField("day_of_week", T.StringType()),
        T.StructField("is_weekend", T.BooleanType()),
        T.StructField("margin_est", T.DoubleType()),
    ]
)

# Month abbreviations, January first.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Full and short weekday names, Monday first.
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
WEEKDAY_ABBR = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

# Customer segments in the order reports show them.
SEGMENTS = ["New", "Occasional", "Regular", "Loyal"]

# The catch-all value of a dashboard filter.
ALL = "All"

# Quarter filter values, as the dashboard sends them.
QUARTER_VALUES = ["1", "2", "3", "4"]
