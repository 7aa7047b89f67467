"""Small raw tables built by the tests, with the odd rows the rules care about."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyspark.schema import LOADED_RAW_SCHEMA

LOADED = dt.datetime(2024, 1, 1, 12, 0, 0)

# (seq, transaction_id, date, revenue, city, customer_segment)
EDGE = [
    (1, "T1", "2023-01-02", 100000.0, "Jakarta", "New"),
    (2, "T2", "2023-01-07", 200000.0, None, "Loyal"),
    (3, "T2", "2023-02-01", 900000.0, "Medan", "Loyal"),
    (4, "T3", "2023-03-01", -50000.0, None, "Regular"),
    (5, "T3", "2023-06-04", 300000.0, "Bali", "Regular"),
    (6, "T4", "2023-07-03", None, "Bali", "New"),
    (7, "T5", "2023-10-02", 0.0, "Jakarta", "New"),
    (8, "T6", "2023-12-29", 600000.0, "Jakarta", "New"),
    (9, "T7", "2023-12-30", 10000000.0, "Medan", "Loyal"),
]


def raw_row(
    seq: int,
    tid: str | None,
    date: str,
    revenue: float | None,
    city: str | None = "Jakarta",
    segment: str = "New",
    category: str | None = "Electronics",
    product: str = "Lumen Desk Lamp",
    channel: str = "Organic",
    quantity: int = 1,
    price: int = 310000,
    discount: float = 0.0,
    customer: str = "CUST00001",
) -> tuple:
    return (
        tid,
        dt.date.fromisoformat(date),
        customer,
        product,
        category,
        quantity,
        price,
        discount,
        revenue,
        city,
        segment,
        channel,
        seq,
        LOADED,
    )


def raw_frame(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOADED_RAW_SCHEMA)


def edge_frame(spark: SparkSession) -> DataFrame:
    """The nine-row table: duplicates, a return sharing an id, null revenue, zero and a high outlier."""
    return raw_frame(spark, [raw_row(seq, tid, d, rev, city, seg) for seq, tid, d, rev, city, seg in EDGE])
