"""Shaping helpers: ordered domains, densifying, shares and positions."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.calendar import day_position
from tallyspark.session import stage

# Everything that reports and panels group by, besides the weekday.
_SUM_KEYS = ("category", "channel", "customer_segment", "product_name", "year", "quarter", "month", "is_weekend")

# Row count up to which a dimension table is broadcast. Dimension rows here
# (catalog products, export file headers, slice KPIs) are under about 500
# bytes, so a broadcast stays under about 100 MB.
BROADCAST_MAX_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int | None = None) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows.

    ``max_rows`` defaults to ``BROADCAST_MAX_ROWS``. The count is a Spark job
    that stops after ``max_rows + 1`` rows; it is meant for dimension tables.
    A larger table is left to the planner, which shuffles both sides (and
    splits skewed partitions under adaptive execution).
    """
    limit = BROADCAST_MAX_ROWS if max_rows is None else max_rows
    if df.limit(limit + 1).count() <= limit:
        return F.broadcast(df)
    return df


def sales_sums(clean: DataFrame) -> DataFrame:
    """Clean sales summed by all that reports and panels group by, written once to the shared folder.

    The columns keep their names, so reports and panels take these rows in
    place of the sales, and several tables cost one pass over them. ``orders``
    counts the sales of a row, ``date`` is one of their dates, which share the
    weekday, and ``transaction_id`` is null for those without an id.
    """
    keys = [F.col(c) for c in _SUM_KEYS if c in clean.columns]
    keys += [day_position("date").alias("_weekday"), (F.col("revenue") < 0).alias("_negative")]
    if "transaction_id" in clean.columns:
        keys.append(F.when(F.col("transaction_id").isNotNull(), F.lit("")).alias("transaction_id"))
    sums = clean.groupBy(*keys).agg(F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders"), F.min("date").alias("date"))
    return stage(sums.drop("_weekday", "_negative"), "sales_sums")


def order_count(sales: DataFrame, where: Column | None = None) -> Column:
    """Aggregate that counts sales, one a row or as ``sales_sums`` counted them, optionally only some."""
    each = F.col("orders") if "orders" in sales.columns else F.lit(1)
    return F.coalesce(F.sum(each if where is None else F.when(where, each)), F.lit(0)).cast("bigint")


def mean_revenue(sales: DataFrame, where: Column | None = None) -> Column:
    """Aggregate for the average order value; null without sales."""
    revenue = F.col("revenue") if where is None else F.when(where, F.col("revenue"))
    return F.try_divide(F.sum(revenue), order_count(sales, where).cast("double"))


def ordered_domain(
    spark: SparkSession, name: str, values: Sequence[str], position: str = "position", start: int = 1
) -> DataFrame:
    """A small table of ``values`` with their 1-based (or ``start``-based) positions."""
    schema = T.StructType(
        [T.StructField(name, T.StringType(), False), T.StructField(position, T.IntegerType(), False)]
    )
    return spark.createDataFrame([(v, i + start) for i, v in enumerate(values)], schema)


def month_domain(spark: SparkSession) -> DataFrame:
    """Months 1 to 12 as ``month`` (int)."""
    return spark.range(1, 13).select(F.col("id").cast("int").alias("month"))


def weekday_domain(spark: SparkSession) -> DataFrame:
    """Weekdays 1 (Monday) to 7 (Sunday) as ``position`` (int)."""
    return spark.range(1, 8).select(F.col("id").cast("int").alias("position"))


def zero_if_null(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c, F.lit(0.0))


def positions(df: DataFrame, order: Sequence[Column], name: str = "position", partition: Sequence[str] = ()) -> DataFrame:
    """Add 1-based positions in ``order``, restarting per ``partition``.

    Meant for aggregated rows; without ``partition`` the numbering runs in a
    single task.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def share_pct(value: str, partition: Sequence[str] = ()) -> Column:
    """``100 * value / total of value`` within ``partition``; null when the total is 0.

    Meant for aggregated rows, like ``positions``.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return F.try_divide(F.lit(100.0) * F.col(value), F.sum(value).over(w))
