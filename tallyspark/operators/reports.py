"""Sales report tables and insight ratios over the clean table.

Reports are strict where the report needs every member of a domain (the
segment summary fails on a missing segment) and leave empty cells null.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import day_position, month_label
from tallyspark.functions.labels import percent_label
from tallyspark.operators.shaping import mean_revenue, order_count, ordered_domain, positions, sales_sums
from tallyspark.schema import MONTHS, SEGMENTS, WEEKDAYS


def monthly_revenue(clean: DataFrame, year: int = 2023) -> DataFrame:
    """Revenue per month of ``year``, for months that have rows."""
    monthly = (
        clean.where(F.col("year") == F.lit(year))
        .groupBy("year", "month")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return monthly.select(
        F.col("year").cast("int"), F.col("month").cast("int"), month_label("month").alias("month_name"), "revenue"
    )


def monthly_revenue_yoy(clean: DataFrame, year: int = 2024) -> DataFrame:
    """Revenue per month of ``year`` beside the year before, with growth in percent.

    Twelve rows; a month without rows in a year has null revenue there, and
    growth is null unless both years have revenue and the earlier is not 0.
    """
    per = (
        clean.where(F.col("year").isin(year, year - 1))
        .groupBy("month")
        .agg(
            F.sum(F.when(F.col("year") == F.lit(year), F.col("revenue"))).alias("revenue"),
            F.sum(F.when(F.col("year") == F.lit(year - 1), F.col("revenue"))).alias("prior_revenue"),
        )
    )
    months = clean.sparkSession.range(1, 13).select(F.col("id").cast("int").alias("month"))
    return months.join(per, "month", "left").select(
        "month",
        month_label("month").alias("month_name"),
        "revenue",
        "prior_revenue",
        (F.lit(100.0) * (F.try_divide(F.col("revenue"), F.col("prior_revenue")) - F.lit(1.0))).alias("growth_pct"),
    )


def monthly_revenue_all_years(clean: DataFrame) -> DataFrame:
    """Revenue and row count per (year, month), every year included."""
    return clean.groupBy("year", "month").agg(
        F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("orders")
    )


def peak_month(clean: DataFrame, year: int = 2023) -> DataFrame:
    """The month of ``year`` with the most revenue; the earliest wins a tie."""
    return monthly_revenue(clean, year).orderBy(F.desc("revenue"), F.asc("month")).limit(1)


def category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue per non-null category, position 1 the smallest (ties by name)."""
    per = clean.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("revenue").alias("revenue"))
    return positions(per, [F.asc("revenue"), F.asc("category")])


def segment_summary(clean: DataFrame, segments: Sequence[str] = tuple(SEGMENTS)) -> DataFrame:
    """Orders, revenue and AOV for each of ``segments`` in order.

    ``orders`` counts rows with a transaction id. Running it fails when a
    segment has no rows.
    """
    spark = clean.sparkSession
    per = clean.groupBy("customer_segment").agg(
        order_count(clean, F.col("transaction_id").isNotNull()).alias("orders"),
        F.sum("revenue").alias("revenue"),
        mean_revenue(clean).alias("aov"),
        F.count(F.lit(1)).alias("_rows"),
    )
    domain = ordered_domain(spark, "customer_segment", list(segments))
    joined = domain.join(per, "customer_segment", "left")
    missing = F.raise_error(F.concat(F.lit("segment has no rows: "), F.col("customer_segment")))
    # In a filter the check runs whichever columns a caller selects.
    complete = F.when(F.col("_rows").isNull(), missing.cast("boolean")).otherwise(F.lit(True))
    return joined.where(complete).select("customer_segment", "position", "orders", "revenue", "aov")


def _month_cells(value: Column, scale: float) -> list[Column]:
    return [
        (F.sum(F.when(F.col("month") == F.lit(i + 1), value)) / F.lit(scale)).alias(name)
        for i, name in enumerate(MONTHS)
    ]


def weekday_month_pivot(clean: DataFrame, scale: float = 1_000_000.0) -> DataFrame:
    """Revenue in millions, Monday to Sunday by Jan to Dec; empty cells null.

    The pivot is a conditional sum per month, which needs no extra job to find
    the pivot values.
    """
    spark = clean.sparkSession
    grid = clean.groupBy(day_position("date").alias("position")).agg(*_month_cells(F.col("revenue"), scale))
    domain = ordered_domain(spark, "day_of_week", WEEKDAYS)
    return domain.join(grid, "position", "left").select("day_of_week", "position", *MONTHS)


def top_products(clean: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` product names with the most revenue across categories; rank 1 the largest."""
    per = clean.groupBy("product_name").agg(F.sum("revenue").alias("revenue"))
    top = per.orderBy(F.desc("revenue"), F.asc("product_name")).limit(k)
    ranked = positions(top, [F.desc("revenue"), F.asc("product_name")], name="rank")
    return ranked.select("rank", "product_name", "revenue")


def _share(mask: Column) -> Column:
    part = F.sum(F.when(mask, F.col("revenue")).otherwise(F.lit(0.0)))
    return F.try_divide(F.lit(100.0) * part, F.sum("revenue"))


def segment_share_expr(segment: str = "Loyal") -> Column:
    """100 * revenue of ``segment`` / all revenue; null when empty or the total is 0."""
    return _share(F.col("customer_segment") == F.lit(segment))


def quarter_share_expr(quarter: int = 4) -> Column:
    """100 * revenue of ``quarter`` (any year) / all revenue."""
    return _share(F.col("quarter") == F.lit(quarter))


def segment_share(clean: DataFrame, segment: str = "Loyal") -> DataFrame:
    return clean.agg(segment_share_expr(segment).alias("share_pct"))


def quarter_share(clean: DataFrame, quarter: int = 4) -> DataFrame:
    return clean.agg(quarter_share_expr(quarter).alias("share_pct"))


def weekend_lift(clean: DataFrame) -> DataFrame:
    """Weekend AOV, weekday AOV and ``100 * (weekend / weekday - 1)``, in one pass."""
    weekend, weekday = mean_revenue(clean, F.col("is_weekend")), mean_revenue(clean, ~F.col("is_weekend"))
    return clean.agg(weekend.alias("weekend_aov"), weekday.alias("weekday_aov")).select(
        "weekend_aov",
        "weekday_aov",
        (F.lit(100.0) * (F.try_divide(F.col("weekend_aov"), F.col("weekday_aov")) - F.lit(1.0))).alias("lift_pct"),
    )


def insights(clean: DataFrame, segment: str = "Loyal", quarter: int = 4) -> DataFrame:
    """The three insight ratios and their labels, in a single aggregate pass."""
    weekend, weekday = mean_revenue(clean, F.col("is_weekend")), mean_revenue(clean, ~F.col("is_weekend"))
    row = clean.agg(
        segment_share_expr(segment).alias("loyal_share_pct"),
        (F.lit(100.0) * (F.try_divide(weekend, weekday) - F.lit(1.0))).alias("weekend_lift_pct"),
        quarter_share_expr(quarter).alias("q4_share_pct"),
    )
    return row.select(
        "loyal_share_pct",
        "weekend_lift_pct",
        "q4_share_pct",
        percent_label("loyal_share_pct").alias("loyal_share_label"),
        percent_label("weekend_lift_pct", signed=True).alias("weekend_lift_label"),
        percent_label("q4_share_pct").alias("q4_share_label"),
    )


def report_tables(
    clean: DataFrame, year: int = 2023, k: int = 10, segments: Sequence[str] = tuple(SEGMENTS)
) -> dict[str, DataFrame]:
    """The five report tables and the insights row from a single pass over ``clean``."""
    sums = sales_sums(clean)
    return {
        "monthly_revenue": monthly_revenue(sums, year),
        "category_revenue": category_revenue(sums),
        "segment_summary": segment_summary(sums, segments),
        "weekday_month_pivot": weekday_month_pivot(sums),
        "top_products": top_products(sums, k),
        "insights": insights(sums),
    }
