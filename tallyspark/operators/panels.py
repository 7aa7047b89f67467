"""Dashboard panels for one filter choice, and the filter option lists.

A slice is the clean table filtered by category, channel and quarter, each
filter switched off by 'All'. Panels are lenient: they fill zeros where a
month, segment or grid cell has no rows, and an empty slice is not an error.
The slice must be taken from the finished clean table, never before dedup or
the trim, which depend on every row.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.calendar import day_position, month_label
from tallyspark.functions.labels import grouped_label, money_label, percent_label
from tallyspark.operators.shaping import (
    mean_revenue,
    month_domain,
    order_count,
    ordered_domain,
    positions,
    sales_sums,
    share_pct,
    zero_if_null,
)
from tallyspark.schema import ALL, MONTHS, QUARTER_VALUES, SEGMENTS, WEEKDAY_ABBR
from tallyspark.session import stage


def quarter_number(value) -> int | None:
    """The quarter a filter value names ('1' to '4' or 1 to 4), else None."""
    text = str(value).strip() if value is not None else ""
    return int(text) if text in QUARTER_VALUES else None


def slice_predicate(category: str = ALL, channel: str = ALL, quarter=ALL) -> Column:
    """The AND of the active filters; exact text for category and channel."""
    cond = F.lit(True)
    if category != ALL:
        cond = cond & (F.col("category") == F.lit(category))
    if channel != ALL:
        cond = cond & (F.col("channel") == F.lit(channel))
    if str(quarter) != ALL:
        q = quarter_number(quarter)
        cond = cond & (F.col("quarter") == F.lit(q)) if q is not None else F.lit(False)
    return cond


def slice_filter(clean: DataFrame, category: str = ALL, channel: str = ALL, quarter=ALL) -> DataFrame:
    """Rows of the slice; a value absent from the table gives an empty slice."""
    return clean.where(slice_predicate(category, channel, quarter))


def kpi_summary(slice_df: DataFrame) -> DataFrame:
    """One row: ``total_revenue`` (0 when empty), ``orders`` and ``aov`` (null when empty)."""
    return slice_df.agg(
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        order_count(slice_df).alias("orders"),
        mean_revenue(slice_df).alias("aov"),
    )


def monthly_trend_dense(slice_df: DataFrame) -> DataFrame:
    """Twelve rows, months 1 to 12 with labels; years pooled; zero where empty."""
    per = slice_df.groupBy("month").agg(F.sum("revenue").alias("revenue"))
    return (
        month_domain(slice_df.sparkSession)
        .join(per, "month", "left")
        .select("month", month_label("month").alias("month_label"), zero_if_null("revenue").alias("revenue"))
    )


def category_share(slice_df: DataFrame) -> DataFrame:
    """Revenue per non-null category of the slice and its percent of their total."""
    per = slice_df.where(F.col("category").isNotNull()).groupBy("category").agg(F.sum("revenue").alias("revenue"))
    return per.select("category", "revenue", share_pct("revenue").alias("share_pct"))


def segment_revenue_dense(slice_df: DataFrame, segments: Sequence[str] = tuple(SEGMENTS)) -> DataFrame:
    """One row per segment in fixed order, zero-filled; other segment values ignored."""
    per = slice_df.groupBy("customer_segment").agg(F.sum("revenue").alias("revenue"))
    domain = ordered_domain(slice_df.sparkSession, "customer_segment", list(segments))
    return domain.join(per, "customer_segment", "left").select(
        "customer_segment", "position", zero_if_null("revenue").alias("revenue")
    )


def heatmap_dense(slice_df: DataFrame, scale: float = 1_000_000.0) -> DataFrame:
    """Seven weekday rows by twelve month columns of revenue in millions, zero where empty."""
    cells = [
        (F.coalesce(F.sum(F.when(F.col("month") == F.lit(i + 1), F.col("revenue"))), F.lit(0.0)) / F.lit(scale)).alias(name)
        for i, name in enumerate(MONTHS)
    ]
    grid = slice_df.groupBy(day_position("date").alias("position")).agg(*cells)
    domain = ordered_domain(slice_df.sparkSession, "day_abbr", WEEKDAY_ABBR)
    joined = domain.join(grid, "position", "left")
    return joined.select("day_abbr", "position", *[zero_if_null(m).alias(m) for m in MONTHS])


def top_products_table(slice_df: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` (product_name, category) groups by revenue, with orders, AOV and labels."""
    per = (
        slice_df.where(F.col("category").isNotNull())
        .groupBy("product_name", "category")
        .agg(order_count(slice_df).alias("orders"), F.sum("revenue").alias("revenue"), mean_revenue(slice_df).alias("aov"))
    )
    order = [F.desc("revenue"), F.asc("product_name"), F.asc("category")]
    top = positions(per.orderBy(*order).limit(k), order, name="rank")
    return top.select(
        "rank",
        "product_name",
        "category",
        "orders",
        "revenue",
        "aov",
        money_label("revenue", 1e6, 1, "M").alias("revenue_label"),
        money_label("aov", 1e3, 0, "K").alias("aov_label"),
    )


def return_rate_pct(clean: DataFrame) -> Column:
    """Aggregate for the percent of sales with negative revenue; null without sales."""
    return F.try_divide(F.lit(100.0) * order_count(clean, F.col("revenue") < 0), order_count(clean).cast("double"))


def dashboard_kpis(clean: DataFrame, category: str = ALL, channel: str = ALL, quarter=ALL) -> DataFrame:
    """The four labelled KPI values of one slice, in a single pass over the clean table.

    The slice measures are conditional aggregates, and the return rate counts
    negative rows of the unfiltered table, which has none after cleaning, so it
    shows 0.0% unless the table is empty.
    """
    in_slice = slice_predicate(category, channel, quarter)
    row = clean.agg(
        F.coalesce(F.sum(F.when(in_slice, F.col("revenue"))), F.lit(0.0)).alias("total_revenue"),
        order_count(clean, in_slice).alias("orders"),
        mean_revenue(clean, in_slice).alias("aov"),
        return_rate_pct(clean).alias("return_rate_pct"),
    )
    return row.select(
        "total_revenue",
        "orders",
        "aov",
        "return_rate_pct",
        money_label("total_revenue", 1e9, 2, "B").alias("total_revenue_label"),
        grouped_label("orders").alias("orders_label"),
        money_label("aov", 1e3, 0, "K").alias("aov_label"),
        percent_label("return_rate_pct").alias("return_rate_label"),
    )


def dashboard_tables(clean: DataFrame, category: str = ALL, channel: str = ALL, quarter=ALL) -> dict[str, DataFrame]:
    """The KPI row and the five panels of one slice, from a single pass over ``clean``."""
    sums = sales_sums(clean)
    piece = slice_filter(sums, category, channel, quarter)
    return {
        "kpis": dashboard_kpis(sums, category, channel, quarter),
        "monthly_trend_dense": monthly_trend_dense(piece),
        "category_share": category_share(piece),
        "segment_revenue_dense": segment_revenue_dense(piece),
        "heatmap_dense": heatmap_dense(piece),
        "top_products_table": top_products_table(piece),
    }


def category_options(clean: DataFrame) -> DataFrame:
    """'All' at position 0, then the distinct non-null categories in code point order."""
    cats = clean.where(F.col("category").isNotNull()).select(F.col("category").alias("value")).distinct()
    ranked = positions(cats, [F.asc("value")])
    return _with_all(ranked)


def channel_options(clean: DataFrame, order_by: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """'All' at position 0, then the distinct non-null channels by first appearance."""
    first = (
        clean.where(F.col("channel").isNotNull())
        .groupBy(F.col("channel").alias("value"))
        .agg(F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first"))
    )
    ranked = positions(first, [F.asc("_first"), F.asc("value")])
    return _with_all(ranked)


def _with_all(ranked: DataFrame) -> DataFrame:
    spark = ranked.sparkSession
    head = spark.createDataFrame([(0, ALL, ALL)], "position int, label string, value string")
    body = ranked.select("position", F.col("value").alias("label"), "value")
    return head.unionByName(body)


def quarter_options(spark) -> DataFrame:
    """The fixed quarter list: 'All', then Q1 to Q4 with values '1' to '4'."""
    rows = [(0, ALL, ALL)] + [(i + 1, f"Q{q}", q) for i, q in enumerate(QUARTER_VALUES)]
    return spark.createDataFrame(rows, "position int, label string, value string")


def filter_options(clean: DataFrame, order_by: Sequence[str] = ("ingest_seq",)) -> DataFrame:
    """The three option lists in one table, tagged by ``filter``.

    Both data-driven lists come from one small aggregate of the clean table:
    each category and channel pair with its first appearance.
    """
    first = F.min(F.struct(*[F.col(c) for c in order_by])).alias("_first")
    clean = stage(clean.groupBy("category", "channel").agg(first), "filter_options").select("category", "channel", "_first.*")
    parts = [
        category_options(clean).withColumn("filter", F.lit("category")),
        channel_options(clean, order_by).withColumn("filter", F.lit("channel")),
        quarter_options(clean.sparkSession).withColumn("filter", F.lit("quarter")),
    ]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("filter", "position", "label", "value")
