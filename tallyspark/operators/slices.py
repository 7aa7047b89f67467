"""Dashboard panels precomputed for every filter combination.

A clean row belongs to eight slices: for each of category, channel and quarter
either 'All' or its own value (a null category or channel only to 'All').
Each panel is computed in three steps:

1. Aggregate the clean table by (category, channel, quarter) and the panel's
   own keys. This is the only pass over the rows; map-side combining keeps the
   shuffle at one row per group and task, whatever the skew.
2. Expand each aggregated row into its eight slices and aggregate again. The
   expansion works on the small step-1 output, not on the rows.
3. Left-join the slice domain, every combination of the observed values and
   'All', so that empty slices get their zero rows. The domain is built by
   exploding the value lists, not by joining tables.
"""

from __future__ import annotations

from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.calendar import day_position, month_label
from tallyspark.functions.labels import grouped_label, money_label, percent_label
from tallyspark.operators.panels import return_rate_pct
from tallyspark.operators.shaping import bounded_broadcast, order_count, sales_sums
from tallyspark.schema import ALL, QUARTER_VALUES, SEGMENTS, WEEKDAY_ABBR
from tallyspark.session import stage

SLICE_KEYS = ["category", "channel", "quarter"]
_SOURCE = ["_cat", "_ch", "_q"]


def _with_slice_sources(clean: DataFrame) -> DataFrame:
    return clean.withColumns(
        {"_cat": F.col("category"), "_ch": F.col("channel"), "_q": F.col("quarter").cast("string")}
    )


def _expand(pre: DataFrame) -> DataFrame:
    """Each pre-aggregated row once per slice it belongs to."""
    def options(c: str) -> Column:
        return F.array_distinct(F.array_compact(F.array(F.lit(ALL), F.col(c))))

    out = pre.withColumn("category", F.explode(options("_cat")))
    out = out.withColumn("channel", F.explode(options("_ch")))
    return out.withColumn("quarter", F.explode(options("_q")))


def pre_aggregate(clean: DataFrame, keys: Sequence[Column | str], measures: Sequence[Column]) -> DataFrame:
    """Step 1: aggregate by the slice sources and ``keys``.

    The small result is written to the shared folder, since both the slices'
    sums and their domain read it.
    """
    return stage(_with_slice_sources(clean).groupBy(*_SOURCE, *keys).agg(*measures), "slices")


def slice_domain(pre: DataFrame) -> DataFrame:
    """Every (category, channel, quarter) slice: 'All' and each observed value.

    The value lists come from the pre-aggregated rows, so they cost no pass
    over the clean table; their length is the number of distinct values.
    """
    lists = pre.agg(
        F.array_sort(F.collect_set("_cat")).alias("cats"), F.array_sort(F.collect_set("_ch")).alias("chans")
    )
    dom = lists.select(F.explode(F.array_distinct(F.concat(F.array(F.lit(ALL)), F.col("cats")))).alias("category"), "chans")
    dom = dom.select("category", F.explode(F.array_distinct(F.concat(F.array(F.lit(ALL)), F.col("chans")))).alias("channel"))
    quarters = F.array(*[F.lit(q) for q in [ALL] + QUARTER_VALUES])
    return dom.select("category", "channel", F.explode(quarters).alias("quarter"))


def kpi_all_slices(clean: DataFrame, domain: DataFrame | None = None) -> DataFrame:
    """Total revenue, orders and AOV for every slice, empty ones included.

    ``domain`` names other slices to answer than those the table's values give;
    the monthly, segment and heatmap tables take it too.
    """
    pre = pre_aggregate(clean, [], [F.sum("revenue").alias("_rev"), order_count(clean).alias("_n")])
    per = _expand(pre).groupBy(*SLICE_KEYS).agg(F.sum("_rev").alias("_rev"), F.sum("_n").alias("_n"))
    joined = (domain or slice_domain(pre)).join(per, SLICE_KEYS, "left")
    return joined.select(
        *SLICE_KEYS,
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("total_revenue"),
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("orders"),
        F.try_divide(F.col("_rev"), F.col("_n").cast("double")).alias("aov"),
    )


def monthly_trend_all_slices(clean: DataFrame, domain: DataFrame | None = None) -> DataFrame:
    """Twelve months per slice, years pooled, zero where empty."""
    pre = pre_aggregate(clean, ["month"], [F.sum("revenue").alias("_rev")])
    per = _expand(pre).groupBy(*SLICE_KEYS, "month").agg(F.sum("_rev").alias("_rev"))
    dom = (domain or slice_domain(pre)).withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    joined = dom.join(per, [*SLICE_KEYS, "month"], "left")
    return joined.select(
        *SLICE_KEYS,
        F.col("month").cast("int").alias("month"),
        month_label("month").alias("month_label"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"),
    )


def category_share_all_slices(clean: DataFrame) -> DataFrame:
    """Revenue per category present in each slice and its percent of the slice."""
    pre = pre_aggregate(clean.where(F.col("category").isNotNull()), [], [F.sum("revenue").alias("_rev")])
    per = (
        _expand(pre.withColumn("part_category", F.col("_cat")))
        .groupBy(*SLICE_KEYS, "part_category")
        .agg(F.sum("_rev").alias("revenue"))
    )
    total = F.sum("revenue").over(Window.partitionBy(*SLICE_KEYS))
    return per.select(
        *SLICE_KEYS, "part_category", "revenue", F.try_divide(F.lit(100.0) * F.col("revenue"), total).alias("share_pct")
    )


def segment_revenue_all_slices(
    clean: DataFrame, segments: Sequence[str] = tuple(SEGMENTS), domain: DataFrame | None = None
) -> DataFrame:
    """Four segment rows per slice in fixed order, zero-filled."""
    pre = pre_aggregate(clean, ["customer_segment"], [F.sum("revenue").alias("_rev")])
    per = _expand(pre).groupBy(*SLICE_KEYS, "customer_segment").agg(F.sum("_rev").alias("_rev"))
    seg = F.array(*[F.struct(F.lit(s).alias("customer_segment"), F.lit(i + 1).alias("position")) for i, s in enumerate(segments)])
    dom = (domain or slice_domain(pre)).select(*SLICE_KEYS, F.inline(seg))
    joined = dom.join(per, [*SLICE_KEYS, "customer_segment"], "left")
    return joined.select(
        *SLICE_KEYS,
        "customer_segment",
        F.col("position").cast("int"),
        F.coalesce(F.col("_rev"), F.lit(0.0)).alias("revenue"),
    )


def heatmap_all_slices(clean: DataFrame, scale: float = 1_000_000.0, domain: DataFrame | None = None) -> DataFrame:
    """84 long rows per slice: weekday by month revenue in millions, zero where empty."""
    pre = pre_aggregate(
        clean, [day_position("date").alias("day_position"), "month"], [F.sum("revenue").alias("_rev")]
    )
    per = _expand(pre).groupBy(*SLICE_KEYS, "day_position", "month").agg(F.sum("_rev").alias("_rev"))
    days = F.array(*[F.struct(F.lit(a).alias("day_abbr"), F.lit(i + 1).alias("day_position")) for i, a in enumerate(WEEKDAY_ABBR)])
    dom = (domain or slice_domain(pre)).select(*SLICE_KEYS, F.inline(days))
    dom = dom.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(12))))
    joined = dom.join(per, [*SLICE_KEYS, "day_position", "month"], "left")
    return joined.select(
        *SLICE_KEYS,
        "day_abbr",
        F.col("day_position").cast("int"),
        F.col("month").cast("int"),
        (F.coalesce(F.col("_rev"), F.lit(0.0)) / F.lit(scale)).alias("revenue_m"),
    )


def top_products_all_slices(clean: DataFrame, k: int = 10) -> DataFrame:
    """At most ``k`` (product, category) rows per slice, ranked by revenue.

    The ranking is a window per slice over aggregated groups, planned with a
    group limit so each task keeps at most ``k`` rows per slice.
    """
    pre = pre_aggregate(
        clean.where(F.col("category").isNotNull()),
        ["product_name"],
        [F.sum("revenue").alias("_rev"), order_count(clean).alias("_n")],
    )
    per = (
        _expand(pre.withColumn("part_category", F.col("_cat")))
        .groupBy(*SLICE_KEYS, "product_name", "part_category")
        .agg(F.sum("_rev").alias("revenue"), F.sum("_n").alias("orders"))
    )
    order = Window.partitionBy(*SLICE_KEYS).orderBy(F.desc("revenue"), F.asc("product_name"), F.asc("part_category"))
    ranked = per.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(
        *SLICE_KEYS,
        F.col("rank").cast("int"),
        "product_name",
        "part_category",
        F.col("orders").cast("bigint"),
        "revenue",
        (F.col("revenue") / F.col("orders").cast("double")).alias("aov"),
    )


def _known_quarter() -> Column:
    return F.coalesce(F.col("quarter").isin(ALL, *QUARTER_VALUES), F.lit(False))


def replay_requests(requests: DataFrame, kpis: DataFrame) -> DataFrame:
    """KPI values for each logged request from the precomputed slice table.

    A request with a quarter other than 'All' or '1' to '4' is invalid and gets
    nulls; a valid one naming values absent from the table gets 0, 0 and null.
    The slice table has one row per slice, so it is small next to a request
    log; a log dominated by one filter choice is not shuffled by that key.
    """
    reqs = requests.select("request_id", "category", "channel", "quarter", _known_quarter().alias("is_valid"))
    joined = reqs.join(bounded_broadcast(kpis), SLICE_KEYS, "left")
    ok = F.col("is_valid")
    return joined.select(
        "request_id",
        "is_valid",
        F.when(ok, F.coalesce(F.col("total_revenue"), F.lit(0.0))).alias("total_revenue"),
        F.when(ok, F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")).alias("orders"),
        F.when(ok, F.col("aov")).alias("aov"),
    )


def _cells(
    table: DataFrame, panel: str, position: Column, item: Column, measures: dict, product_category: Column | None = None, month: Column | None = None
) -> DataFrame:
    """One row per slice, table row and measure; ``measures`` maps names to (value, label).

    A table with its months in rows names the measure by its ``month``.
    """
    none = F.lit(None).cast("string")
    cells = [
        F.struct((F.lit(name) if month is None else month).alias("measure"), F.col(value).cast("double").alias("value"), (none if label is None else label).alias("label"))
        for name, (value, label) in measures.items()
    ]
    return table.select(
        *SLICE_KEYS,
        F.lit(panel).alias("panel"),
        position.cast("int").alias("position"),
        item.cast("string").alias("item"),
        (none if product_category is None else product_category).alias("product_category"),
        F.inline(F.array(*cells)),
    )


def answer_requests(clean: DataFrame, requests: DataFrame) -> DataFrame:
    """The labelled KPIs and five panels of each logged request, one row per value.

    Every distinct filter choice in the log is answered once, also one naming
    values absent from the table, and the answers are then joined to the
    requests. A request with an unknown quarter gets no rows.
    """
    valid = requests.where(_known_quarter()).select("request_id", *SLICE_KEYS)
    wanted = stage(valid.select(*SLICE_KEYS).distinct(), "wanted_slices")
    clean = sales_sums(clean)
    # The return rate is that of the whole table, whatever the filters.
    return_rate = F.lit(clean.agg(return_rate_pct(clean)).first()[0]).cast("double")
    kpis = kpi_all_slices(clean, wanted).withColumn("return_rate_pct", return_rate)
    share_place = F.row_number().over(Window.partitionBy(*SLICE_KEYS).orderBy("part_category"))
    heatmap = heatmap_all_slices(clean, domain=wanted)
    nothing = F.lit(None)
    parts = [
        _cells(kpis, "dashboard_kpis", F.lit(1), nothing, {
            "total_revenue": ("total_revenue", money_label("total_revenue", 1e9, 2, "B")),
            "orders": ("orders", grouped_label("orders")),
            "aov": ("aov", money_label("aov", 1e3, 0, "K")),
            "return_rate_pct": ("return_rate_pct", percent_label("return_rate_pct")),
        }),
        _cells(monthly_trend_all_slices(clean, wanted), "monthly_trend_dense", F.col("month"), F.col("month_label"), {"revenue": ("revenue", None)}),
        _cells(
            category_share_all_slices(clean).withColumn("place", share_place), "category_share", F.col("place"), F.col("part_category"),
            {"revenue": ("revenue", None), "share_pct": ("share_pct", None)},
        ),
        _cells(
            segment_revenue_all_slices(clean, domain=wanted), "segment_revenue_dense", F.col("position"), F.col("customer_segment"),
            {"revenue": ("revenue", None)},
        ),
        _cells(heatmap, "heatmap_dense", F.col("day_position"), F.col("day_abbr"), {"revenue_m": ("revenue_m", None)}, month=month_label("month")),
        _cells(
            top_products_all_slices(clean), "top_products_table", F.col("rank"), F.col("product_name"),
            {
                "orders": ("orders", None),
                "revenue": ("revenue", money_label("revenue", 1e6, 1, "M")),
                "aov": ("aov", money_label("aov", 1e3, 0, "K")),
            },
            F.col("part_category"),
        ),
    ]
    answers = stage(reduce(DataFrame.unionByName, parts), "request_answers")
    found = valid.join(bounded_broadcast(answers), SLICE_KEYS)
    return found.select("request_id", "panel", "position", "item", "product_category", "measure", "value", "label")
