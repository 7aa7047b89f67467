"""The publishing job: everything the dashboard reads, replaced as one consistent set.

Each run writes its seven tables to a new folder ``sets/<name>`` under
``out_dir``. Only when all are complete does it append one file to the table
``published``, which lists them; readers take the newest set listed there. A
run that stops early is never listed, so a reader sees the earlier set or the
new one, whole. Earlier sets stay for readers that still hold them.
"""

from __future__ import annotations

import os
import time
import uuid
from functools import reduce
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import panels, slices
from tallyspark.operators.cleaning import DELIVERY_ORDER
from tallyspark.operators.shaping import sales_sums
from tallyspark.plans.cleaning_job import write_tables
from tallyspark.schema import ALL

_PUBLISHED = "set_name string, table_name string, row_count bigint, revenue double"


def _shown_revenue(table: DataFrame) -> Column:
    """Revenue that a panel table shows for the slice without filters."""
    if "category" not in table.columns:
        return F.lit(None).cast("double")
    value = next(F.col(c) for c in ("total_revenue", "revenue", "revenue_m") if c in table.columns)
    unfiltered = reduce(Column.__and__, [F.col(key) == ALL for key in slices.SLICE_KEYS])
    total = F.coalesce(F.sum(F.when(unfiltered, value)), F.lit(0.0))
    # Millions are rounded back to hundredths, which undoes the division's error.
    return F.round(total * 1_000_000, 2) if "revenue_m" in table.columns else total


def publish_dashboard(clean: DataFrame, out_dir: str, order_by: Sequence[str] = DELIVERY_ORDER) -> DataFrame:
    """Publish filter options, KPIs and five panels for every filter choice.

    ``clean`` carries the ``order_by`` columns, which sort the channel options.
    Returns one row per table: ``table_name``, ``row_count`` and ``revenue``.
    """
    return publish_sums(sales_sums(clean), panels.filter_options(clean, order_by), out_dir)


def publish_sums(sums: DataFrame, filter_options: DataFrame, out_dir: str) -> DataFrame:
    """Publish the panels that ``sums`` (see ``sales_sums``) give, with the filter options, as one set."""
    spark = sums.sparkSession
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    tables = {
        "filter_options": filter_options,
        "dashboard_all_slices": slices.kpi_all_slices(sums),
        "monthly_trend_all_slices": slices.monthly_trend_all_slices(sums),
        "category_share_all_slices": slices.category_share_all_slices(sums),
        "segment_revenue_all_slices": slices.segment_revenue_all_slices(sums),
        "heatmap_all_slices": slices.heatmap_all_slices(sums),
        "top_products_all_slices": slices.top_products_all_slices(sums),
    }
    written = write_tables(tables, os.path.join(out_dir, "sets", name))
    rows = [
        (name, table_name, *table.agg(F.count(F.lit(1)), _shown_revenue(table)).first()) for table_name, table in written.items()
    ]
    listed = os.path.join(out_dir, "published")
    spark.createDataFrame(rows, _PUBLISHED).coalesce(1).write.mode("append").parquet(listed)
    return spark.read.schema(_PUBLISHED).parquet(listed).where(F.col("set_name") == name).drop("set_name")


def published_tables(spark: SparkSession, out_dir: str) -> dict[str, DataFrame]:
    """The tables of the newest complete set, by name."""
    listed = spark.read.schema(_PUBLISHED).parquet(os.path.join(out_dir, "published"))
    newest = listed.agg(F.max("set_name")).first()[0]
    names = [row.table_name for row in listed.where(F.col("set_name") == newest).select("table_name").collect()]
    return {name: spark.read.parquet(os.path.join(out_dir, "sets", newest, name)) for name in names}
