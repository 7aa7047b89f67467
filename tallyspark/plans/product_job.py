"""Jobs about products: the price history with the sales that depart from it, and repaired names with those left over."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.names import repair_names
from tallyspark.operators.prices import daily_prices, off_price_sales, price_history
from tallyspark.plans.cleaning_job import write_tables
from tallyspark.session import stage


def run_price_history(sales: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write ``price_history`` and ``off_price_sales`` under ``out_dir``."""
    daily = stage(daily_prices(sales), "daily_prices")
    return write_tables({"price_history": price_history(daily), "off_price_sales": off_price_sales(sales, daily)}, out_dir)


def run_name_repair(lines: DataFrame, catalog: DataFrame, out_dir: str) -> dict[str, DataFrame]:
    """Write ``repaired`` lines, and to ``review`` each typed name without a match and how many lines carry it."""
    repaired = stage(repair_names(lines, catalog.select(F.col("product_name").alias("name")).distinct()), "repaired_names")
    unknown = repaired.where(F.col("product_name").isNull()).groupBy("typed_name").agg(F.count("*").alias("lines"))
    return write_tables({"repaired": repaired, "review": unknown}, out_dir)
