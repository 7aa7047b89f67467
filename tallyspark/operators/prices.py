"""Price history rebuilt from sales: which price of a product was in force when, and which sales departed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.shaping import bounded_broadcast

_PRODUCT = ["category", "product_name"]


def daily_prices(sales: DataFrame) -> DataFrame:
    """The price in force for each product and date with sales: the one most of them carry, the lowest on a tie.

    Adds ``lines``, the day's sales, and ``off_lines``, those at another price.
    Sales without a category are left out. Equal prices of a day are counted
    before the shuffle, so a product's number of sales doesn't matter.
    """
    counts = sales.where(F.col("category").isNotNull()).groupBy(*_PRODUCT, "date", "base_price").agg(F.count("*").alias("n"))
    return counts.groupBy(*_PRODUCT, "date").agg(
        F.max_by("base_price", F.struct("n", -F.col("base_price"))).alias("price"),
        F.sum("n").alias("lines"),
        (F.sum("n") - F.max("n")).alias("off_lines"),
    )


def price_history(daily: DataFrame) -> DataFrame:
    """One row per product and unbroken period of one price, from ``daily_prices``.

    A price stays in force until the product's next date with sales, so a
    product's periods leave no gaps; the last one has no end.
    """
    by_date = Window.partitionBy(*_PRODUCT).orderBy("date")
    changed = F.coalesce(F.lag("price").over(by_date) != F.col("price"), F.lit(False))
    periods = daily.withColumn("changed", changed).withColumn("period", F.count_if("changed").over(by_date))
    rows = periods.groupBy(*_PRODUCT, "period").agg(
        F.min("date").alias("valid_from"),
        F.first("price").alias("base_price"),
        F.sum("lines").alias("sales_lines"),
        F.sum("off_lines").alias("off_price_lines"),
    )
    ends = F.date_sub(F.lead("valid_from").over(Window.partitionBy(*_PRODUCT).orderBy("valid_from")), 1)
    return rows.select(*_PRODUCT, "valid_from", ends.alias("valid_to"), "base_price", "sales_lines", "off_price_lines")


def off_price_sales(sales: DataFrame, daily: DataFrame) -> DataFrame:
    """Sales whose ``base_price`` differs from the ``price_in_force`` of their product and date."""
    departed = daily.where("off_lines > 0").select(*_PRODUCT, "date", F.col("price").alias("price_in_force"))
    return sales.join(bounded_broadcast(departed), [*_PRODUCT, "date"]).where("base_price <> price_in_force")
