"""Returns that name no known sale, matched to earlier sales of the same customer and product."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SAME_GOODS = ["customer_id", "product_name", "category"]


def unclaimed_lines(returns: DataFrame, sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Returns and sales without those that share a transaction id; a missing id is never shared."""
    return (
        returns.join(sales.select("transaction_id"), "transaction_id", "left_anti"),
        sales.join(returns.select("transaction_id"), "transaction_id", "left_anti"),
    )


def match_returns(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Let returned units take the earliest sold ones, first in, first out.

    Both tables have ``ingest_seq``, ``date``, ``quantity`` and the columns that
    must be equal (null equals null). Returns take units in order of date, then
    delivery, each the earliest one not taken yet and sold by that date. One row
    per return and sale it takes from, and one without a sale for the units that
    find none.

    Sold units are always taken in order, so a return is known by how many are
    taken after it: all that were asked for, unless fewer had been sold at some
    point before. Running sums and minima give that number, and sorting the ends
    of returns and sales on one line of units pairs them, without comparing
    every return with every sale.
    """
    columns = [*_SAME_GOODS, "date", "ingest_seq", F.col("quantity").cast("long").alias("quantity")]
    returned, sold = returns.select(*columns, F.lit(True).alias("back")), sales.select(*columns, F.lit(False).alias("back"))
    goods = Window.partitionBy(*_SAME_GOODS)
    in_time = goods.orderBy("date", "back", "ingest_seq").rowsBetween(Window.unboundedPreceding, 0)
    asked = F.sum(F.when(F.col("back"), F.col("quantity")).otherwise(0)).over(in_time)
    on_sale = F.sum(F.when(F.col("back"), 0).otherwise(F.col("quantity"))).over(in_time)
    lines = returned.union(sold).withColumns({"asked": asked, "sold": on_sale})
    short = F.min(F.when(F.col("back"), F.col("sold") - F.col("asked"))).over(in_time)
    lines = lines.withColumn("upto", F.when(F.col("back"), F.col("asked") + F.least(F.lit(0), short)).otherwise(F.col("sold")))
    before = F.coalesce(F.lag("upto").over(Window.partitionBy(*_SAME_GOODS, "back").orderBy("date", "ingest_seq")), F.lit(0))
    lines = lines.withColumn("found", F.col("upto") - before)

    line = F.struct(F.col("ingest_seq").alias("seq"), "date")
    ends = lines.where("found > 0").groupBy(*_SAME_GOODS, "upto").agg(
        F.max(F.when(F.col("back"), line)).alias("return"), F.max(F.when(~F.col("back"), line)).alias("sale")
    )
    backwards = goods.orderBy(F.desc("upto")).rowsBetween(Window.unboundedPreceding, 0)
    owned = ends.withColumns({name: F.last(name, ignorenulls=True).over(backwards) for name in ("return", "sale")})
    owned = owned.withColumn("units", F.col("upto") - F.coalesce(F.lead("upto").over(goods.orderBy(F.desc("upto"))), F.lit(0)))
    matched = owned.where(F.col("return").isNotNull()).select(
        F.col("return.seq").alias("return_seq"), F.col("sale.seq").alias("sale_seq"),
        F.col("return.date").alias("return_date"), F.col("sale.date").alias("sale_date"), "units",
    )
    left = lines.where(F.col("back") & (F.col("quantity") > F.col("found"))).select(
        "ingest_seq", F.lit(None).cast("long"), "date", F.lit(None).cast("date"), F.col("quantity") - F.col("found")
    )
    return matched.union(left)
