"""What sales look like over time: unusual days, and how many customers a span of months reached."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.schema import ALL
from tallyspark.session import stage

_WEEKS = (-28, -21, -14, -7, 7, 14, 21, 28)


def revenue_anomalies(clean: DataFrame, limit: float = 4.0) -> DataFrame:
    """Each category's revenue on every day with sales, next to what the same weekday brought in the weeks around it.

    ``expected_revenue`` is the median over up to eight such days. The score
    compares square roots, whose spread doesn't grow with the level, with the
    category's usual deviation; a day is unusual beyond ``limit`` of them.
    """
    sums = stage(clean.groupBy("category", "date").agg(F.sum("revenue").alias("revenue")), "daily_revenue")
    # Days and categories are few; the list of categories travels with each day instead of being joined.
    names = sums.agg(F.array_sort(F.collect_set("category")).alias("names")).first()["names"]
    days = sums.select("date").distinct().select(F.explode(F.lit(names or []).cast("array<string>")).alias("category"), "date")
    daily = stage(days.join(sums, ["category", "date"], "left").fillna(0.0, ["revenue"]), "daily_revenue")
    around = daily.select("category", F.explode(F.array(*(F.date_add("date", days) for days in _WEEKS))).alias("date"), F.col("revenue").alias("near"))
    expected = around.groupBy("category", "date").agg(F.median("near").alias("expected_revenue"))
    deviation = F.sqrt("revenue") - F.sqrt("expected_revenue")
    rows = daily.join(expected, ["category", "date"], "left").withColumn("deviation", deviation)
    spread = 1.4826 * F.median(F.abs("deviation")).over(Window.partitionBy("category"))
    rows = rows.withColumn("score", F.try_divide("deviation", spread))
    unusual = F.coalesce(F.abs("score") > limit, F.lit(False))
    return rows.select("category", "date", "revenue", "expected_revenue", "score", unusual.alias("is_unusual"))


def monthly_customer_sketches(clean: DataFrame, log_size: int = 16) -> DataFrame:
    """A mergeable summary of who bought, for each filter choice and month.

    Each summary takes at most 64 KB at the default size, whatever the number
    of customers, and estimates it within about 1%.
    """

    def choices(name: str) -> Column:
        return F.explode(F.array_distinct(F.array_compact(F.array(F.lit(ALL), F.col(name)))))

    month = F.trunc("date", "month").alias("month")
    buyers = clean.select("category", "channel", month, "customer_id").distinct()
    small = buyers.groupBy("category", "channel", "month").agg(F.hll_sketch_agg("customer_id", F.lit(log_size)).alias("buyers"))
    small = stage(small, "customer_sketches")
    spread = small.withColumn("category", choices("category")).withColumn("channel", choices("channel"))
    return spread.groupBy("category", "channel", "month").agg(F.hll_union_agg("buyers").alias("buyers"))


def customer_reach(sketches: DataFrame) -> DataFrame:
    """How many different customers bought in each span of months, per filter choice, from stored monthly summaries.

    A span takes in the summaries of its months, each given to the spans that
    hold it; 0 where nobody bought.
    """
    months = [row.month for row in sketches.select("month").distinct().orderBy("month").collect()]  # one value per calendar month
    listed = F.lit(months) if months else F.array().cast("array<date>")
    starts, ends = F.filter(listed, lambda m: m <= F.col("month")), F.filter(listed, lambda m: m >= F.col("month"))
    spans = sketches.withColumn("from_month", F.explode(starts)).withColumn("to_month", F.explode(ends))
    counted = spans.groupBy("category", "channel", "from_month", "to_month").agg(F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"))
    values = {name: sketches.agg(F.collect_set(name)).first()[0] for name in ("category", "channel")}
    everything = reduce(lambda rows, name: rows.withColumn(name, F.explode(F.lit(sorted(values[name])))), values, sketches.sparkSession.range(1 if months else 0))
    every = everything.select("category", "channel", F.explode(listed).alias("from_month")).withColumn("to_month", F.explode(F.filter(listed, lambda m: m >= F.col("from_month"))))
    keys = ["category", "channel", "from_month", "to_month"]
    return every.join(counted, keys, "left").select(*keys, F.coalesce("customers", F.lit(0)).cast("long").alias("customers"))
