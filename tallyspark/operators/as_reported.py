"""Monthly revenue as it was known at the end of each month, before later lines changed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import TRIM_PROBS, first_per_key, keep_sales
from tallyspark.session import stage


def _known_spans(raw: DataFrame) -> DataFrame:
    """Sales with the months in which each was the kept line of its transaction id.

    A line counts from the end of the month it was loaded in, ``since``, until a
    line delivered before it under the same id is loaded, ``until``. Of an id's
    lines of one month only the first can ever count, so a frequent id brings
    one line a month to the comparison.
    """
    sales = keep_sales(raw.select("transaction_id", "date", "revenue", "ingest_seq", "loaded_at"))
    sales = sales.withColumn("since", F.add_months(F.trunc("loaded_at", "month"), 1))
    sales = first_per_key(sales.withColumn("id_month", F.struct("transaction_id", "since")), "id_month", ["ingest_seq", "loaded_at"])
    earlier = Window.partitionBy("transaction_id").orderBy("ingest_seq", "since").rowsBetween(Window.unboundedPreceding, -1)
    return sales.withColumn("until", F.min("since").over(earlier)).where(F.col("until").isNull() | (F.col("until") > F.col("since")))


def revenue_as_reported(raw: DataFrame, probs: Sequence[float] = TRIM_PROBS) -> DataFrame:
    """Clean revenue and orders per month of sale, as of the end of every month in which lines were loaded.

    Each report uses the first sale per id and the trim's exact percentiles as
    they were then. ``revenue_change`` compares with the report before. The
    sales are read once: counts by revenue, month and span of reports serve all
    reports.
    """
    loads = raw.select(F.add_months(F.trunc("loaded_at", "month"), 1).alias("as_of")).distinct().orderBy("as_of")
    reports = [row.as_of for row in loads.collect()]  # one value per calendar month
    listed = F.lit(reports) if reports else F.array().cast("array<date>")
    counts = _known_spans(raw).groupBy("since", "until", F.trunc("date", "month").alias("sales_month"), "revenue").agg(F.count("*").alias("n"))
    inside = F.filter(listed, lambda day: (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until"))))
    known = stage(counts.select(F.explode(inside).alias("as_of"), "sales_month", "revenue", "n").groupBy("as_of", "sales_month", "revenue").agg(F.sum("n").alias("n")), "as_reported")

    report = Window.partitionBy("as_of")
    ranked = known.groupBy("as_of", "revenue").agg(F.sum("n").alias("n"))
    ranked = ranked.withColumns({"upto": F.sum("n").over(report.orderBy("revenue")), "last_rank": F.sum("n").over(report) - 1})

    def at_rank(rank: Column) -> Column:
        return F.min(F.when(F.col("upto") > rank, F.col("revenue")))

    def bound(p: float) -> Column:
        rank = F.lit(p) * F.col("last_rank")
        low, high = at_rank(F.floor(rank)), at_rank(F.ceil(rank))
        return low + F.first(rank - F.floor(rank)) * (high - low)

    bounds = ranked.groupBy("as_of").agg(bound(probs[0]).alias("lower"), bound(probs[1]).alias("upper"))
    kept = known.join(F.broadcast(bounds), "as_of").where(F.col("revenue").between(F.col("lower"), F.col("upper")))  # one row per report
    sums = kept.groupBy("as_of", "sales_month").agg(F.sum(F.col("revenue") * F.col("n")).alias("revenue"), F.sum("n").alias("orders"))
    month = Window.partitionBy("sales_month").orderBy("as_of")
    place = F.array_position(listed, F.col("as_of"))
    follows = F.lag(place).over(month) == place - 1
    before = F.when(follows, F.lag("revenue").over(month)).otherwise(0.0)
    return sums.select("as_of", "sales_month", "revenue", "orders", (F.col("revenue") - before).alias("revenue_change"))
