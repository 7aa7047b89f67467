"""The transaction ledger: sales, corrections and returns settled into one amount per transaction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import normalize_revenue


def transaction_ledger(raw: DataFrame) -> DataFrame:
    """One row per transaction id with its first and latest sale, its returns and what is left.

    A later sale line corrects the earlier ones; every return is taken off.
    Lines without an id or a known revenue are left out, and a line delivered
    again counts once. Both aggregations combine before they shuffle.
    """
    lines = normalize_revenue(raw.select("transaction_id", "ingest_seq", "date", "revenue"))
    lines = lines.where(F.col("transaction_id").isNotNull() & F.col("revenue").isNotNull()).distinct()
    sale, back = F.col("revenue") >= 0, F.col("revenue") < 0
    sale_seq = F.when(sale, F.col("ingest_seq"))
    settled = lines.groupBy("transaction_id").agg(
        F.count_if(sale).alias("sale_lines"),
        F.count_if(back).alias("return_lines"),
        F.min_by("date", sale_seq).alias("sale_date"),
        F.min_by("revenue", sale_seq).alias("first_revenue"),
        F.max_by("revenue", sale_seq).alias("latest_revenue"),
        F.coalesce(F.sum(F.when(back, -F.col("revenue"))), F.lit(0.0)).alias("returned"),
        F.max(F.when(back, F.col("date"))).alias("last_return_date"),
    )
    return settled.withColumn("net_revenue", F.coalesce("latest_revenue", F.lit(0.0)) - F.col("returned"))
