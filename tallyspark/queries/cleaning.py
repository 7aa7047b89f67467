"""Queries of the cleaning job over the raw transaction lines.

Each function takes ``(spark, data_dir)``. The ``*_SQL`` constants state the
same results in SQL over a view ``txn_raw``; tests compare the two.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import cleaning, profiling
from tallyspark.operators.quantiles import approx_quantiles
from tallyspark.plans.cleaning_job import run_cleaning
from tallyspark.session import run_folder
from tallyspark.sources.tables import raw_transactions

DEDUP_SALES_SQL = """
WITH sales AS (
  SELECT transaction_id, date, customer_id, product_name, category, quantity, base_price,
         discount_pct, revenue, coalesce(city, 'Unknown') AS city, customer_segment, channel,
         ingest_seq
  FROM txn_raw
  WHERE revenue >= 0 AND NOT isnan(revenue)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY ingest_seq) AS rn FROM sales
)
SELECT transaction_id, date, customer_id, product_name, category,
       CAST(quantity AS TINYINT) AS quantity, base_price, discount_pct, revenue, city,
       customer_segment, channel, ingest_seq
FROM ranked WHERE rn = 1
"""

REVENUE_QUANTILE_BOUNDS_SQL = f"""
SELECT quantile_cont(revenue, 0.01) AS lower, quantile_cont(revenue, 0.99) AS upper,
       count(*) AS n
FROM ({DEDUP_SALES_SQL}) AS d
"""

CLEAN_TRANSACTIONS_SQL = f"""
WITH d AS ({DEDUP_SALES_SQL}),
b AS (SELECT quantile_cont(revenue, 0.01) AS lo, quantile_cont(revenue, 0.99) AS hi FROM d)
SELECT d.transaction_id, d.date, d.customer_id, d.product_name, d.category, d.quantity,
       d.base_price, d.discount_pct, d.revenue, d.city, d.customer_segment, d.channel,
       CAST(year(d.date) AS INTEGER) AS year, CAST(month(d.date) AS INTEGER) AS month,
       strftime(d.date, '%b') AS month_name, CAST(quarter(d.date) AS INTEGER) AS quarter,
       strftime(d.date, '%A') AS day_of_week, isodow(d.date) >= 6 AS is_weekend,
       d.revenue * 0.25 AS margin_est
FROM d, b
WHERE d.revenue BETWEEN b.lo AND b.hi
"""

SPLIT_RETURNS_SQL = """
SELECT transaction_id, date, customer_id, product_name, category, quantity, base_price,
       discount_pct, revenue, city, customer_segment, channel
FROM txn_raw WHERE revenue < 0 AND NOT isnan(revenue)
"""

OUTLIER_ROWS_SQL = f"""
WITH d AS ({DEDUP_SALES_SQL}),
b AS (SELECT quantile_cont(revenue, 0.01) AS lo, quantile_cont(revenue, 0.99) AS hi FROM d)
SELECT d.transaction_id, d.ingest_seq, d.revenue,
       CASE WHEN d.revenue < b.lo THEN 'low' ELSE 'high' END AS side
FROM d, b
WHERE d.revenue < b.lo OR d.revenue > b.hi
"""

CLEAN_RECONCILIATION_SQL = f"""
WITH r AS (
  SELECT count(*) AS raw_rows,
         count(*) FILTER (WHERE revenue < 0 AND NOT isnan(revenue)) AS returns,
         count(*) FILTER (WHERE revenue IS NULL OR isnan(revenue)) AS null_revenue,
         count(*) FILTER (WHERE revenue >= 0 AND NOT isnan(revenue)) AS sales
  FROM txn_raw
), d AS (SELECT count(*) AS deduped FROM ({DEDUP_SALES_SQL}) AS x),
o AS (SELECT count(*) AS outliers FROM ({OUTLIER_ROWS_SQL}) AS y),
c AS (SELECT count(*) AS clean_rows FROM ({CLEAN_TRANSACTIONS_SQL}) AS z)
SELECT r.raw_rows, r.returns, r.null_revenue, r.sales, r.sales - d.deduped AS duplicates,
       o.outliers, c.clean_rows
FROM r, d, o, c
"""


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return raw_transactions(spark, data_dir)


def clean_result(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> cleaning.CleanResult:
    """The cleaning stages over the raw lines of ``data_dir`` (bounds computed).

    ``columns`` names the clean columns the caller reads; the scan and the
    dedup shuffle then carry only those.
    """
    return cleaning.clean_transactions(_raw(spark, data_dir), columns=columns)


def clean_table(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The clean table (all nineteen columns, or ``columns``), as a lazy plan."""
    return clean_result(spark, data_dir, columns).table()


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the cleaning job (profiles, returns, clean table, reports) and return the clean table.

    Outputs go to a new folder under the session's shared checkpoint folder.
    """
    run = run_cleaning(_raw(spark, data_dir), run_folder(spark, "clean_transactions"))
    return run.clean


def split_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the returns table and return it: lines with negative revenue, as delivered."""
    out = run_folder(spark, "split_returns")
    cleaning.split_returns(_raw(spark, data_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def dedup_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales before the trim, first delivered line per transaction id."""
    return cleaning.dedup_sales(_raw(spark, data_dir))


def revenue_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 1st and 99th revenue percentiles over the deduplicated sales."""
    bounds = clean_result(spark, data_dir, ["revenue"]).bounds
    return spark.createDataFrame([(bounds.lower, bounds.upper, bounds.n)], "lower double, upper double, n bigint")


def approx_quantile_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 1st and 99th revenue percentiles (rank error about 1e-4) with the exact n."""
    dedup = cleaning.dedup_sales(_raw(spark, data_dir), columns=["transaction_id", "revenue"])
    row = approx_quantiles(dedup, "revenue", [0.01, 0.99])
    return row.select(
        F.col("q")[0].alias("lower"), F.col("q")[1].alias("upper"), F.col("n").cast("bigint").alias("n")
    )


def outlier_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated sales removed by the trim, marked 'low' or 'high'."""
    result = clean_result(spark, data_dir, ["transaction_id", "revenue"])
    return result.outliers().select("transaction_id", "ingest_seq", "revenue", "side")


def clean_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw line accounted for: returns, missing revenue, duplicates, outliers, clean."""
    raw = _raw(spark, data_dir)
    return profiling.reconciliation(raw, cleaning.clean_transactions(raw, columns=["revenue"]))
