"""Queries about customers and their transactions, beyond the fixed reports.

Each function takes ``(spark, data_dir)``. The ``*_SQL`` constants state the
same results in SQL over a view ``txn_raw``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import as_reported, customers, forecast, ledger, repeat_orders
from tallyspark.plans.merge_job import run_feed_merge
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL, clean_table
from tallyspark.session import run_folder, stage
from tallyspark.sources.tables import landing_lines, product_catalog, raw_transactions

_CLEAN = f"WITH c AS ({CLEAN_TRANSACTIONS_SQL})"

REVENUE_AS_REPORTED_SQL = """
WITH t AS (SELECT DISTINCT CAST(date_trunc('month', loaded_at) + INTERVAL 1 MONTH AS DATE) AS as_of FROM txn_raw),
l AS (SELECT DISTINCT ingest_seq, transaction_id, date, revenue, loaded_at FROM txn_raw WHERE revenue >= 0 AND NOT isnan(revenue)),
k AS (SELECT as_of, date, revenue FROM t JOIN l ON l.loaded_at < t.as_of
      QUALIFY row_number() OVER (PARTITION BY as_of, transaction_id ORDER BY ingest_seq) = 1),
b AS (SELECT as_of, quantile_cont(revenue, 0.01) AS lower, quantile_cont(revenue, 0.99) AS upper FROM k GROUP BY as_of),
s AS (SELECT as_of, CAST(date_trunc('month', date) AS DATE) AS sales_month, sum(revenue) AS revenue, count(*) AS orders
      FROM k JOIN b USING (as_of) WHERE revenue BETWEEN lower AND upper GROUP BY ALL),
p AS (SELECT as_of, lag(as_of) OVER (ORDER BY as_of) AS previous FROM t)
SELECT s.as_of, s.sales_month, s.revenue, s.orders, s.revenue - coalesce(o.revenue, 0) AS revenue_change
FROM s JOIN p USING (as_of) LEFT JOIN s AS o ON o.as_of = p.previous AND o.sales_month = s.sales_month
"""

TRANSACTION_LEDGER_SQL = """
WITH l AS (SELECT DISTINCT transaction_id, ingest_seq, date, revenue FROM txn_raw
           WHERE transaction_id IS NOT NULL AND revenue IS NOT NULL AND NOT isnan(revenue)),
t AS (SELECT transaction_id,
             count(*) FILTER (WHERE revenue >= 0) AS sale_lines, count(*) FILTER (WHERE revenue < 0) AS return_lines,
             arg_min(date, ingest_seq) FILTER (WHERE revenue >= 0) AS sale_date,
             arg_min(revenue, ingest_seq) FILTER (WHERE revenue >= 0) AS first_revenue,
             arg_max(revenue, ingest_seq) FILTER (WHERE revenue >= 0) AS latest_revenue,
             coalesce(sum(abs(revenue)) FILTER (WHERE revenue < 0), 0) AS returned,
             max(date) FILTER (WHERE revenue < 0) AS last_return_date
      FROM l GROUP BY transaction_id)
SELECT *, coalesce(latest_revenue, 0) - returned AS net_revenue FROM t
"""

CUSTOMER_RFM_SQL = f"""{_CLEAN},
k AS (SELECT customer_id, max(date) AS last_date, count(*) AS orders, sum(revenue) AS revenue FROM c GROUP BY customer_id),
d AS (SELECT *, CAST((SELECT max(date) FROM c) - last_date AS INTEGER) AS recency_days FROM k)
SELECT customer_id, last_date, recency_days, orders, revenue,
       CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY orders) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
       CAST(1 + (5 * (rank() OVER (ORDER BY revenue) - 1)) // count(*) OVER () AS INTEGER) AS m_score
FROM d
"""

CUSTOMER_COHORT_RETENTION_SQL = f"""{_CLEAN},
f AS (SELECT customer_id, min(date_trunc('month', date)) AS cohort FROM c GROUP BY customer_id),
n AS (SELECT cohort, count(*) AS cohort_customers FROM f GROUP BY cohort),
a AS (SELECT f.cohort, date_diff('month', f.cohort, date_trunc('month', c.date)) AS months_since,
             count(DISTINCT c.customer_id) AS active_customers, sum(c.revenue) AS revenue
      FROM c JOIN f USING (customer_id) GROUP BY 1, 2)
SELECT CAST(a.cohort AS DATE) AS cohort_month, CAST(a.months_since AS INTEGER) AS months_since, n.cohort_customers,
       a.active_customers, 100.0 * a.active_customers / n.cohort_customers AS retention_pct, a.revenue
FROM a JOIN n USING (cohort)
"""

PRODUCT_AFFINITY_SQL = f"""{_CLEAN},
b AS (SELECT DISTINCT customer_id, product_name FROM c),
p AS (SELECT product_name, count(*) AS n FROM b GROUP BY product_name),
x AS (SELECT a.product_name AS product_a, b.product_name AS product_b, count(*) AS customers_both
      FROM b AS a JOIN b ON a.customer_id = b.customer_id AND a.product_name < b.product_name GROUP BY 1, 2)
SELECT x.product_a, x.product_b, pa.n AS customers_a, pb.n AS customers_b, x.customers_both,
       CAST(x.customers_both AS DOUBLE) * (SELECT count(DISTINCT customer_id) FROM c) / (pa.n * pb.n) AS lift
FROM x JOIN p AS pa ON pa.product_name = x.product_a JOIN p AS pb ON pb.product_name = x.product_b
"""


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, corrections and returns of every transaction, settled into one net amount."""
    return ledger.transaction_ledger(raw_transactions(spark, data_dir))


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every customer scored by recency, frequency and revenue."""
    return customers.customer_rfm(clean_table(spark, data_dir, ["customer_id", "date", "revenue"]))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many customers of each first-purchase month come back later, and what they spend."""
    return customers.cohort_retention(clean_table(spark, data_dir, ["customer_id", "date", "revenue"]))


def product_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs that the same customers buy, with lift."""
    return customers.product_affinity(clean_table(spark, data_dir, ["customer_id", "product_name"]))


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per category: three known months with their backtest, and the next three."""
    return forecast.revenue_forecast(clean_table(spark, data_dir, ["category", "date", "revenue"]))


def merge_sales_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw transactions and landed exports as one clean table (quarantine and returns written)."""
    lines, catalog = landing_lines(spark, data_dir), product_catalog(spark, data_dir)
    return run_feed_merge(raw_transactions(spark, data_dir), lines, catalog, run_folder(spark, "merged_feeds"))


def revenue_as_reported(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue as known at the end of every month."""
    return as_reported.revenue_as_reported(raw_transactions(spark, data_dir))


def customer_repeat_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders expected from each customer in the next 90 days, with a backtest."""
    return repeat_orders.repeat_forecast(stage(clean_table(spark, data_dir, ("customer_id", "date")), "customer_dates"))


def purchase_sequences(spark: SparkSession, data_dir: str, min_pct: float = 5.0) -> DataFrame:
    """Product sequences that many customers follow."""
    clean = stage(clean_table(spark, data_dir, ("customer_id", "product_name", "date")), "customer_products")
    return repeat_orders.purchase_sequences(clean, min_pct)
