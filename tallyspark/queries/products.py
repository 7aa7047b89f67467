"""Queries about products and unusual sales: prices over time, returned goods, days that stand out, customers reached.

Each function takes ``(spark, data_dir)``. The ``*_SQL`` constants state the
same results in SQL over a view ``txn_raw``; tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.operators import patterns
from tallyspark.operators.cleaning import dedup_sales
from tallyspark.operators.double_charges import repeated_charges
from tallyspark.operators.returned_goods import match_returns, unclaimed_lines
from tallyspark.plans.product_job import run_price_history
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL, DEDUP_SALES_SQL, clean_table
from tallyspark.session import run_folder, stage
from tallyspark.sources.tables import raw_transactions

PRODUCT_PRICE_HISTORY_SQL = f"""
WITH s AS ({DEDUP_SALES_SQL}),
n AS (SELECT category, product_name, date, base_price, count(*) AS n FROM s WHERE category IS NOT NULL GROUP BY ALL),
d AS (SELECT category, product_name, date, sum(n) AS lines, sum(n) - max(n) AS off_lines,
             (list(base_price ORDER BY n DESC, base_price))[1] AS price
      FROM n GROUP BY ALL),
c AS (SELECT *, price IS DISTINCT FROM lag(price) OVER (PARTITION BY category, product_name ORDER BY date) AS changed FROM d),
p AS (SELECT *, sum(changed::INT) OVER (PARTITION BY category, product_name ORDER BY date) AS period FROM c),
g AS (SELECT category, product_name, period, min(date) AS valid_from, min(price) AS base_price,
             sum(lines) AS sales_lines, sum(off_lines) AS off_price_lines
      FROM p GROUP BY ALL)
SELECT category, product_name, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY category, product_name ORDER BY valid_from) - INTERVAL 1 DAY AS DATE) AS valid_to,
       base_price, sales_lines, off_price_lines
FROM g
"""

REVENUE_ANOMALIES_SQL = f"""
WITH c AS ({CLEAN_TRANSACTIONS_SQL}),
d AS (SELECT k.category, t.date, coalesce(sum(c.revenue), 0) AS revenue
      FROM (SELECT DISTINCT date FROM c) AS t
      CROSS JOIN (SELECT DISTINCT category FROM c WHERE category IS NOT NULL) AS k
      LEFT JOIN c ON c.date = t.date AND c.category = k.category GROUP BY ALL),
e AS (SELECT a.category, a.date, a.revenue, median(b.revenue) AS expected_revenue
      FROM d AS a LEFT JOIN d AS b
      ON a.category = b.category AND abs(date_diff('day', a.date, b.date)) IN (7, 14, 21, 28) GROUP BY ALL),
v AS (SELECT *, sqrt(revenue) - sqrt(expected_revenue) AS deviation FROM e),
m AS (SELECT category, 1.4826 * median(abs(deviation)) AS spread FROM v GROUP BY category)
SELECT category, date, revenue, expected_revenue, deviation / nullif(spread, 0) AS score,
       coalesce(abs(deviation / nullif(spread, 0)) > 4, false) AS is_unusual
FROM v JOIN m USING (category)
"""

DOUBLE_CHARGES_SQL = f"""
WITH s AS ({DEDUP_SALES_SQL}),
p AS (SELECT ingest_seq, lag(ingest_seq) OVER w AS earlier_seq, customer_id, category, product_name, revenue,
             date, lag(date) OVER w AS earlier_date
      FROM s WHERE revenue > 0
      WINDOW w AS (PARTITION BY customer_id, category, product_name, revenue ORDER BY date, ingest_seq))
SELECT *, CAST(date_diff('day', earlier_date, date) AS INT) AS days_between
FROM p WHERE date_diff('day', earlier_date, date) <= 3
"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product's price periods, with the off-price sales written alongside."""
    columns = ("transaction_id", "date", "product_name", "category", "base_price", "revenue")
    sales = stage(dedup_sales(raw_transactions(spark, data_dir), columns=columns), "dedup")
    return run_price_history(sales, run_folder(spark, "price_history"))["price_history"]


def match_returns_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns without a known sale, matched to earlier sales of the same customer and product."""
    columns = ["transaction_id", "date", "customer_id", "product_name", "category", "quantity", "revenue"]
    raw = raw_transactions(spark, data_dir).select(*columns, "ingest_seq")
    returns = stage(raw.where(F.col("revenue") < 0).distinct(), "returns")
    return match_returns(*unclaimed_lines(returns, stage(dedup_sales(raw, columns=columns), "dedup")))


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales that repeat the customer, product and amount of another within three days, for review before a refund."""
    columns = ("transaction_id", "date", "customer_id", "product_name", "category", "revenue")
    return repeated_charges(dedup_sales(raw_transactions(spark, data_dir), columns=columns), days=3)


def revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a category sold unusually much or little."""
    return patterns.revenue_anomalies(clean_table(spark, data_dir, ("category", "date", "revenue")))


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different customers in every span of months, per category and channel, within about 1%."""
    clean = clean_table(spark, data_dir, ("category", "channel", "date", "customer_id"))
    return patterns.customer_reach(stage(patterns.monthly_customer_sketches(clean), "customer_sketches"))
