"""Sales report queries over the clean table.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
results over a view ``txn_raw``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import reports
from tallyspark.plans.report_job import run_sales_report
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL, clean_table
from tallyspark.schema import MONTHS
from tallyspark.session import run_folder

REPORT_YEAR = 2023

# Clean columns the report job reads.
REPORT_COLUMNS = [
    "transaction_id", "date", "product_name", "category", "revenue", "customer_segment",
    "year", "month", "quarter", "is_weekend",
]

_CLEAN = f"WITH c AS ({CLEAN_TRANSACTIONS_SQL})"

MONTHLY_REVENUE_SQL = f"""{_CLEAN}
SELECT CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, strftime(make_date(2000, month, 1), '%b') AS month_name,
       sum(revenue) AS revenue
FROM c WHERE year = {REPORT_YEAR} GROUP BY year, month
"""

MONTHLY_REVENUE_ALL_YEARS_SQL = f"""{_CLEAN}
SELECT year, month, sum(revenue) AS revenue, count(*) AS orders FROM c GROUP BY year, month
"""

PEAK_MONTH_SQL = f"""
SELECT * FROM ({MONTHLY_REVENUE_SQL}) AS m ORDER BY revenue DESC, month LIMIT 1
"""

CATEGORY_REVENUE_SQL = f"""{_CLEAN}
SELECT category, revenue, CAST(row_number() OVER (ORDER BY revenue, category) AS INTEGER) AS position
FROM (SELECT category, sum(revenue) AS revenue FROM c WHERE category IS NOT NULL GROUP BY category) AS g
"""

SEGMENT_SUMMARY_SQL = f"""{_CLEAN},
s(customer_segment, position) AS (VALUES ('New', 1), ('Occasional', 2), ('Regular', 3), ('Loyal', 4)),
g AS (SELECT customer_segment, count(transaction_id) AS orders, sum(revenue) AS revenue,
             avg(revenue) AS aov, count(*) AS n
      FROM c GROUP BY customer_segment)
SELECT s.customer_segment, s.position,
       CASE WHEN g.n IS NULL THEN error('segment has no rows') ELSE g.orders END AS orders,
       g.revenue, g.aov
FROM s LEFT JOIN g USING (customer_segment)
"""

_MONTH_CELLS = ",\n       ".join(
    f"sum(revenue) FILTER (WHERE month = {i + 1}) / 1000000.0 AS {m}" for i, m in enumerate(MONTHS)
)

WEEKDAY_MONTH_PIVOT_SQL = f"""{_CLEAN},
d(day_of_week, position) AS (VALUES ('Monday', 1), ('Tuesday', 2), ('Wednesday', 3), ('Thursday', 4),
                                    ('Friday', 5), ('Saturday', 6), ('Sunday', 7)),
g AS (SELECT CAST(isodow(date) AS INTEGER) AS position,
       {_MONTH_CELLS}
      FROM c GROUP BY 1)
SELECT d.day_of_week, d.position, {", ".join("g." + m for m in MONTHS)}
FROM d LEFT JOIN g USING (position)
"""

TOP_PRODUCTS_SQL = f"""{_CLEAN}
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_name) AS INTEGER) AS rank, product_name, revenue
FROM (SELECT product_name, sum(revenue) AS revenue FROM c GROUP BY product_name) AS g
ORDER BY revenue DESC, product_name LIMIT 10
"""

LOYAL_REVENUE_SHARE_SQL = f"""{_CLEAN}
SELECT 100.0 * sum(CASE WHEN customer_segment = 'Loyal' THEN revenue ELSE 0 END) / nullif(sum(revenue), 0)
       AS share_pct
FROM c
"""

WEEKEND_AOV_LIFT_SQL = f"""{_CLEAN},
a AS (SELECT avg(revenue) FILTER (WHERE is_weekend) AS weekend_aov,
             avg(revenue) FILTER (WHERE NOT is_weekend) AS weekday_aov FROM c)
SELECT weekend_aov, weekday_aov, 100.0 * (weekend_aov / nullif(weekday_aov, 0) - 1) AS lift_pct FROM a
"""

Q4_REVENUE_SHARE_SQL = f"""{_CLEAN}
SELECT 100.0 * sum(CASE WHEN quarter = 4 THEN revenue ELSE 0 END) / nullif(sum(revenue), 0) AS share_pct
FROM c
"""

SALES_REPORT_INSIGHTS_SQL = f"""{_CLEAN},
r AS (
  SELECT 100.0 * sum(CASE WHEN customer_segment = 'Loyal' THEN revenue ELSE 0 END) / nullif(sum(revenue), 0)
           AS loyal_share_pct,
         100.0 * ((avg(revenue) FILTER (WHERE is_weekend)) / nullif(avg(revenue) FILTER (WHERE NOT is_weekend), 0) - 1)
           AS weekend_lift_pct,
         100.0 * sum(CASE WHEN quarter = 4 THEN revenue ELSE 0 END) / nullif(sum(revenue), 0) AS q4_share_pct
  FROM c)
SELECT loyal_share_pct, weekend_lift_pct, q4_share_pct,
       printf('%.1f', loyal_share_pct) || '%' AS loyal_share_label,
       CASE WHEN weekend_lift_pct >= 0 THEN '+' ELSE '' END || printf('%.1f', weekend_lift_pct) || '%'
         AS weekend_lift_label,
       printf('%.1f', q4_share_pct) || '%' AS q4_share_label
FROM r
"""

MONTHLY_REVENUE_YOY_SQL = f"""{_CLEAN},
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
g AS (SELECT month, sum(revenue) FILTER (WHERE year = {REPORT_YEAR + 1}) AS revenue,
             sum(revenue) FILTER (WHERE year = {REPORT_YEAR}) AS prior_revenue
      FROM c WHERE year IN ({REPORT_YEAR}, {REPORT_YEAR + 1}) GROUP BY month)
SELECT m.month, strftime(make_date(2000, m.month, 1), '%b') AS month_name, g.revenue, g.prior_revenue,
       100.0 * (g.revenue / nullif(g.prior_revenue, 0) - 1) AS growth_pct
FROM m LEFT JOIN g USING (month)
"""


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of the report year (2023), in month order."""
    return reports.monthly_revenue(clean_table(spark, data_dir, ["year", "month", "revenue"]), REPORT_YEAR)


def monthly_revenue_all_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue and orders per calendar year and month."""
    return reports.monthly_revenue_all_years(clean_table(spark, data_dir, ["year", "month", "revenue"]))


def peak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The month of the report year with the most revenue."""
    return reports.peak_month(clean_table(spark, data_dir, ["year", "month", "revenue"]), REPORT_YEAR)


def category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per category, smallest first."""
    return reports.category_revenue(clean_table(spark, data_dir, ["category", "revenue"]))


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, revenue and AOV of the four segments; fails on a missing segment."""
    return reports.segment_summary(clean_table(spark, data_dir, ["transaction_id", "customer_segment", "revenue"]))


def weekday_month_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue in millions by weekday and month; empty cells null."""
    return reports.weekday_month_pivot(clean_table(spark, data_dir, ["date", "month", "revenue"]))


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten product names with the most revenue."""
    return reports.top_products(clean_table(spark, data_dir, ["product_name", "revenue"]), 10)


def loyal_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of clean revenue from the Loyal segment."""
    return reports.segment_share(clean_table(spark, data_dir, ["customer_segment", "revenue"]), "Loyal")


def weekend_aov_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekend versus weekday average order value."""
    return reports.weekend_lift(clean_table(spark, data_dir, ["is_weekend", "revenue"]))


def q4_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of clean revenue earned in the fourth quarter."""
    return reports.quarter_share(clean_table(spark, data_dir, ["quarter", "revenue"]), 4)


def sales_report_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the report job (five tables written) and return the insights row."""
    clean = clean_table(spark, data_dir, REPORT_COLUMNS)
    return run_sales_report(clean, run_folder(spark, "sales_report"), REPORT_YEAR)


def monthly_revenue_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per month of the year after the report year beside the report year."""
    return reports.monthly_revenue_yoy(clean_table(spark, data_dir, ["year", "month", "revenue"]), REPORT_YEAR + 1)
