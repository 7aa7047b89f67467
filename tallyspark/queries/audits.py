"""Audit queries: raw lines against the catalog and the price formula.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
results over views ``txn_raw`` and ``product_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import audits
from tallyspark.sources.tables import product_catalog, raw_transactions

CATALOG_MISMATCH_ROWS_SQL = """
SELECT r.ingest_seq, r.transaction_id, r.category, r.product_name, r.base_price,
       c.base_price AS catalog_price,
       CASE WHEN c.base_price IS NULL THEN 'unknown_product' ELSE 'price_differs' END AS issue
FROM txn_raw r
LEFT JOIN product_catalog c ON c.category = r.category AND c.product_name = r.product_name
WHERE c.base_price IS NULL OR c.base_price <> r.base_price
"""

REVENUE_FORMULA_MISMATCH_SQL = """
WITH e AS (
  SELECT ingest_seq, transaction_id, date, revenue,
         1000.0 * round_even(base_price * quantity * (1.0 - discount_pct)
                  * (1.0 + CAST(0.4 AS DOUBLE) * sin((month(date) - 3) * pi() / 6)) / 1000.0, 0)
           AS expected_revenue
  FROM txn_raw WHERE revenue IS NOT NULL AND NOT isnan(revenue))
SELECT * FROM e WHERE abs(revenue) <> expected_revenue
"""


def catalog_mismatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines with a product missing from the catalog or a different list price."""
    return audits.catalog_mismatch_rows(raw_transactions(spark, data_dir), product_catalog(spark, data_dir))


def revenue_formula_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines whose revenue departs from the price formula."""
    return audits.revenue_formula_mismatch(raw_transactions(spark, data_dir))
