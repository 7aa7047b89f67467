"""Audits of raw lines against the catalog and the price formula."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import known_revenue
from tallyspark.operators.shaping import bounded_broadcast
from tallyspark.operators.synth import expected_revenue


def catalog_mismatch_rows(raw: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw lines whose (category, product_name) is not in the catalog or whose price differs.

    The catalog is a dimension table; it is broadcast when its size allows, so
    the raw lines are never shuffled by product, however skewed.
    """
    prices = catalog.select("category", "product_name", F.col("base_price").alias("catalog_price"))
    joined = raw.select("ingest_seq", "transaction_id", "category", "product_name", "base_price").join(
        bounded_broadcast(prices), ["category", "product_name"], "left"
    )
    issue = F.when(F.col("catalog_price").isNull(), F.lit("unknown_product")).when(
        F.col("base_price") != F.col("catalog_price"), F.lit("price_differs")
    )
    return joined.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "ingest_seq", "transaction_id", "category", "product_name", "base_price", "catalog_price", "issue"
    )


def revenue_formula_mismatch(raw: DataFrame) -> DataFrame:
    """Lines with known revenue whose absolute value differs from the price formula."""
    rev = known_revenue()
    priced = expected_revenue(raw.where(rev.isNotNull()))
    return priced.where(F.abs(F.col("revenue")) != F.col("expected_revenue")).select(
        "ingest_seq", "transaction_id", "date", "revenue", "expected_revenue"
    )
