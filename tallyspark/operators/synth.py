"""Reproducible synthetic transactions and defects for load tests.

Every draw is a keyed hash of ``(seed, salt, key)`` (see ``functions.hashing``),
so a generated or dirtied table is the same under any partitioning, on any
cluster size, and can be recomputed row by row.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.hashing import keyed_uniform, weighted_pick
from tallyspark.functions.pricing import line_revenue, seasonal_factor
from tallyspark.functions.text import padded_id
from tallyspark.operators.shaping import bounded_broadcast
from tallyspark.schema import RAW_COLUMNS

SEED = 42

# Weighted label domains of generated lines: (values, weights).
CATEGORIES = (["Electronics", "Fashion", "Home & Living", "Beauty"], [0.38, 0.27, 0.21, 0.14])
QUANTITIES = ([1, 2, 3], [0.7, 0.2, 0.1])
DISCOUNTS = ([0.0, 0.05, 0.10, 0.20], [0.5, 0.2, 0.2, 0.1])
CITIES = (
    ["Kalvara", "Sundermere", "Portalis", "Brinholt", "Oakridge Bay", "Velmora", "Tarrin", "Ashcombe"],
    [0.35, 0.18, 0.14, 0.10, 0.08, 0.07, 0.05, 0.03],
)
SEGMENT_WEIGHTS = (["New", "Occasional", "Regular", "Loyal"], [0.3, 0.25, 0.25, 0.2])
CHANNELS = (["Organic", "Paid Social", "Email", "Marketplace"], [1, 1, 1, 1])

# Defect rates: null city, null revenue, negated revenue (a return).
DEFECT_RATES = (0.03, 0.02, 0.01)


def weighted_labels(
    keys: DataFrame,
    key: str,
    salt: str,
    values: Sequence,
    weights: Sequence[float] | None = None,
    seed: int = SEED,
) -> DataFrame:
    """One row per distinct ``key``: ``key``, the draw ``u`` and the picked ``label``."""
    distinct = keys.select(F.col(key).cast("bigint").alias("key")).where(F.col("key").isNotNull()).distinct()
    u = keyed_uniform(seed, salt, F.col("key"))
    return distinct.select("key", u.alias("u"), weighted_pick(u, values, weights).alias("label"))


def inject_defects(
    df: DataFrame,
    key: str,
    rates: Sequence[float] = DEFECT_RATES,
    seed: int = SEED,
) -> DataFrame:
    """Null cities, null revenues and negated revenues at ``rates``, drawn per ``key``.

    The draws are independent and applied in that order: a revenue nulled and
    then picked as a return becomes 0 (never -0.0); NaN stays NaN.
    """
    city_rate, null_rate, return_rate = rates
    k = F.col(key)
    city = F.when(keyed_uniform(seed, "city_null", k) < F.lit(city_rate), F.lit(None).cast("string")).otherwise(
        F.col("city")
    )
    rev = F.when(keyed_uniform(seed, "revenue_null", k) < F.lit(null_rate), F.lit(None).cast("double")).otherwise(
        F.col("revenue")
    )
    negated = F.when(rev.isNull() | (rev == 0), F.lit(0.0)).otherwise(-F.abs(rev))
    rev = F.when(keyed_uniform(seed, "return", k) < F.lit(return_rate), negated).otherwise(rev)
    return df.withColumns({"city": city, "revenue": rev})


def expected_revenue(df: DataFrame) -> DataFrame:
    """Adds ``expected_revenue``: price x quantity x (1 - discount) x season, to thousands."""
    factor = seasonal_factor(F.month("date"))
    return df.withColumn("expected_revenue", line_revenue("base_price", "quantity", "discount_pct", factor))


def catalog_lookup(rows: DataFrame, catalog: DataFrame, draw: str) -> DataFrame:
    """Attach product_name and base_price from a uniform slot within each row's category.

    ``draw`` is a column of uniform draws in [0, 1); the slot is
    ``floor(draw * products in the category)``. Two equi-joins with the
    catalog, each broadcast after a size check: one for the category sizes,
    one on (category, slot).
    """
    sizes = catalog.groupBy("category").agg(F.count(F.lit(1)).cast("int").alias("_slots"))
    rows = rows.join(bounded_broadcast(sizes), "category", "inner")
    rows = rows.withColumn("slot", F.floor(F.col(draw) * F.col("_slots")).cast("int"))
    products = catalog.select("category", F.col("slot").cast("int"), "product_name", "base_price")
    return rows.join(bounded_broadcast(products), ["category", "slot"], "inner")


def generate_transactions(
    spark: SparkSession,
    catalog: DataFrame,
    n: int = 15_000,
    seed: int = SEED,
    start: dt.date = dt.date(2023, 1, 1),
    end: dt.date = dt.date(2023, 12, 31),
) -> DataFrame:
    """``n`` reproducible raw transaction lines drawn from ``catalog``.

    Row i = 1..n draws its category by weight, a uniform slot within the
    category (which names product and list price), a uniform date in
    ``[start, end]``, weighted quantity, discount, city and segment, a uniform
    channel and a customer 1 to 5000. Revenue follows the price formula, and
    then defects are injected with key i.
    """
    days = (end - start).days + 1
    rows = spark.range(1, n + 1).withColumnRenamed("id", "i")
    i = F.col("i")

    def u(salt: str):
        return keyed_uniform(seed, salt, i)

    rows = rows.select(
        "i",
        weighted_pick(u("category"), *CATEGORIES).alias("category"),
        u("slot").alias("_u_slot"),
        F.date_add(F.lit(start), F.floor(u("date") * F.lit(days)).cast("int")).alias("date"),
        weighted_pick(u("quantity"), *QUANTITIES).cast("int").alias("quantity"),
        weighted_pick(u("discount"), *DISCOUNTS).cast("double").alias("discount_pct"),
        weighted_pick(u("city"), *CITIES).alias("city"),
        weighted_pick(u("segment"), *SEGMENT_WEIGHTS).alias("customer_segment"),
        weighted_pick(u("channel"), *CHANNELS).alias("channel"),
        padded_id("TXN", i).alias("transaction_id"),
        padded_id("CUST", F.lit(1) + F.floor(u("customer") * F.lit(5000))).alias("customer_id"),
    )
    rows = catalog_lookup(rows, catalog, "_u_slot")
    priced = expected_revenue(rows).withColumn("revenue", F.col("expected_revenue"))
    dirty = inject_defects(priced, "i", seed=seed)
    return dirty.select(*RAW_COLUMNS)
