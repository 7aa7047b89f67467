"""Customer analytics over the clean sales: value scores, retention by cohort, products bought together.

Rows are first summed per customer, so the one guest account that holds a large
share of all rows costs one row per task afterwards.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.quantiles import values_at_ranks
from tallyspark.session import stage


def _fifth(customers: DataFrame, measure: str, n: int) -> Column:
    """Score 1 to 5 of ``measure``: 1 plus the whole fifths of all ``n`` customers with a smaller value.

    At least k fifths are smaller exactly when the value exceeds the one that
    ends the k-th fifth, so four order statistics replace a ranking of all customers.
    """
    ends = [-(-k * n // 5) - 1 for k in range(1, 5)] if n else []
    above = [(F.col(measure) > F.lit(end)).cast("int") for end in values_at_ranks(customers, measure, ends)]
    return reduce(add, above, F.lit(1)).cast("int")


def customer_rfm(clean: DataFrame) -> DataFrame:
    """Recency, frequency and revenue of every customer, each also scored from 1 (worst) to 5 (best)."""
    per = clean.groupBy("customer_id").agg(
        F.max("date").alias("last_date"), F.count(F.lit(1)).alias("orders"), F.sum("revenue").alias("revenue")
    )
    customers = stage(per, "customers")
    n, latest = customers.agg(F.count(F.lit(1)), F.max("last_date")).first()
    customers = customers.withColumn("recency_days", F.date_diff(F.lit(latest).cast("date"), "last_date"))
    customers = customers.withColumn("_recent", -F.col("recency_days"))
    return customers.select(
        "customer_id",
        "last_date",
        "recency_days",
        "orders",
        "revenue",
        _fifth(customers, "_recent", n).alias("r_score"),
        _fifth(customers, "orders", n).alias("f_score"),
        _fifth(customers, "revenue", n).alias("m_score"),
    )


def cohort_retention(clean: DataFrame) -> DataFrame:
    """Active customers and revenue of each first-purchase month, by months since then."""
    per = clean.groupBy("customer_id", F.trunc("date", "month").alias("month")).agg(F.sum("revenue").alias("revenue"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    cohorts = (
        per.withColumn("cohort_month", first)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    # Every customer is active in the month that makes the cohort.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("cohort_customers", size).select(
        "cohort_month",
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.lit(100.0) * F.col("active_customers") / F.col("cohort_customers")).alias("retention_pct"),
        "revenue",
    )


def product_affinity(clean: DataFrame) -> DataFrame:
    """Every pair of products that some customer bought both of, with shared customers and lift.

    Customers with the same set of products are counted together first, so
    pairs are formed once per distinct set. A set is no longer than the catalog.
    """
    sets = clean.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    sets = stage(sets.groupBy("products").agg(F.count(F.lit(1)).alias("n")), "product_sets")
    customers = F.lit(sets.agg(F.sum("n")).first()[0]).cast("double")
    firsts = sets.select("n", "products", F.posexplode("products").alias("at", "product_a"))
    pairs = firsts.select("n", "product_a", F.explode(F.slice("products", F.col("at") + 1, F.size("products"))).alias("product_b"))
    counts = stage(pairs.groupBy("product_a", "product_b").agg(F.sum("n").alias("customers_both")), "product_pairs")
    single = counts.where(F.col("product_a") == F.col("product_b"))  # a product paired with itself
    a = single.select("product_a", F.col("customers_both").alias("customers_a"))
    b = single.select("product_b", F.col("customers_both").alias("customers_b"))
    found = counts.where(F.col("product_a") != F.col("product_b")).join(a, "product_a").join(b, "product_b")
    expected = F.col("customers_a").cast("double") * F.col("customers_b")
    return found.select(
        "product_a", "product_b", "customers_a", "customers_b", "customers_both", (F.col("customers_both") * customers / expected).alias("lift")
    )
