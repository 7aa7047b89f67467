"""Synthetic-data queries: keyed labels, injected defects, generated lines.

Each function takes ``(spark, data_dir)``; ``*_SQL`` constants state the same
results with MD5 over views ``txn_raw`` and ``product_catalog``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators import synth
from tallyspark.plans.cleaning_job import build_demo, export_csv
from tallyspark.queries.cleaning import CLEAN_TRANSACTIONS_SQL
from tallyspark.session import run_folder
from tallyspark.sources.tables import product_catalog, raw_transactions


def _u(salt: str, key: str) -> str:
    return (
        f"CAST(CAST(('0x' || substr(md5('42:{salt}:' || CAST({key} AS VARCHAR)), 1, 8)) AS UBIGINT) AS DOUBLE)"
        " / CAST(4294967296 AS DOUBLE)"
    )


def _pick(u: str, values: list, weights: list) -> str:
    total = 0.0
    edges = []
    for w in weights:
        total += float(w)
        edges.append(total)
    branches = " ".join(
        f"WHEN {u} * CAST('{edges[-1]!r}' AS DOUBLE) < CAST('{edge!r}' AS DOUBLE) THEN {v!r}"
        for v, edge in zip(values, edges)
    )
    return f"CASE {branches} ELSE {values[-1]!r} END"


WEIGHTED_LABELS_SQL = f"""
WITH k AS (SELECT DISTINCT ingest_seq AS key FROM txn_raw WHERE ingest_seq IS NOT NULL),
d AS (SELECT key, {_u("channel", "key")} AS u FROM k)
SELECT key, u, {_pick("u", *synth.CHANNELS)} AS label FROM d
"""

INJECT_DEFECTS_SQL = f"""
WITH k AS (SELECT ingest_seq, any_value(city) AS city, any_value(revenue) AS revenue
           FROM txn_raw GROUP BY ingest_seq),
a AS (SELECT ingest_seq,
             CASE WHEN {_u("city_null", "ingest_seq")} < 0.03 THEN NULL ELSE city END AS city,
             CASE WHEN {_u("revenue_null", "ingest_seq")} < 0.02 THEN NULL ELSE revenue END AS revenue,
             {_u("return", "ingest_seq")} < 0.01 AS is_return
      FROM k)
SELECT ingest_seq, city,
       CASE WHEN is_return THEN (CASE WHEN revenue IS NULL OR revenue = 0 THEN 0.0 ELSE -abs(revenue) END)
            ELSE revenue END AS revenue
FROM a
"""

GENERATE_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT range AS i FROM range(1, 15001)),
d AS (
  SELECT i,
         {_pick(_u("category", "i"), *synth.CATEGORIES)} AS category,
         {_u("slot", "i")} AS u_slot,
         DATE '2023-01-01' + CAST(floor({_u("date", "i")} * 365) AS INTEGER) AS date,
         CAST({_pick(_u("quantity", "i"), *synth.QUANTITIES)} AS INTEGER) AS quantity,
         CAST({_pick(_u("discount", "i"), *synth.DISCOUNTS)} AS DOUBLE) AS discount_pct,
         {_pick(_u("city", "i"), *synth.CITIES)} AS city,
         {_pick(_u("segment", "i"), *synth.SEGMENT_WEIGHTS)} AS customer_segment,
         {_pick(_u("channel", "i"), *synth.CHANNELS)} AS channel,
         printf('TXN%05d', i) AS transaction_id,
         printf('CUST%05d', CAST(1 + floor({_u("customer", "i")} * 5000) AS BIGINT)) AS customer_id
  FROM r),
sizes AS (SELECT category, count(*) AS slots FROM product_catalog GROUP BY category),
p AS (
  SELECT d.*, c.product_name, c.base_price
  FROM d JOIN sizes s USING (category)
  JOIN product_catalog c ON c.category = d.category AND c.slot = CAST(floor(d.u_slot * s.slots) AS INTEGER)),
e AS (
  SELECT *, 1000.0 * round_even(base_price * quantity * (1.0 - discount_pct)
            * (1.0 + CAST(0.4 AS DOUBLE) * sin((month(date) - 3) * pi() / 6)) / 1000.0, 0) AS amount
  FROM p),
x AS (
  SELECT *,
         CASE WHEN {_u("revenue_null", "i")} < 0.02 THEN NULL ELSE amount END AS rev1,
         {_u("return", "i")} < 0.01 AS is_return,
         CASE WHEN {_u("city_null", "i")} < 0.03 THEN NULL ELSE city END AS city1
  FROM e)
SELECT transaction_id, date, customer_id, product_name, category, quantity, base_price, discount_pct,
       CASE WHEN is_return THEN (CASE WHEN rev1 IS NULL OR rev1 = 0 THEN 0.0 ELSE -abs(rev1) END) ELSE rev1 END
         AS revenue,
       city1 AS city, customer_segment, channel
FROM x
"""

DEMO_DATA_BUILD_SQL = f"""
WITH txn_raw AS (SELECT *, CAST(regexp_extract(transaction_id, '[0-9]+$') AS BIGINT) AS ingest_seq
                 FROM ({GENERATE_TRANSACTIONS_SQL}) AS g)
SELECT * FROM ({CLEAN_TRANSACTIONS_SQL}) AS c
"""


def weighted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible channel label per distinct ingest_seq, equal weights."""
    names, weights = synth.CHANNELS
    return synth.weighted_labels(raw_transactions(spark, data_dir), "ingest_seq", "channel", names, weights)


def inject_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null cities, null revenues and returns injected per distinct ingest_seq."""
    per_line = raw_transactions(spark, data_dir).select("ingest_seq", "city", "revenue").distinct()
    return synth.inject_defects(per_line, "ingest_seq").select("ingest_seq", "city", "revenue")


def generate_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """15,000 reproducible raw lines drawn from the product catalog."""
    return synth.generate_transactions(spark, product_catalog(spark, data_dir), n=15_000)


def demo_data_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate 15,000 raw lines, clean them and return the clean sales; every step goes through CSV files."""
    run = build_demo(spark, product_catalog(spark, data_dir), run_folder(spark, "demo_data"))
    return export_csv(run)
